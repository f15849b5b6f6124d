"""Fingerprints of documents by consistent weighted sampling, in Spark expressions alone.

A text's words with their counts are a weighted set. The n-th copy of a word has
a hash of its own, the same in every text, so two texts share as many copies of a
word as the smaller count says. The copies are dealt into bins by their hash, and
the smallest hash of each bin is its sample. Of the bins that either text fills,
the expected share with equal samples is the generalised Jaccard similarity: the
sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from steelyard.llm.common import BLANKS, text_of

#: The first bits of a copy's hash name its bin; there are 2 ** BIN_BITS bins.
BIN_BITS = 7
#: Documents whose ids agree but for their last part of this size form one group.
GROUP = 1024
#: Bits of a hash that a fingerprint keeps besides the bin.
_KEPT = 31


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as an array of samples, one for each bin that has a word.

    Equal texts have equal fingerprints; a text without words has none (an empty array).
    """
    words = F.filter(F.split(F.lower(text_of(text)), BLANKS), lambda w: w != "")
    rows = rows.withColumn("_words", F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
    changes = F.filter(F.transform("_words", lambda w, i: F.when((i == 0) | (F.get("_words", i - 1) != w), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("_starts", changes)

    def copies(at: Column, i: Column) -> Column:
        last = F.coalesce(F.get("_starts", i + 1), F.size("_words")) - 1
        return F.transform(F.sequence(at, last), lambda place: F.xxhash64(F.get("_words", place), place - at))

    rows = rows.withColumn("_drawn", F.sort_array(F.flatten(F.transform("_starts", copies))))
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)
    best = F.filter("_drawn", lambda x, i: (i == 0) | (bin_of(F.get("_drawn", i - 1)) != bin_of(x)))
    identity = lambda x: F.shiftleft(bin_of(x), _KEPT).bitwiseOR(x.bitwiseAND(F.lit((1 << _KEPT) - 1)))
    return rows.withColumn(name, F.transform(best, identity)).drop("_words", "_starts", "_drawn")


def likeness(one: str, other: str) -> Column:
    """The share of equal samples among the bins that either text fills; 1 for two texts without words."""
    bins = lambda x: F.transform(x, lambda s: F.shiftrightunsigned(s, _KEPT))
    filled = F.size(F.array_union(bins(one), bins(other)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / filled)


def printed(fingerprint: str) -> Column:
    """A fingerprint as text: its samples in hexadecimal, joined by points."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), ".")


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``doc_id``, ``own`` and ``next``: structs of ``columns`` of a row and of that with the next larger id.

    After the largest id comes the smallest. Ids are ordered within groups of
    neighbouring ids, so no task sees more than ``GROUP`` documents at once. Only
    each group's last document needs the next group's first. Of equal ids the order
    is that of their first column; a null id comes before all others.
    """
    group = F.coalesce(F.floor(F.col("doc_id") / GROUP), F.lit(-1 << 60))  # never null, so that all readers share one shuffle
    order = W.partitionBy("_group").orderBy("doc_id", F.col("own")[columns[0]])
    rows = (documents.select("doc_id", F.struct(*columns).alias("own"), group.alias("_group"))
            .withColumn("next", F.lead("own").over(order)).withColumn("_first", F.lag("own").over(order).isNull()))
    firsts = rows.filter("_first").select(F.col("_group").alias("_next"), F.col("own").alias("next"))
    groups = documents.select(group.alias("_group")).distinct()
    spans = W.partitionBy(F.floor(F.col("_group") / GROUP)).orderBy("_group")
    groups = groups.withColumn("_next", F.lead("_group").over(spans)).withColumn("_head", F.row_number().over(spans) == 1)
    ends = groups.filter("_next is null").select("_group")
    heads = groups.filter("_head").select(F.col("_group").alias("_head"))
    around = W.orderBy("_at", "_kind")
    linked = (ends.select(F.col("_group").alias("_at"), F.lit(0).alias("_kind")).union(heads.select("_head", F.lit(-1)))
              .withColumn("_next", F.lead("_at").over(around)).withColumn("_next", F.coalesce("_next", F.min("_at").over(W.partitionBy())))
              .filter("_kind = 0").select(F.col("_at").alias("_group"), "_next"))
    after = groups.filter("_next is not null").select("_group", "_next").union(linked)
    lasts = rows.filter("next is null").select("doc_id", "own", "_group").join(after, "_group")
    return (rows.filter("next is not null").select("doc_id", "own", "next")
            .union(lasts.join(firsts, "_next").select("doc_id", "own", "next")))


def edited_likeness(documents: DataFrame) -> DataFrame:
    """Compare each text with the next one, and with itself after its second half gave way to the next one's start."""
    known = with_fingerprint(documents.select("doc_id", text_of().alias("text")), "text", "print")
    rows = with_next_document(known, ["text", "print"]).select(
        "doc_id", F.col("own.text").alias("text"), F.col("own.print").alias("own"), F.length("own.text").cast("long").alias("n_chars"),
        F.col("next.text").alias("next_text"), F.col("next.print").alias("following"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "changed")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed("own").alias("fingerprint"),
                       printed("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                       likeness("own", "following").alias("near_next"))
