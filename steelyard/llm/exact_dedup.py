"""Exact duplicates: documents whose texts are equal apart from blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from steelyard.llm.common import keeps_columns, BLANKS, text_of

#: One group's best row as one number, so that Spark can keep it in a hash table
#: and sum groups up before the shuffle: length * STEP + (TOP - id).
STEP = "20000000000000000000"
TOP = "9223372036854775808"


def _normal(text_column: str) -> Column:
    """The text as it is compared: without blanks, null as empty."""
    return F.regexp_replace(text_of(text_column), BLANKS, "")


def _rank(id_column: str, text_column: str) -> Column:
    """A row's rank in its group: the longest original text, then the smallest id, has the largest; a null id comes last."""
    step, top = (F.lit(x).cast("decimal(20,0)") for x in (STEP, TOP))
    place = F.coalesce(top - F.col(id_column).cast("decimal(20,0)"), F.lit(0))
    return (F.length(text_of(text_column)).cast("decimal(12,0)") * step + place).cast("decimal(38,0)")


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each document among documents with equal text.

    Texts are compared after deleting blanks; null counts as empty. Rows are
    grouped on the 128-bit MD5 of the text together with the text itself, so
    texts are compared byte by byte only where their hashes agree. Copies are
    counted before the shuffle, so a text that fills a third of the rows
    arrives as one row per task.

    Returns a row per document: the id, ``keep_id`` (the longest original text,
    then the smallest id; a null id only if the group has no other),
    ``group_size``, ``kept`` and ``text_sha256``. A row that occurs twice with
    the same id counts twice in ``group_size`` and gets the same answer twice.
    An empty table gives an empty result.
    """
    step, top = (F.lit(x).cast("decimal(20,0)") for x in (STEP, TOP))
    rows = documents.select(F.col(id_column), _normal(text_column).alias("_text"), _rank(id_column, text_column).alias("_rank"))
    best = F.max("_rank") % step
    groups = (rows.groupBy(F.md5("_text").alias("_hash"), "_text")
              .agg(F.count("*").alias("group_size"), best.alias("_best"))
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "group_size",
                      F.when(F.col("_best") > 0, top - F.col("_best"))
                      .cast("long").alias("keep_id")))
    keys = rows.select(F.col(id_column), F.md5("_text").alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    return (keys.join(groups, ["_hash", "text_sha256"])
            .select(id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


@keeps_columns
def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns.

    It is the row that ``exact_groups`` names; of rows that repeat it with the same
    id, one stays. A row with a null id stays if its group has no other. Rows are
    known by their text's hash and rank, so neither null nor repeated ids matter.
    """
    key = lambda text: F.concat_ws(":", F.sha2(text, 256), F.col("_rank").cast("string"))
    rows = documents.withColumn("_rank", _rank(id_column, text_column))
    best = (rows.select(_normal(text_column).alias("_text"), "_rank").groupBy(F.md5("_text").alias("_hash"), "_text")
            .agg(F.max("_rank").alias("_rank")).select(key(F.col("_text")).alias("_key")))
    single = rows.withColumn("_key", key(_normal(text_column))).dropDuplicates(["_key"])
    return single.join(best.hint("merge"), "_key", "left_semi").select(documents.columns)
