"""Group the spellings of a word: each word with the frequent word that it differs from by one character.

Two words that differ by one character share one of any two pairs of letters of the
first that don't overlap, as a single change can't touch both. So each word is
looked up by two such pairs only, its pivots, among the rarest pairs of the other
words, together with the characters that the change leaves as they are, at their places from
the beginning and from the end of the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from steelyard.session import materialize

#: Letters of a word: A-Z and the Latin letters up to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The shortest words that are compared, how often one must occur, and how many times as often its form does.
LEAST_CHARS, LEAST_COUNT, FORM_RATIO = 6, 5, 5
#: Rarest pairs of a word among which others look it up: one more than a change of one character can touch.
PREFIX = 3


def words_of(documents: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """A row ``doc_id``, ``word`` for every run of letters of the whole texts, A-Z in lower case; shorter runs are left out."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{least_chars},}}"), 0)
    return documents.select("doc_id", F.explode(runs).alias("word"))


def _pivots(pairs: Column) -> Column:
    """The two pairs that don't overlap and are rarest together, from a word's rare pairs in the order of their places.

    For each pair in turn, the best choice so far is either that up to the pair
    before, or this pair with the rarest one that ends before it.
    """
    one = "struct<n: long, pair: string, at: int>"
    start = F.struct(F.lit(None).cast(one).alias("last"), F.lit(None).cast(one).alias("earlier"), F.lit(None).cast("int").alias("at"),
                     F.lit(None).cast(f"struct<n: long, first: {one}, second: {one}>").alias("best"))

    def step(held: Column, pair: Column) -> Column:
        apart = F.when(held["at"] < pair["at"] - 1, held["last"]).otherwise(held["earlier"])
        both = F.when(apart.isNotNull(), F.struct((apart["n"] + pair["n"]).alias("n"), apart.alias("first"), pair.alias("second")))
        return F.struct(F.least(held["last"], pair).alias("last"), held["last"].alias("earlier"), pair["at"].alias("at"), F.least(held["best"], both).alias("best"))

    return F.aggregate(pairs, start, step, lambda held: F.array(held["best"]["first"], held["best"]["second"]))


def _kept(word: str, left: Column, right: Column, size: Column) -> Column:
    """A key of the first and last characters of a word, for words of one size."""
    return F.xxhash64(F.left(word, left), F.right(word, right), size)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of different words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct words of at least six characters in a column ``word``.
    The number of different pairs of letters is bounded by the alphabet, so their
    counts are sent to all tasks.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select("word", F.explode(F.transform(places, lambda i: F.struct(i.alias("at"), F.substring("word", i, F.lit(2)).alias("pair")))).alias("p"))
    pairs = pairs.select("word", "p.*")
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    ordered = pairs.join(F.broadcast(counts), "pair").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("n", "pair", "at"))).alias("pairs"))
    # A pair as rare as the last of the prefix belongs to it at all its places.
    last = F.element_at("pairs", PREFIX)
    rare = F.filter("pairs", lambda p: (p["n"] < last["n"]) | ((p["n"] == last["n"]) & (p["pair"] <= last["pair"])))
    words = materialize(ordered.select("word", F.length("word").alias("size"), rare.alias("rare")))
    # A change after the cut between the pivots leaves the characters up to it, with the first pivot, and also the last two unless it touches these.
    # A change before the cut does the same from the other end.
    size, ends = F.col("size"), 2
    first, second = (_pivots(F.array_sort("rare", lambda a, b: a["at"] - b["at"]))[i]["at"] for i in (0, 1))
    cut = F.greatest(F.least(F.floor(size / 2).cast("int"), second - 1), first + 1)
    asked = words.select("word", "size", cut.alias("cut")).select("word", F.explode(F.flatten(F.transform(
        F.array(size - 1, size, size + 1), lambda other: F.array(*[_kept("word", left, right, other) for left, right in (
            (F.col("cut"), F.lit(ends)), (size - ends, F.lit(0)), (F.lit(ends), size - F.col("cut")), (F.lit(0), size - ends))])))).alias("key"))
    left, right = F.array_min(F.transform("rare", lambda p: p["at"])) + 1, size - F.array_max(F.transform("rare", lambda p: p["at"])) + 1
    counts = lambda least, most: F.when(least <= most, F.sequence(least, most)).otherwise(F.array().cast("array<int>"))
    held = words.select(F.col("word").alias("near"), F.explode(F.concat(
        F.transform(counts(left, size - ends), lambda n: _kept("word", n, F.lit(ends), size)),
        F.transform(counts(F.greatest(left, size - ends - 1), size - ends + 1), lambda n: _kept("word", n, F.lit(0), size)),
        F.transform(counts(right, size - ends), lambda n: _kept("word", F.lit(ends), n, size)),
        F.transform(counts(F.greatest(right, size - ends - 1), size - ends + 1), lambda n: _kept("word", F.lit(0), n, size)))).alias("key"))
    found = asked.join(held, "key").filter(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def spellings(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The form and the root of every frequent word, from a table with a row for each place of a ``word``.

    Words with fewer than ``least_chars`` characters (at least six) or ``least_count``
    places are left out, and so are nulls. Returns ``word``, ``n`` (its places),
    ``n_near`` (words that differ from it by one character), ``form``: the most
    frequent of these (of equals, the first in the order of code points) if it
    occurs at least ``ratio`` times as often, with its count ``form_n``, else null;
    and ``root``: the word reached by going from form to form, itself without one.
    """
    known = materialize(words.filter(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    near = near_words(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")))
    return found.join(roots(found.filter("form is not null").select("word", "form")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` on its way from form to form.

    Every round doubles the steps taken. Forms grow more frequent by a factor at
    each step, so the ways are short and have no cycles.
    """
    links = materialize(forms.withColumnRenamed("form", "root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return links
