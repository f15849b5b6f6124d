"""Spelling groups of small made-up vocabularies, against a comparison of all pairs of words."""

import random

from pyspark.sql import functions as F

from steelyard.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    changed = any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a))) if len(a) == len(b) else any(a == b[:i] + b[i + 1:] for i in range(len(b)))
    return a != b and len(b) - len(a) < 2 and changed


def all_pairs(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (n, len(near), best if best and counts[best] >= 5 * n else None)
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    counts = {}
    for alphabet, size in (("ab", (6, 8)), ("aénstz", (6, 7)), ("a", (6, 30))):
        for _ in range(120):
            word = "".join(draw.choices(alphabet, k=draw.randint(*size)))
            counts[word] = draw.choice([5, 6, 25, 30, 130])
    table = spark.createDataFrame(list(counts.items()), "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    rows = {r["word"]: r for r in spelling.spellings(table).collect()}
    expected = all_pairs(counts)
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in rows.items()} == expected
    for word, row in rows.items():
        while expected[word][2]:
            word = expected[word][2]
        assert row["root"] == word


def test_words_of_odd_texts(documents):
    table = documents([None, "", "Straße STRASSE ÄRGERN", "abc_defghi1jklmno-x", "x" * 300_000])
    found = sorted((r["doc_id"], r["word"]) for r in spelling.words_of(table).collect())
    assert found == [(2, "strasse"), (2, "straße"), (2, "Ärgern"), (3, "defghi"), (3, "jklmno"), (4, "x" * 300_000)]


def test_rare_short_and_missing_words_are_left_out(spark):
    rows = [("planks",)] * 5 + [("plank",)] * 50 + [("plansk",)] * 4 + [(None,)] * 9
    found = spelling.spellings(spark.createDataFrame(rows, "word string")).collect()
    assert [(r["word"], r["n"], r["n_near"], r["form"], r["root"]) for r in found] == [("planks", 5, 0, None, "planks")]
    assert spelling.spellings(spark.createDataFrame([], "word string")).collect() == []
