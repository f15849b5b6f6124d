"""Find license statements: exact phrases, and text blocks that contain a license template.

The blocks are joined with the templates by containment of their word sets. The
words of the templates are ordered by how often they occur in all documents. A
block that contains enough of a template must hold one of its rarest words (the
prefix), so only blocks around such words are compared; blocks too short for the
template are left out, and a comparison ends when too many words are missing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Phrases that stand for a license wherever they occur, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Statements by which works are put under a license, with their labels.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "licensed under the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license"),
]
CONTAINMENT = 0.85
#: Words of a block; blocks start every half block, so a template lies in one whole.
BLOCK = 48
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SCHEMA = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                     ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and all non-ASCII characters."""
    return _WORD.findall((text or "").encode("utf-8").lower())


def word_frequencies(text: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> dict[bytes, int]:
    """How often each word of the templates occurs in a table's only column."""
    wanted = {w for _, t in templates for w in words_of(t)}
    name = text.columns[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total.update(filter(wanted.__contains__, words_of(value)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    rows = text.select(name).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(row["word"]): row["n"] for row in rows}


def contained(places: dict[bytes, list[int]], n_words: int, template: list[bytes], least: int) -> int:
    """The most words of a template (rarest first) in one block, or 0 if below ``least``."""
    best, half = 0, BLOCK // 2
    starts = {b for w in template[:len(template) - least + 1] for i in places.get(w, ()) for b in (i // half - 1, i // half)}
    for start in starts:
        low, high = start * half, start * half + BLOCK
        if min(high, n_words) - max(low, 0) < least:
            continue
        missing = 0
        for word in template:
            missing += not any(low <= i < high for i in places.get(word, ()))
            if missing > len(template) - least:
                break
        else:
            best = max(best, len(template) - missing)
    return best


def scan(text: Column, frequencies: dict[bytes, int], templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> Column:
    """What each whole text says about its license, as a struct.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number of places
    of the exact phrases and the first and last word at which one starts (null
    without any); ``base_labels`` and ``labels``: the phrases' labels, and these with
    the templates' (sorted, joined by commas, empty without any); ``score``: the
    best share of a template that one block holds, 1 for an exact phrase, 0 for
    none. A null text is empty.
    """
    ordered = [(label, sorted(set(words_of(t)), key=lambda w: (frequencies.get(w, 0), w))) for label, t in templates]
    phrases = [(words_of(p), label) for p, label in PHRASES.items()]
    wanted = {w for _, t in ordered for w in t} | {w for p, _ in phrases for w in p}

    def one(value: str | None) -> dict:
        words, places = words_of(value), {}
        for i, word in enumerate(words):
            if word in wanted:
                places.setdefault(word, []).append(i)
        base = [(i, label) for phrase, label in phrases for i in places.get(phrase[0], ()) if words[i:i + len(phrase)] == phrase]
        labels, score = {label for _, label in base}, float(bool(base))
        base_labels = ",".join(sorted(labels))
        for label, template in ordered:
            if held := contained(places, len(words), template, ceil(containment * len(template))):
                labels.add(label)
                score = max(score, held / len(template))
        at = [i for i, _ in base]
        return {"n_words": len(words), "n_base": len(at), "first_word": min(at, default=None), "last_word": max(at, default=None),
                "base_labels": base_labels, "labels": ",".join(sorted(labels)), "score": score}

    @F.arrow_udf("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([one(value) for value in batch.to_pylist()], _SCHEMA)

    return scanned(text)
