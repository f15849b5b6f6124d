"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones. A run of three letters
is the product of their vectors, each shifted by its place, so that ``the`` and
``het`` differ; a text is the sum of its runs. A language's prototype is the sum
of its texts' vectors, and a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from steelyard.llm.codepoints import LETTER, classes, joined, slices

DIMENSIONS = 1024
#: Letters share this many vectors, by code point; all Latin letters have their own.
ALPHABET = 512
#: Texts whose vectors are made at once, and their characters at most.
ROWS, CHARS = 64, 400_000
#: Documents from which a language's prototype is learnt, at most: a vector of
#: 1,024 numbers needs no more.
FIT_DOCUMENTS = 20_000
UNKNOWN = "und"


def letter_vectors() -> np.ndarray:
    """One random vector for each letter class, the same in every process; the blank is the first."""
    return np.random.default_rng(7).integers(0, 2, (ALPHABET, DIMENSIONS)).astype(np.int8) * 2 - 1


def text_vectors(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """A vector of length 1 for each text; zeros for a text without letters.

    A run that occurs n times counts as the square root of n, so that a text
    which repeats one word still shows the rest of its letters.
    """
    _, points, bounds = joined([" " + t.lower() + " " for t in texts])
    is_letter = classes()[points] == LETTER
    code = np.where(is_letter, points % (ALPHABET - 1) + 1, 0).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs = (code[:-2] * ALPHABET + code[1:-1]) * ALPHABET + code[2:]
    inside = (row[:-2] == row[2:]) & is_letter[1:-1]
    keys, counts = np.unique(row[:-2][inside] * ALPHABET**3 + runs[inside], return_counts=True)
    distinct, column = np.unique(keys % ALPHABET**3, return_inverse=True)
    weights = np.zeros((len(texts), len(distinct)), np.float32)
    weights[keys // ALPHABET**3, column] = np.sqrt(counts)
    first, second, third = distinct // ALPHABET**2, distinct // ALPHABET % ALPHABET, distinct % ALPHABET
    bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
    vectors = weights @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def vectors_of(texts: pa.Array, letters: np.ndarray) -> np.ndarray:
    """The vectors of a batch of texts, made a few texts at a time."""
    parts = [text_vectors(some[i:i + ROWS], letters) for some in slices(texts, CHARS) for i in range(0, len(some), ROWS)]
    return np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS), np.float32)


@dataclass
class Profiles:
    """The prototypes of the languages, each of length 1."""

    languages: list[str]
    prototypes: np.ndarray


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
          most: int = FIT_DOCUMENTS) -> Profiles:
    """Learn prototypes from documents with a language; rows without one are left out.

    Of a language with more than ``most`` documents a fixed pseudorandom part of about
    that many is used; of all others every document, so each language has a prototype.
    Without any labelled row there are no prototypes, and every text is unknown.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.lit(float(most)) / F.col("documents")
    part = (rows.join(F.broadcast(counts), "lang").filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
            .select("lang", "text"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = letter_vectors(), {}
        for batch in batches:
            vectors = vectors_of(batch.column("text"), letters)
            for name, vector in zip(batch.column("lang").to_pylist(), vectors):
                total[name] = total.get(name, 0) + vector.astype(np.float64)
        for name, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name], pa.string()), "total": pa.array([vector.tolist()], pa.list_(pa.float64()))})

    added = (part.mapInArrow(sums, "lang string, total array<double>").select("lang", F.posexplode("total"))
             .groupBy("lang", "pos").agg(F.sum("col").alias("value"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "value")))["value"].alias("total")))
    found = sorted((row["lang"], row["total"]) for row in added.collect())
    prototypes = np.array([v for _, v in found], np.float32).reshape(-1, DIMENSIONS)
    return Profiles([k for k, _ in found], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (the cosine, 0 to 1) for each whole text.

    ``und`` with score 0 stands for a text that is null or has no letter. On equal
    cosines the language first in code point order wins.
    """
    languages, prototypes = profiles.languages, profiles.prototypes

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_vectors()
        for batch in batches:
            vectors = vectors_of(batch, letters)
            cosines = np.concatenate([vectors @ prototypes.T, np.zeros((len(vectors), 1), np.float32)], axis=1)
            best = np.where(vectors.any(axis=1) & bool(languages), cosines[:, :max(1, len(languages))].argmax(axis=1), len(languages))
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            names = np.array([*languages, UNKNOWN], object)[best]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    return identified(text)
