"""Sets of hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from steelyard.llm.codepoints import slices

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z read as a-z, and the number of words up to the end of each text, from 0."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    ends = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw])))
    letter = (data > 32) | ((data < 9) | (data > 13)) & (data != 32)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False])).astype(np.int8)))
    first, length = edges[::2], edges[1::2] - edges[::2]
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    codes = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    powers = np.cumprod(np.full(length.max(), _ODD))
    begin = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begin, length)
    return mixed(np.add.reduceat(codes[data[letter]] * powers[place], begin)), np.searchsorted(first, ends)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; of all words, if there are fewer."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mixed(runs * _ODD + words[k:k + len(runs)])
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= width or a == b:
            sets.append(np.unique(runs[a:max(a, b - width + 1)].view(np.int64)))
        else:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = mixed(short * _ODD + word)
            sets.append(short.view(np.int64))
    return sets


def shingles(text: Column, width: int) -> Column:
    """The shingle set of a text as a sorted array of 64-bit hashes; empty for null or blank text."""

    @F.arrow_udf("array<long>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [s for texts in slices(batch) for s in shingle_sets(texts, width)]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))

    return hashed(text)
