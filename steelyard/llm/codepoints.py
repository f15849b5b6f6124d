"""Texts as arrays of code points, with the class of every character."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, BLANK, LETTER, NUMBER, OTHER = range(5)
#: Characters with Unicode's White_Space property, but for the plain space.
WHITE_SPACE = ("\t\n\v\f\r\x85\xa0         "
               "       　")
#: Characters handled at once: what bounds the memory of the array steps.
SLICE_CHARS = 2_000_000


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point: space, other blank, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[[ord(c) for c in WHITE_SPACE]] = BLANK
    table[ord(" ")] = SPACE
    return table


def slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; null is empty."""
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def joined(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts as one string, its code points, and where each text begins and ends in it."""
    whole = "".join(texts)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    return whole, np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def distinct_pieces(whole: str, points: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct pieces, in UTF-8, of a text that is cut before the characters ``starts``, and which of them each piece is."""
    width = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
    places = np.concatenate((np.zeros(1, np.int32), np.cumsum(width, dtype=np.int32)))[np.append(starts, len(points))]
    data = pa.py_buffer(whole.encode("utf-8", "surrogatepass"))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), data]).dictionary_encode()
    return pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()


def in_order(ids: list[bytes], index: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The ids (numbers of one ``kind``, as bytes) of distinct pieces put in the order of ``index``, and their count up to each piece, from 0."""
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(kind).itemsize)))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), kind)))
    return lists.take(pa.array(index)).flatten().to_numpy(), np.concatenate(([0], np.cumsum(np.diff(ends)[index])))
