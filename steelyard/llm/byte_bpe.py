"""Byte-level byte-pair encoding and decoding with a given table of ranks.

Texts are cut into pieces (words, numbers, punctuation, blanks, English
endings such as ``'ll``) as by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression: every character becomes a function from the
state before it to the state after it, composing functions is associative, and
so a scan over blocks gives the state everywhere and with it the cuts.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from steelyard.llm.codepoints import BLANK, LETTER, NUMBER, OTHER, SPACE, classes, distinct_pieces, in_order, joined, slices

#: What a piece is made of so far. NEW: the next character starts a piece;
#: GLUED: only a space, which the next character joins; TWO, ONE: so many letters
#: of an ending are still to come.
NEW, WORD, DIGITS, SIGNS, BLANKS, GLUED, TWO, ONE = range(8)
#: Characters, told apart with the one or two that follow: letter, number, other,
#: apostrophe of a short ('s) or long ('ll) ending, blank before a blank or the
#: end, other last blank, last blank that is a space.
A_LETTER, A_NUMBER, A_SIGN, SHORT, LONG, INNER, LAST, GLUE = range(8)
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")
SCAN_BLOCK = 256
#: Pieces kept with their ids by one process, and the longest such piece.
CACHED_PIECES, CACHED_BYTES = 1_000_000, 64


def step(state: int, sign: int) -> tuple[int, bool]:
    """The state after a character, and whether it starts a piece."""
    if state in (TWO, ONE):
        return (ONE if state == TWO else NEW), False
    plain = {A_LETTER: WORD, A_NUMBER: DIGITS, A_SIGN: SIGNS, SHORT: SIGNS, LONG: SIGNS}
    if sign in plain and state in (GLUED, plain[sign]):
        return plain[sign], False
    if sign == INNER:
        return BLANKS, state != BLANKS
    return {**plain, SHORT: ONE, LONG: TWO, LAST: NEW, GLUE: GLUED}[sign], True


@functools.cache
def composition() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that characters and their sequences make of the states.

    Returns the table of compositions (first, then second), the function of each
    character (from 8 on: as the first of a text) and each function's value at NEW.
    """
    single = [tuple(step(s, c)[0] for s in range(8)) for c in range(8)]
    single += [(step(NEW, c)[0],) * 8 for c in range(8)]
    found = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *single]))}
    todo = list(found)
    while todo:
        f = todo.pop()
        for g in single:
            if (h := tuple(g[x] for x in f)) not in found:
                found[h] = len(found)
                todo.append(h)
    table = np.array([[found[tuple(g[x] for x in f)] for g in found] for f in found], np.uint16)
    return table, np.array([found[f] for f in single], np.uint16), np.array([f[NEW] for f in found], np.uint8)


def scan(functions: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and including each place."""
    table, n = composition()[0], len(functions)
    if n <= SCAN_BLOCK:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    rows = -(-n // SCAN_BLOCK)
    padded = np.zeros(rows * SCAN_BLOCK, functions.dtype)
    padded[:n] = functions
    blocks = np.ascontiguousarray(padded.reshape(rows, SCAN_BLOCK).T)
    for i in range(1, SCAN_BLOCK):
        blocks[i] = table[blocks[i - 1], blocks[i]]
    before = np.concatenate((np.zeros(1, functions.dtype), scan(blocks[-1])[:-1]))
    return np.ascontiguousarray(table[before, blocks].T).ravel()[:n]


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start in texts that stand at ``bounds`` in one array of code points."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes()[points]
    ends = np.zeros(n + 2, bool)
    ends[bounds] = True  # a text ends before this place
    after = lambda values, k: np.concatenate((values[k:], np.zeros(k, values.dtype)))
    blank = kind <= BLANK
    inner = blank & (after(blank, 1) | ends[1:n + 1])
    signs = np.array([GLUE, LAST, A_LETTER, A_NUMBER, A_SIGN], np.uint8)[kind]
    signs[inner] = INNER
    quotes = np.flatnonzero((points == ord("'")) & ~ends[1:n + 1])
    next1, next2 = after(points, 1)[quotes], after(points, 2)[quotes]
    signs[quotes[np.isin(next1, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    for a, b in LONG_ENDINGS:
        signs[quotes[(next1 == ord(a)) & (next2 == ord(b)) & ~ends[quotes + 2]]] = LONG
    first = bounds[:-1][np.diff(bounds) > 0]
    _, single, at_new = composition()
    ids = signs.copy()
    ids[first] += 8
    state = np.concatenate(([NEW], at_new[scan(single[ids])][:-1]))
    state[first] = NEW
    starts = np.array([[step(s, c)[1] for c in range(8)] for s in range(8)])
    return np.flatnonzero(starts[state, signs])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: the pair of neighbours with the lowest rank joins, leftmost first, until none has a rank."""
    if (rank := ranks.get(piece)) is not None:
        return [rank]
    if len(piece) > CACHED_BYTES:
        return merge_long(piece, ranks)
    none = len(ranks)
    cuts, pairs = list(range(len(piece) + 1)), [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[cuts[i]:cuts[i + 2]], none)
        if i:
            pairs[i - 1] = ranks.get(piece[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[piece[i:j]] for i, j in zip(cuts, cuts[1:])]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a piece of any length, with the pairs in a heap: the time grows with n log n."""
    n = len(piece)
    end, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), bytearray(b"\1" * n)
    pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, i, stop = heapq.heappop(pairs)
        if not alive[i] or (j := end[i]) == n or end[j] != stop:
            continue  # one of the two has joined another since
        end[i], alive[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(pairs, (r, i, end[stop]))
        if (p := before[i]) >= 0 and (r := ranks.get(piece[p:stop])) is not None:
            heapq.heappush(pairs, (r, p, stop))
    return [ranks[piece[i:end[i]]] for i in range(n) if alive[i]]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file with one Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Ids of pieces met so far by this process, by the table of ranks in use.
_KNOWN: dict[int, dict[bytes, bytes]] = {}


class Encoder:
    """Encodes lists of texts; keeps the ids of pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, _KNOWN.setdefault(hash(tuple(ranks.items())), {})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def ids_of(self, piece: bytes) -> bytes:
        ids = array("i", merge(piece, self.ranks)).tobytes()
        if len(piece) <= CACHED_BYTES:
            self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids up to the end of each text, from 0."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        whole, points, bounds = joined(texts)
        starts = piece_starts(points, bounds)
        pieces, index = distinct_pieces(whole, points, starts)
        ids, counts = in_order([self.known.get(piece) or self.ids_of(piece) for piece in pieces], index, np.int32)
        return ids, counts[np.searchsorted(starts, bounds)]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """A struct of ``ids`` and ``offsets`` (the byte at which each token starts) of a text.

    Null and empty texts have no tokens. Any text comes back whole from
    ``decode``; the offsets let a reader decode or cut a range of it.
    """

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for batch in batches:
            parts = [encoder.encode(texts) for texts in slices(batch)]
            ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
            bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(b) for _, b in parts)]))))
            size = encoder.lengths[ids].astype(np.int64)
            place = np.cumsum(size) - size
            first = np.repeat(np.append(place, 0)[np.minimum(bounds[:-1], len(ids))], np.diff(bounds))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (ids, place - first)]
            yield pa.StructArray.from_arrays(lists, ["ids", "offsets"])

    return encoded(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for; null for null."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([token for _, token in sorted((rank, token) for token, rank in ranks.items())], pa.binary())
        places = np.zeros(max(ranks.values()) + 1, np.int32)
        places[sorted(ranks.values())] = np.arange(len(ranks))
        for batch in batches:
            valid = batch.is_valid()
            flat = tokens.take(pa.array(places[batch.flatten().to_numpy()]))
            sizes = np.where(valid.to_numpy(zero_copy_only=False), np.diff(batch.offsets.to_numpy()), 0)
            ends = np.frombuffer(flat.buffers()[1], np.int32)[np.concatenate(([0], np.cumsum(sizes)))]
            yield pa.Array.from_buffers(pa.binary(), len(batch), [valid.buffers()[1], pa.py_buffer(ends), flat.buffers()[2]])

    return decoded(ids)


def ids_sha256(ids: Column) -> Column:
    """SHA-256, in hexadecimal, of an array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())

    return digest(ids)
