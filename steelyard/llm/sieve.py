"""A bitmap of bounded size that tells which 64-bit numbers are in a table, or in several of its rows.

It may hold a number wrongly, but never misses one. So rows that it leaves out need
no shuffle, and an exact step decides on the others. To build it, numbers travel as
32 bits each and are not sent back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from steelyard.llm.shingles import mixed

#: Bits of the whole map, and of the number of parts that tasks fill on their own.
BITS, PART_BITS = 27, 9
#: Numbers that a task packs at once.
PACKED = 2_000_000
_LOW = 64 - PART_BITS - 32


class Sieve:
    """The bitmap, sent once to every machine."""

    def __init__(self, rows: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray], least: int = 1):
        """Hold what ``numbers`` gives for at least ``least`` (1 or 2) rows; it lists a row's distinct numbers."""

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(numbers(batch))
                size += len(held[-1])
                if size >= PACKED:
                    yield pack(held)
                    held, size = [], 0
            if size:
                yield pack(held)

        def pack(held: list[np.ndarray]) -> pa.RecordBatch:
            found, counts = np.unique(mixed(np.concatenate(held).view(np.uint64)) >> np.uint64(_LOW), return_counts=True)
            found = np.repeat(found, np.minimum(counts, least))  # a frequent number travels no more often than it must
            parts, first = np.unique(found >> np.uint64(32), return_index=True)
            pieces = np.split(found.astype(np.uint32), first[1:])
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([p.tobytes() for p in pieces], pa.binary())], ["part", "packed"])

        def filled(part: pa.Table) -> pa.Table:
            found = np.sort(np.frombuffer(b"".join(part.column("packed").to_pylist()), np.uint32))
            found = found[least - 1:][found[least - 1:] == found[:len(found) - least + 1]]
            bits = np.zeros(1 << BITS - PART_BITS, bool)
            bits[found >> np.uint32(32 - BITS + PART_BITS)] = True
            return pa.table({"part": part.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

        whole = np.zeros((1 << PART_BITS, 1 << BITS - PART_BITS - 3), np.uint8)
        for row in rows.mapInArrow(packed, "part int, packed binary").groupBy("part").applyInArrow(filled, "part int, bits binary").collect():
            whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        self.bits = rows.sparkSession.sparkContext.broadcast(whole.reshape(-1))

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        """Whether each number is held."""
        place = mixed(numbers.view(np.uint64)) >> np.uint64(64 - BITS)
        return (self.bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def listed(self, number: Column) -> Column:
        """Whether the bitmap holds the number in a column; null counts as 0."""

        @F.arrow_udf("boolean")
        def held(numbers: pa.Array) -> pa.Array:
            return pa.array(self.holds(numbers.fill_null(0).to_numpy(zero_copy_only=False)))

        return held(number)


def sieve_of(rows: DataFrame, column: str) -> Sieve:
    """A bitmap of the numbers in a column without nulls."""
    return Sieve(rows.select(column), lambda batch: batch.column(0).to_numpy())
