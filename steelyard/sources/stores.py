"""Keyed stores kept as Parquet snapshots: upsert, append and surrogate ids.

No table format with MERGE is assumed. A change produces a new snapshot
DataFrame, which the caller writes to a new folder; a folder being read is
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def sequence_ids(df: DataFrame, column: str, start: int | DataFrame | None = None) -> DataFrame:
    """Add consecutive long ids ``start + 0, 1, 2, ...`` without a global sort.

    Rows are numbered within their partition, the per-partition counts (one
    row per partition) are summed into offsets, and each row's id is its
    partition's offset plus its position. The input is materialized first so
    both passes see the same rows in the same partitions.
    ``start`` may be a one-row, one-column DataFrame (e.g. ``max(id) + 1``).
    """
    tagged = materialize(df.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _ROW_BITS)
    counts = tagged.groupBy(part.alias("p")).count().orderBy("p").collect()
    offsets, total = {}, 0
    for row in counts:
        offsets[row["p"]] = total
        total += row["count"]
    if isinstance(start, DataFrame):
        start_value = start.collect()[0][0]
    else:
        start_value = start
    base = int(start_value or 0)
    if offsets:
        mapping = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
        offset = F.element_at(mapping, part)
    else:
        offset = F.lit(0)
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return tagged.withColumn(column, (F.lit(base) + offset + row).cast("long")).drop("_mid")


def upsert(store: DataFrame | None, new: DataFrame, key: list[str], id_column: str) -> DataFrame:
    """Replace the rows of ``store`` whose ``key`` occurs in ``new``.

    Replaced keys keep their stored ``id_column``; keys absent from the store
    get fresh ids above its maximum; stored rows of other keys are unchanged.
    """
    if store is None:
        return sequence_ids(new, id_column, 1).select(id_column, *new.columns)
    cols = [id_column, *new.columns]
    kept = store.join(new.select(*key), key, "left_anti").select(*cols)
    existing = store.select(*key, id_column)
    matched = new.join(existing, key, "inner").select(*cols)
    fresh = new.join(existing.select(*key), key, "left_anti")
    start = store.agg((F.coalesce(F.max(id_column), F.lit(0)) + 1).alias("s"))
    fresh = sequence_ids(fresh, id_column, start).select(*cols)
    return kept.unionByName(matched).unionByName(fresh)
