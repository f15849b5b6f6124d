"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.stores import sequence_ids


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add a 1-based position in the given order, computed without one-task windows.

    The rows are range-partitioned and sorted by Spark, then numbered by
    partition offsets (``sequence_ids``); ties must be broken by a unique key
    in ``order`` for the positions to be deterministic.
    """
    return sequence_ids(df.orderBy(*order), name, 1)


def date_text(c: str, missing: str = "") -> Column:
    """yyyy-MM-dd, or ``missing`` when null."""
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(missing))


def one_row(spark, **columns: Column) -> DataFrame:
    """A single-row DataFrame of scalar expressions (e.g. scalar subqueries)."""
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()])
