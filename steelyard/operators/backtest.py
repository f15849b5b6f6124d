"""The demand forecast that each past month's run would have given, beside the actual demand.

Fitting the model once for every month would read the panel as often. Here
each name's sums of features, demand and their products are taken by month and
accumulated over time. The sums up to a month hold all that a fit on the rows up to
it needs, so all fits come from one pass, and only a 6 x 6 system for each month
reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .forecast import FEATURES, MIN_TRAINING_ROWS, TEST_RATIO, lag_features, solve_slopes

_VALUES = [*FEATURES, "demand_qty"]
_PAIRS = [(i, j) for i in range(len(_VALUES)) for j in range(i, len(_VALUES))]


def _runs(months: list, ratio: float, min_rows: int) -> dict:
    """For each month that a run could forecast: the last month that its fit trains on, and the project count it uses.

    ``months`` are rows of period_month, rows and active_projects in order. A
    month without projects takes over the count of the month before.
    """
    runs = {}
    for n in range(2, len(months)):
        held_out = min(n - 1, max(1, round(n * ratio)))
        if sum(m["rows"] for m in months[:n]) >= min_rows:
            active = months[n]["active_projects"] or months[n - 1]["active_projects"]
            runs[months[n]["period_month"]] = (months[n - held_out - 1]["period_month"], float(active))
    return runs


def _sums_by_name(rows: DataFrame, until: DataFrame) -> DataFrame:
    """Each name's count ``n``, sums ``s_i`` and sums of products ``q_i_j`` over all rows up to each month of ``until``.

    Values are taken relative to the name's earliest row (``o_i``), which keeps the sums exact enough.
    """
    first = F.struct("period_month", "material_id")
    origin = rows.groupBy("material_name").agg(*[F.min_by(v, first).alias(f"o_{i}") for i, v in enumerate(_VALUES)])
    moved = rows.join(origin, "material_name").select("material_name", "period_month", *[(F.col(v) - F.col(f"o_{i}")).alias(f"v_{i}") for i, v in enumerate(_VALUES)])
    monthly = moved.groupBy("material_name", "period_month").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"v_{i}").alias(f"s_{i}") for i in range(len(_VALUES))],
        *[F.sum(F.col(f"v_{i}") * F.col(f"v_{j}")).alias(f"q_{i}_{j}") for i, j in _PAIRS])
    so_far = Window.partitionBy("material_name").orderBy("period_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [c for c in monthly.columns if c not in ("material_name", "period_month")]
    growing = monthly.select("material_name", "period_month", *[F.sum(c).over(so_far).alias(c) for c in sums])
    return growing.join(F.broadcast(until), "period_month", "left_semi").join(origin, "material_name")


def forecast_backtest(dataset: DataFrame, ratio: float = TEST_RATIO, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Forecast and actual demand of every material and past month, from what was known before that month.

    ``dataset`` is the panel with material names. A month is left out where its
    run would fail for want of rows, or where its training rows don't settle
    all six slopes. Forecasts are floored at 0 and not rounded.
    """
    spark = dataset.sparkSession
    rows = materialize(lag_features(dataset))
    months = rows.groupBy("period_month").agg(F.count(F.lit(1)).alias("rows"), F.max("active_projects").alias("active_projects")).orderBy("period_month").collect()
    runs = _runs(months, ratio, min_rows)
    sums = materialize(_sums_by_name(rows, spark.createDataFrame([(m,) for m in sorted({end for end, _ in runs.values()})], "period_month date")))
    within = [F.sum(F.col(f"q_{i}_{j}") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n")).alias(f"c_{i}_{j}") for i, j in _PAIRS]
    slopes = {}
    k = len(FEATURES)
    for row in sums.groupBy("period_month").agg(*within, *[F.sum(f"q_{i}_{i}").alias(f"r_{i}") for i in range(k)]).collect():
        centred = np.zeros((k + 1, k + 1))
        for i, j in _PAIRS:
            centred[i, j] = centred[j, i] = row[f"c_{i}_{j}"]
        beta, rank = solve_slopes(centred[:k, :k], centred[:k, k], np.array([row[f"r_{i}"] for i in range(k)]))
        if rank == k:
            slopes[row["period_month"]] = [float(b) for b in beta]
    fits = spark.createDataFrame([(end, b) for end, b in slopes.items()], "period_month date, slopes array<double>")
    mean = lambda i: F.col(f"o_{i}") + F.col(f"s_{i}") / F.col("n")
    effect = mean(k)
    for i in range(k):
        effect = effect - F.get("slopes", i) * mean(i)
    effects = sums.join(F.broadcast(fits), "period_month").select("material_name", F.col("period_month").alias("trained_until"), "slopes", effect.alias("effect"))
    asked = spark.createDataFrame([(month, end, active) for month, (end, active) in runs.items() if end in slopes],
                                  "period_month date, trained_until date, active double")
    predicted = F.col("effect")
    for i, feature in enumerate(FEATURES):
        predicted = predicted + F.get("slopes", i) * F.col("active" if feature == "active_projects" else feature)
    return (rows.join(F.broadcast(asked), "period_month").join(effects, ["material_name", "trained_until"])
            .select("material_id", F.col("period_month").alias("forecast_month"), F.greatest(predicted, F.lit(0.0)).alias("predicted"),
                    F.col("demand_qty").alias("actual")))
