"""Pooled multiple linear regression of monthly demand, evaluated on held-out months.

The model explains a material-month's issued quantity by six lagged or
scheduled features plus one effect per material name (materials sharing a
name share the effect):

    demand = effect[name] + sum_k slope_k * feature_k

Fitting it as one dense least-squares problem would need one indicator
column per name, as wide as the catalogue. Instead the fit uses the within
transformation (Frisch-Waugh-Lovell): the slopes are the least-squares
solution on features and demand centred by their per-name means, which needs
only per-name means and one 6 x 6 matrix of centred cross-products; each
name's effect is its mean demand minus its mean features times the slopes.
The intercept reported (and used for names unseen in training) is the one
that goes with minimum-norm indicator effects: the unweighted mean of the
name effects. Only the 6 x 6 system and the intercept reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import panel as P

FEATURES = ["prev_demand", "prev_demand_2", "prev_txn_volume", "opening_stock",
            "opening_value", "active_projects"]
MODEL_NAME = "Multiple Linear Regression"
MIN_TRAINING_ROWS = 24
TEST_RATIO = 0.2
# Largest number of what-if scenarios sent to every task (seven doubles each).
MAX_BROADCAST_SCENARIOS = 100_000


class InsufficientData(ValueError):
    """Too little history to fit or apply the model."""


def lag_features(dataset: DataFrame) -> DataFrame:
    """Training rows: each material-month with the previous months' measures.

    prev_demand and prev_demand_2 are the demand one and two months back;
    prev_txn_volume, opening_stock and opening_value are the sales volume,
    balance and value one month back; active_projects is the same month's.
    Each material's first two months lack a lag and are dropped.
    """
    w = Window.partitionBy("material_id").orderBy("period_month")
    d = lambda c: F.col(c).cast("double")
    rows = dataset.select(
        "material_id", "material_name", "period_month", d("demand_qty").alias("demand_qty"),
        F.lag(d("demand_qty"), 1).over(w).alias("prev_demand"),
        F.lag(d("demand_qty"), 2).over(w).alias("prev_demand_2"),
        F.lag(d("transaction_volume"), 1).over(w).alias("prev_txn_volume"),
        F.lag(d("inventory_balance"), 1).over(w).alias("opening_stock"),
        F.lag(d("inventory_value"), 1).over(w).alias("opening_value"),
        d("active_projects").alias("active_projects"))
    cond = None
    for f in FEATURES:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return rows.where(cond)


def chronological_split(features: DataFrame, ratio: float = TEST_RATIO) -> DataFrame:
    """Add ``is_test``: the latest n_test of the n distinct months are held out.

    n_test = min(n - 1, max(1, round(n x ratio))), halves to even. With a
    single month there is nothing to train on, and the job fails.
    """
    months = features.select("period_month").distinct()
    # Unpartitioned windows on purpose: one row per distinct month.
    ranked = months.select("period_month",
                           F.row_number().over(Window.orderBy("period_month")).alias("rn"),
                           F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    n = F.col("n")
    n_test = F.least(n - 1, F.greatest(F.lit(1), F.bround(n * F.lit(ratio), 0).cast("long")))
    flags = ranked.select("period_month",
                          F.when(n_test == 0, F.raise_error(F.lit("A single month leaves no training rows.")).cast("boolean")).otherwise(F.col("rn") > n - n_test)
                          .alias("is_test"))
    return features.join(F.broadcast(flags), "period_month", "inner")


def design_matrix(split: DataFrame) -> DataFrame:
    """Model inputs: the six features as doubles and the name level of the row.

    ``level`` is the material name when that exact name occurs in a training
    row, else null (all indicators zero); ``n_levels`` counts training names.
    """
    levels = split.where(~F.col("is_test")).select(F.col("material_name").alias("level")).distinct()
    n_levels = levels.select(F.count(F.lit(1))).scalar()
    out = split.join(levels, split.material_name == levels.level, "left")
    return out.select("material_id", "period_month", "level", n_levels.alias("n_levels"),
                      *[F.col(f).cast("double").alias(f) for f in FEATURES])


@dataclass
class DemandModel:
    """Fitted slopes, intercept and per-name effects (a small DataFrame)."""

    slopes: dict[str, float]
    intercept: float
    effects: DataFrame  # level string, effect double
    train_rows: int
    names: int = 0
    rank: int = 0
    extra: dict = field(default_factory=dict)

    def linear(self, features: dict[str, Column] | None = None) -> Column:
        """x . slopes as a column expression, with optional replacement columns."""
        features = features or {}
        out = F.lit(0.0)
        for f in FEATURES:
            out = out + features.get(f, F.col(f)) * F.lit(float(self.slopes[f]))
        return out

    def with_effect(self, rows: DataFrame) -> DataFrame:
        """Add ``effect``: that of the row's material name, or the intercept for an unseen name."""
        eff = self.effects.withColumnRenamed("level", "_level")
        joined = rows.join(eff, rows.material_name == eff._level, "left")
        return joined.withColumn("effect", F.coalesce(F.col("effect"), F.lit(float(self.intercept)))).drop("_level")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``: the row's name effect (or the intercept) plus x . slopes."""
        return self.with_effect(rows).withColumn("predicted", F.col("effect") + self.linear()).drop("effect")


# Shares below which a feature's variation, and one of the directions that scaled
# features span, count as rounding error.
_NO_VARIATION, _NO_DIRECTION = 1e-20, 1e-12


def solve_slopes(sxx: np.ndarray, sxy: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, int]:
    """Minimum-norm least-squares slopes from centred cross-products, and how many directions the features span.

    Each feature is compared with its own sum of squares ``raw``: one without
    variation within names gets slope 0, however large the others are. The
    rest are scaled to a unit diagonal, so that units don't decide which count
    as dependent; among the slopes that fit dependent features equally
    well, those with the smallest norm in the features' own units are taken.
    """
    beta = np.zeros(len(sxy))
    idx = np.where(np.diag(sxx) > _NO_VARIATION * raw)[0]
    if not len(idx):
        return beta, 0
    d = np.sqrt(np.diag(sxx)[idx])
    values, vectors = np.linalg.eigh(sxx[np.ix_(idx, idx)] / np.outer(d, d))
    spanned = values > _NO_DIRECTION * values.max()
    along = vectors[:, spanned]
    slopes = along @ (along.T @ (sxy[idx] / d) / values[spanned]) / d
    free = vectors[:, ~spanned] / d[:, None]
    beta[idx] = slopes - free @ np.linalg.lstsq(free, slopes, rcond=None)[0] if free.size else slopes
    return beta, int(spanned.sum())


def fit_demand_model(train: DataFrame, min_rows: int = MIN_TRAINING_ROWS,
                     lagged_rows: int | None = None) -> DemandModel:
    """Least squares with intercept and one effect per material name.

    Two aggregate passes over the training rows: per-name means (a partial
    then final aggregation, unaffected by a hot name), then the centred
    6 x 6 cross-products and 6-vector summed into one row.
    """
    if lagged_rows is not None and lagged_rows < min_rows:
        raise InsufficientData(
            f"Only {lagged_rows} usable monthly rows after lagging (need at least {min_rows}).")
    y = "demand_qty"
    stats = train.groupBy("material_name").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_my"),
        *[F.avg(f).alias(f"_m_{f}") for f in FEATURES])
    stats = materialize(stats)
    centred = train.join(stats, "material_name", "inner").select(
        (F.col(y) - F.col("_my")).alias("_y"),
        *[(F.col(f) - F.col(f"_m_{f}")).alias(f) for f in FEATURES], *[F.col(f).alias(f"_r_{f}") for f in FEATURES])
    k = len(FEATURES)
    aggs = [F.count(F.lit(1)).alias("_rows"), *[F.sum(F.col(f"_r_{f}") * F.col(f"_r_{f}")).alias(f"raw_{i}") for i, f in enumerate(FEATURES)]]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(F.col(FEATURES[i]) * F.col("_y")).alias(f"xy_{i}"))
    row = centred.agg(*aggs).collect()[0]
    rows = int(row["_rows"])
    if rows == 0:
        raise InsufficientData("No training rows: the history covers a single usable month.")
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = float(row[f"xx_{i}_{j}"] or 0.0)
        sxy[i] = float(row[f"xy_{i}"] or 0.0)
    beta, rank = solve_slopes(sxx, sxy, np.array([float(row[f"raw_{i}"] or 0.0) for i in range(k)]))
    slopes = dict(zip(FEATURES, (float(b) for b in beta)))
    effect = F.col("_my")
    for f in FEATURES:
        effect = effect - F.col(f"_m_{f}") * F.lit(slopes[f])
    effects = stats.select(F.col("material_name").alias("level"), effect.alias("effect"))
    agg = effects.agg(F.avg("effect").alias("c"), F.count(F.lit(1)).alias("names")).collect()[0]
    return DemandModel(slopes, float(agg["c"]), effects, rows, int(agg["names"]), rank)


def holdout_predictions(model: DemandModel, split: DataFrame) -> DataFrame:
    """One-step predictions for held-out rows from their own lags; not rounded or floored."""
    test = split.where(F.col("is_test"))
    scored = model.predict(test)
    return scored.select("material_id", "period_month", F.col("demand_qty").alias("actual"),
                         "predicted", (F.col("predicted") - F.col("demand_qty")).alias("error"))


def forecast_metrics(predictions: DataFrame, train_rows: int) -> DataFrame:
    """MAE, RMSE (3 places), MAPE over non-zero actuals (2 places), R2 (4 places).

    R2 = 1 - SSE / SST about the test mean; when SST is 0 it is 1 for a
    perfect fit and 0 otherwise. MAPE is null when every actual is 0.
    """
    err, act = F.col("error"), F.col("actual")
    s = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
        (F.var_pop(act) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.when(act != 0, F.abs(err) / F.abs(act))).alias("mape"))
    r2 = (F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")))
    return s.select(
        F.lit(MODEL_NAME).alias("model_name"), F.round("mae", 3).alias("mae"),
        F.round(F.sqrt("mse"), 3).alias("rmse"), F.round(F.col("mape") * 100, 2).alias("mape"),
        F.round(r2, 4).alias("r2"), F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("n").cast("long").alias("test_rows"),
        F.lit(", ".join(FEATURES)).alias("features_used"))


def scheduled_projects(projects: DataFrame, movements: DataFrame) -> DataFrame:
    """Projects overlapping the month after the panel, or the last month's count.

    One aggregate pass over projects; the panel's last month comes from a
    scalar subquery over the ledger. When nothing overlaps the forecast month
    but the last panel month had projects, that count is carried forward.
    """
    last = P.month_range(movements).getField("hi")
    fm = F.add_months(last, 1)

    def overlapping(month: Column) -> Column:
        return F.count_if((F.col("start_date") <= F.last_day(month))
                          & (F.col("end_date").isNull() | (F.col("end_date") >= month)))

    counts = projects.agg(overlapping(fm).alias("scheduled"), overlapping(last).alias("current"))
    carry = (F.col("scheduled") == 0) & (F.col("current") > 0)
    return counts.select(
        fm.alias("forecast_month"),
        F.when(carry, F.col("current")).otherwise(F.col("scheduled")).cast("long").alias("active_projects"),
        F.when(carry, F.lit("carried forward")).otherwise(F.lit("scheduled")).alias("source"))


def next_month_features(dataset: DataFrame, scheduled: DataFrame) -> DataFrame:
    """One feature row per material from its last two panel months.

    Materials with fewer than two panel months get no row. active_projects is
    the scheduled count for the forecast month, the same for every material.
    """
    w = Window.partitionBy("material_id").orderBy("period_month")
    d = lambda c: F.col(c).cast("double")
    last = dataset.select(
        "material_id", "material_name", "unit", "period_month",
        d("demand_qty").alias("prev_demand"),
        F.lag(d("demand_qty"), 1).over(w).alias("prev_demand_2"),
        d("transaction_volume").alias("prev_txn_volume"),
        d("inventory_balance").alias("opening_stock"),
        d("inventory_value").alias("opening_value"),
        F.lead("period_month", 1).over(w).isNull().alias("_last"))
    active = scheduled.select(F.col("active_projects").cast("double")).scalar()
    return (last.where(F.col("_last") & F.col("prev_demand_2").isNotNull())
            .select("material_id", "material_name", "unit", *FEATURES[:5],
                    active.alias("active_projects")))


def _forecast_columns(scored: DataFrame, forecast_month: Column) -> DataFrame:
    predicted = F.greatest(F.round("predicted", 2), F.lit(0.0))
    return scored.select(
        "material_id", "material_name", "unit", forecast_month.alias("forecast_month"),
        predicted.alias("predicted_demand"), F.round("opening_stock", 2).alias("current_stock"),
        F.greatest(F.round(predicted - F.col("opening_stock"), 2), F.lit(0.0)).alias("reorder_qty"),
        F.round("prev_demand", 2).alias("prev_demand"),
        F.col("active_projects").cast("long").alias("active_projects"))


@dataclass
class ForecastRun:
    """Every stage of one forecasting run; DataFrames are lazy unless noted."""

    panel: DataFrame
    dataset: DataFrame
    features: DataFrame       # materialized
    split: DataFrame
    model: DemandModel
    scheduled: DataFrame
    next_features: DataFrame
    forecasts: DataFrame
    lagged_rows: int

    def predictions(self) -> DataFrame:
        return holdout_predictions(self.model, self.split)

    def metrics(self) -> DataFrame:
        return forecast_metrics(self.predictions(), self.model.train_rows)

    def coefficients(self) -> DataFrame:
        spark = self.panel.sparkSession
        rows = [(f, round(self.model.slopes[f], 4)) for f in FEATURES]
        rows.append(("intercept", round(self.model.intercept, 4)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def what_if(self, scenarios: DataFrame) -> DataFrame:
        return what_if_forecast(self.model, self.next_features, scenarios)


def run_forecast(materials: DataFrame, movements: DataFrame, transactions: DataFrame,
                 projects: DataFrame, ratio: float = TEST_RATIO,
                 min_rows: int = MIN_TRAINING_ROWS, panel: DataFrame | None = None) -> ForecastRun:
    """Panel, lags, split, fit and next-month forecasts in one run.

    ``panel`` may be a stored panel; by default it is rebuilt from the ledger.
    The panel joined to materials is materialized once (the training rows and
    the next-month rows both derive from it), and so are the lagged rows,
    which the fit reads twice and the evaluation once more. Fails when fewer
    than ``min_rows`` lagged rows exist.
    """
    if panel is None:
        P.require_rows(materials, "materials")
        P.require_rows(movements, "stock movements")
        panel = P.monthly_demand(materials, movements, transactions, projects)
    dataset = materialize(P.monthly_dataset(panel, materials))
    panel = dataset.select(*panel.columns)
    features = materialize(chronological_split(lag_features(dataset), ratio))
    lagged = features.count()
    if lagged < min_rows:
        raise InsufficientData(
            f"Only {lagged} usable monthly rows after lagging (need at least {min_rows}).")
    model = fit_demand_model(features.where(~F.col("is_test")))
    scheduled = scheduled_projects(projects, movements)
    nxt = next_month_features(dataset, scheduled)
    fm = scheduled.select("forecast_month").scalar()
    forecasts = _forecast_columns(model.predict(nxt), fm)
    return ForecastRun(panel, dataset, features, features, model, scheduled, nxt, forecasts, lagged)


def forecast_scenarios(requests: DataFrame) -> DataFrame:
    """What-if scenarios from forecast requests: one row per non-empty overrides object.

    Each of the six features gets the overriding value or null; ``ok`` is
    false when an overriding value is neither a JSON number nor a string that
    parses as one after trimming. Other keys are ignored.
    """
    from ..sources.requests import parse_body, number_of
    v = parse_body(requests.where((F.col("method") == "POST") & (F.col("path") == "/api/forecast")))
    ov = F.try_variant_get(F.col("_v"), "$.overrides", "variant")
    is_obj = F.startswith(F.schema_of_variant(ov), F.lit("OBJECT<"))
    rows = v.where(ov.isNotNull() & is_obj & (F.schema_of_variant(ov) != F.lit("OBJECT<>")))
    cols, ok = [], F.lit(True)
    for f in FEATURES:
        present = F.try_variant_get(ov, f"$.{f}", "variant").isNotNull()
        value = number_of(F.try_variant_get(ov, f"$.{f}", "variant"))
        ok = ok & (~present | value.isNotNull())
        cols.append(F.when(present, value).alias(f))
    return rows.select("request_id", *cols, ok.alias("ok"))


def what_if_forecast(model: DemandModel, next_features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Next-month forecasts under each scenario's constant feature values; no refit.

    opening_value is not recomputed when opening_stock changes, and reorder
    quantity uses the overridden stock. The output has one row per valid
    scenario and material, so it grows with both; scenarios are broadcast
    when their count is within ``MAX_BROADCAST_SCENARIOS``. Request bodies are
    read and name effects looked up before the pairing, and materials are dealt
    over all shuffle partitions, as few materials already make many pairs.
    """
    valid = materialize(scenarios.where("ok").select(
        "request_id", *[F.col(f).alias(f"_o_{f}") for f in FEATURES]))
    # Scenarios are broadcast only when their counted number is within the
    # bound; beyond it Spark pairs the two sides without broadcasting.
    if valid.count() <= MAX_BROADCAST_SCENARIOS:
        valid = F.broadcast(valid)
    tasks = int(next_features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = model.with_effect(next_features).select("material_id", "effect", *FEATURES).repartition(tasks)
    repl = {f: F.coalesce(F.col(f"_o_{f}"), F.col(f)) for f in FEATURES}
    predicted = F.greatest(F.round(F.col("effect") + model.linear(repl), 2), F.lit(0.0))
    stock = repl["opening_stock"]
    return rows.crossJoin(valid).select("request_id", "material_id", predicted.alias("predicted_demand"),
                         F.greatest(F.round(predicted - stock, 2), F.lit(0.0)).alias("reorder_qty"))


def forecast_trend(forecasts: DataFrame) -> DataFrame:
    """Change on last month (%, 1 place; null when last month was 0), restock flag,
    and a second-month figure of predicted x 1.08 rounded half up (a fixed uplift)."""
    p, q = F.col("predicted_demand"), F.col("prev_demand")
    return forecasts.select(
        "material_id",
        F.when(q != 0, F.round((p - q) / q * 100, 1)).alias("change_pct"),
        (F.col("reorder_qty") > 0).alias("needs_restock"),
        F.round(p * F.lit(1.08), 0).cast("long").alias("second_month"))


def forecast_vs_actual(panel: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actual demand and balance per panel month, and the predicted demand of the forecast month."""
    actual = panel.select("material_id", "period_month",
                          F.col("demand_qty").cast("double").alias("actual"),
                          F.col("inventory_balance").cast("double").alias("balance"),
                          F.lit(None).cast("double").alias("predicted"))
    pred = forecasts.select("material_id", F.col("forecast_month").alias("period_month"),
                            F.lit(None).cast("double").alias("actual"),
                            F.lit(None).cast("double").alias("balance"),
                            F.col("predicted_demand").cast("double").alias("predicted"))
    return actual.unionByName(pred)


def forecast_store_rows(forecasts: DataFrame, as_of) -> DataFrame:
    """Rows for the forecast store, keyed by (material_id, forecast_month, model_name)."""
    return forecasts.select(
        "material_id", "forecast_month",
        F.col("predicted_demand").cast("decimal(12,2)").alias("predicted_demand"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(as_of).cast("timestamp_ntz").alias("generated_at"))


def metrics_store_rows(metrics: DataFrame, as_of) -> DataFrame:
    """A metrics row as stored: values to 6 decimals and an evaluation time stamp."""
    dec = lambda c: F.col(c).cast("decimal(14,6)").alias(c)
    return metrics.select("model_name", dec("mae"), dec("rmse"), dec("mape"), dec("r2"),
                          "train_rows", "test_rows", "features_used",
                          F.lit(as_of).cast("timestamp_ntz").alias("evaluated_at"))


def latest_forecasts(store: DataFrame, materials: DataFrame) -> DataFrame:
    """Stored forecasts of the latest forecast month with the material's recorded stock and unit."""
    rows = store.where(F.col("model_name") == MODEL_NAME)
    latest = rows.select(F.max("forecast_month")).scalar()
    return (rows.where(F.col("forecast_month") == latest)
            .join(materials.select("material_id", "material_name", "current_stock", "unit"),
                  "material_id", "inner")
            .select("material_id", "material_name", "forecast_month", "predicted_demand",
                    "current_stock", "unit"))


def latest_metrics(store: DataFrame) -> DataFrame:
    """The most recent evaluation (ties: the largest metric_id)."""
    best = store.agg(F.max_by(F.struct(*[c for c in store.columns]),
                              F.struct("evaluated_at", "metric_id")).alias("r")).select("r.*")
    return best.where(F.col("metric_id").isNotNull()).select(
        "model_name", "mae", "rmse", "mape", "r2", "train_rows", "test_rows")


def latest_demand(dataset: DataFrame) -> DataFrame:
    """Demand of the latest panel month per material name; the largest material_id wins ties."""
    return dataset.groupBy("material_name").agg(
        F.max_by(F.struct(F.col("period_month").alias("latest_month"), "demand_qty"),
                 F.struct("period_month", "material_id")).alias("r")).select(
        "material_name", "r.latest_month", "r.demand_qty")


def reorder_alert(forecasts: DataFrame, materials: DataFrame, latest: DataFrame) -> DataFrame:
    """The material whose forecast most exceeds its recorded stock (even if negative).

    Ties go to the lowest material_id. reorder = max(0, gap rounded half to
    even); pct = change of the forecast on the name's latest demand, whole
    percent, halves to even, 0 when that demand is 0 or missing.
    """
    j = forecasts.select("material_id", "predicted_demand").join(
        materials.select("material_id", "material_name", "unit", "current_stock"), "material_id")
    gap = F.col("predicted_demand") - F.col("current_stock").cast("double")
    top = (j.withColumn("_gap", gap)
           .orderBy(F.col("_gap").desc(), F.col("material_id").asc()).limit(1))
    prev = F.coalesce(F.col("demand_qty").cast("double"), F.lit(0.0))
    out = top.join(latest.select("material_name", "demand_qty"), "material_name", "left")
    return out.select(
        "material_name", "unit",
        F.when(prev == 0, F.lit(0)).otherwise(
            F.bround((F.col("predicted_demand") - prev) / prev * 100, 0)).cast("long").alias("pct"),
        F.greatest(F.bround("_gap", 0), F.lit(0.0)).cast("long").alias("reorder"))


# DuckDB statements stating the feature-building results over the raw tables.
def _with_dataset(body: str) -> str:
    from .panel import MONTHLY_DEMAND_SQL
    return f"""
with panel as ({MONTHLY_DEMAND_SQL}),
ds as (select p.*, m.material_name, m.unit, m.unit_cost from panel p join materials m using (material_id))
{body}"""


MONTHLY_DATASET_SQL = _with_dataset("""
select material_id, material_name, unit, unit_cost, period_month, demand_qty, transaction_volume,
       inventory_balance, inventory_value, active_projects from ds
""")

LAG_FEATURES_SQL = _with_dataset("""
, lagged as (
  select material_id, material_name, period_month, cast(demand_qty as double) as demand_qty,
         cast(lag(demand_qty, 1) over w as double) as prev_demand,
         cast(lag(demand_qty, 2) over w as double) as prev_demand_2,
         cast(lag(transaction_volume, 1) over w as double) as prev_txn_volume,
         cast(lag(inventory_balance, 1) over w as double) as opening_stock,
         cast(lag(inventory_value, 1) over w as double) as opening_value,
         cast(active_projects as double) as active_projects
  from ds window w as (partition by material_id order by period_month))
select * from lagged where prev_demand_2 is not null
""")

CHRONOLOGICAL_SPLIT_SQL = LAG_FEATURES_SQL.replace(
    "select * from lagged where prev_demand_2 is not null", """
, f as (select * from lagged where prev_demand_2 is not null),
months as (select period_month, row_number() over (order by period_month) as rn, count(*) over () as n
           from (select distinct period_month from f)),
flags as (select period_month,
                 case when least(n - 1, greatest(1, cast(round(n * 0.2) as bigint))) = 0 then true
                      else rn > n - least(n - 1, greatest(1, cast(round(n * 0.2) as bigint))) end as is_test
          from months)
select f.material_id, f.period_month, flags.is_test from f join flags using (period_month)
""")

LATEST_DEMAND_SQL = _with_dataset("""
select material_name, max(period_month) as latest_month,
       arg_max(demand_qty, (period_month, material_id)) as demand_qty
from ds group by material_name
""")

SCHEDULED_PROJECTS_SQL = """
with b as (select cast(date_trunc('month', max(movement_date)) as date) as last from stock_movements),
f as (select cast(last + interval 1 month as date) as fm, last from b),
c as (select count(*) filter (where p.start_date <= last_day(f.fm) and (p.end_date is null or p.end_date >= f.fm)) as scheduled,
             count(*) filter (where p.start_date <= last_day(f.last) and (p.end_date is null or p.end_date >= f.last)) as cur
      from f left join projects p on true)
select (select fm from f) as forecast_month,
       cast(case when scheduled = 0 and cur > 0 then cur else scheduled end as bigint) as active_projects,
       case when scheduled = 0 and cur > 0 then 'carried forward' else 'scheduled' end as source
from c
"""

NEXT_MONTH_FEATURES_SQL = _with_dataset(f"""
, sched as ({SCHEDULED_PROJECTS_SQL}),
last2 as (select *, lag(demand_qty, 1) over w as d2, lead(period_month, 1) over w as nxt
          from ds window w as (partition by material_id order by period_month))
select material_id, material_name, unit, cast(demand_qty as double) as prev_demand,
       cast(d2 as double) as prev_demand_2, cast(transaction_volume as double) as prev_txn_volume,
       cast(inventory_balance as double) as opening_stock, cast(inventory_value as double) as opening_value,
       (select cast(active_projects as double) from sched) as active_projects
from last2 where nxt is null and d2 is not null
""")

DESIGN_MATRIX_SQL = CHRONOLOGICAL_SPLIT_SQL.replace(
    "select f.material_id, f.period_month, flags.is_test from f join flags using (period_month)", """
, s as (select f.*, flags.is_test from f join flags using (period_month)),
lv as (select distinct material_name from s where not is_test)
select s.material_id, s.period_month, lv.material_name as level,
       (select count(*) from lv) as n_levels, prev_demand, prev_demand_2, prev_txn_volume,
       opening_stock, opening_value, active_projects
from s left join lv using (material_name)
""")
