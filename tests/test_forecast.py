"""The pooled demand model against a dense least-squares fit, and the metric rules."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from steelyard.operators import forecast as fc


def _planted(seed=7, names=("Plate", "Bar", "Bar", "Tube", "Angle"), months=30):
    rng = np.random.default_rng(seed)
    rows = []
    slopes = np.array([0.4, 0.2, 0.05, -0.01, 0.0002, 1.5])
    effects = {n: rng.uniform(5, 50) for n in set(names)}
    for mid, name in enumerate(names, start=1):
        for m in range(months):
            x = np.array([rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(10, 200),
                          rng.uniform(0, 500), rng.uniform(0, 5e5), rng.integers(0, 20)])
            y = effects[name] + x @ slopes + rng.normal(0, 0.5)
            rows.append((mid, name, pd.Timestamp(2020, 1, 1) + pd.DateOffset(months=m), y, *x))
    cols = ["material_id", "material_name", "period_month", "demand_qty", *fc.FEATURES]
    return pd.DataFrame(rows, columns=cols), slopes


def _dense_fit(pdf):
    x = pdf[fc.FEATURES].to_numpy(float)
    d = pd.get_dummies(pdf["material_name"]).to_numpy(float)
    a = np.hstack([x, d])
    y = pdf["demand_qty"].to_numpy(float)
    coef = np.linalg.lstsq(a - a.mean(0), y - y.mean(), rcond=None)[0]
    return coef[:6], y.mean() - a.mean(0) @ coef


def test_slopes_and_intercept_match_dense_min_norm_fit(spark):
    pdf, planted = _planted()
    model = fc.fit_demand_model(spark.createDataFrame(pdf))
    slopes, intercept = _dense_fit(pdf)
    got = np.array([model.slopes[f] for f in fc.FEATURES])
    np.testing.assert_allclose(got, slopes, rtol=1e-6, atol=1e-9)
    assert model.intercept == pytest.approx(intercept, rel=1e-6)
    np.testing.assert_allclose(got, planted, rtol=0.05, atol=0.02)


def test_predictions_match_dense_fit(spark):
    pdf, _ = _planted(seed=11)
    df = spark.createDataFrame(pdf)
    model = fc.fit_demand_model(df)
    slopes, intercept = _dense_fit(pdf)
    names = sorted(pdf.material_name.unique())
    x = pdf[fc.FEATURES].to_numpy(float)
    d = pd.get_dummies(pdf["material_name"]).reindex(columns=names).to_numpy(float)
    a = np.hstack([x, d])
    coef = np.linalg.lstsq(a - a.mean(0), pdf.demand_qty - pdf.demand_qty.mean(), rcond=None)[0]
    want = intercept + a @ coef
    got = model.predict(df).orderBy("material_id", "period_month").select("predicted").toPandas().predicted
    np.testing.assert_allclose(got.to_numpy(), want, rtol=1e-7, atol=1e-6)
    unseen = spark.createDataFrame(pdf.head(1).assign(material_name="Never seen"))
    p = model.predict(unseen).first().predicted
    assert p == pytest.approx(intercept + x[0] @ slopes, rel=1e-7)


def test_too_few_rows_fail(spark):
    pdf, _ = _planted(names=("Plate",), months=3)
    with pytest.raises(fc.InsufficientData):
        fc.fit_demand_model(spark.createDataFrame(pdf), lagged_rows=len(pdf))


def test_split_holds_out_latest_months(spark):
    months = pd.date_range("2020-01-01", periods=28, freq="MS")
    pdf = pd.DataFrame({"material_id": 1, "material_name": "A", "period_month": months})
    out = fc.chronological_split(spark.createDataFrame(pdf)).where("is_test").count()
    assert out == 6
    two = pd.DataFrame({"material_id": 1, "material_name": "A", "period_month": months[:2]})
    assert fc.chronological_split(spark.createDataFrame(two)).where("is_test").count() == 1
    one = pd.DataFrame({"material_id": 1, "material_name": "A", "period_month": months[:1]})
    with pytest.raises(Exception, match="single month"):
        fc.chronological_split(spark.createDataFrame(one)).collect()


def test_dependent_features_share_the_smallest_slopes():
    x = np.arange(10.0) - 4.5
    both = np.column_stack([x, 10 * x])
    slopes, rank = fc.solve_slopes(both.T @ both, both.T @ (3 * x), (both**2).sum(0))
    assert rank == 1 and np.allclose(slopes, [3 / 101, 30 / 101])


def test_small_features_keep_their_slopes_beside_large_ones():
    draw = np.random.default_rng(4)
    x = np.column_stack([draw.normal(0, 1e8, 50), draw.normal(0, 0.1, 50), np.zeros(50)])
    slopes, rank = fc.solve_slopes(x.T @ x, x.T @ (x @ [1e-6, 5, 0]), np.array([*(x[:, :2] ** 2).sum(0), 1e9]))
    assert rank == 2 and np.allclose(slopes, [1e-6, 5, 0], rtol=1e-6)


def test_metrics_skip_zero_actuals_for_mape(spark):
    preds = spark.createDataFrame([(0.0, 5.0), (10.0, 8.0)], "actual double, predicted double").withColumn(
        "error", F.col("predicted") - F.col("actual"))
    m = fc.forecast_metrics(preds, train_rows=10).first()
    assert m.mape == 20.0
    assert m.mae == 3.5
    assert m.rmse == pytest.approx(round(np.sqrt((25 + 4) / 2), 3))
    assert m.r2 == pytest.approx(round(1 - 29 / 50, 4))


def test_constant_target_r2(spark):
    exact = spark.createDataFrame([(3.0, 3.0, 0.0), (3.0, 3.0, 0.0)], "actual double, predicted double, error double")
    assert fc.forecast_metrics(exact, 1).first().r2 == 1.0
    off = spark.createDataFrame([(3.0, 4.0, 1.0), (3.0, 3.0, 0.0)], "actual double, predicted double, error double")
    assert fc.forecast_metrics(off, 1).first().r2 == 0.0


def test_forecast_run_end_to_end(spark, root_small):
    from steelyard.plans import queries as q
    run = q.forecast_run(spark, root_small)
    f = run.forecasts.toPandas()
    assert len(f) == run.next_features.count() > 0
    assert (f.predicted_demand >= 0).all() and (f.reorder_qty >= 0).all()
    np.testing.assert_allclose(f.reorder_qty, np.maximum(0, (f.predicted_demand - f.current_stock).round(2)), atol=0.011)
    m = run.metrics().first()
    assert m.train_rows + m.test_rows == run.lagged_rows


def test_carry_forward_when_nothing_booked(spark):
    projects = spark.createDataFrame([(1, "2024-01-01", "2024-03-31"), (2, "2024-02-01", "2024-03-15"),
                                      (3, "2024-03-01", "2024-03-20"), (4, "2023-12-01", "2024-03-02")],
                                     "project_id long, s string, e string").select(
        "project_id", F.to_date("s").alias("start_date"), F.to_date("e").alias("end_date"))
    mv = spark.createDataFrame([("2024-01-05",), ("2024-03-09",)], "d string").select(
        F.to_date("d").alias("movement_date"))
    r = fc.scheduled_projects(projects, mv).first()
    assert (str(r.forecast_month), r.active_projects, r.source) == ("2024-04-01", 4, "carried forward")


def test_what_if_shifts_by_slope_times_change(spark, root_small):
    import datetime as dt
    import json
    from steelyard.plans import queries as q
    run = q.forecast_run(spark, root_small)
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Forecast requests made up for the test: a valid override, an ignored key, a junk value.
    bodies = [(1, {"overrides": {"active_projects": 500, "colour": "red"}}),
              (2, {"overrides": {"opening_stock": " 0 "}}),
              (3, {"overrides": {"active_projects": "many"}}),
              (4, {"overrides": {}})]
    reqs = spark.createDataFrame(
        [(i, t0, "10.0.0.1", "boss", "POST", "/api/forecast", json.dumps(b)) for i, b in bodies],
        "request_id long, received_at timestamp, client_ip string, username string, method string, "
        "path string, body string")
    scen = fc.forecast_scenarios(reqs)
    assert sorted((r.request_id, r.ok) for r in scen.collect()) == [(1, True), (2, True), (3, False)]
    out = run.what_if(scen).toPandas()
    assert set(out.request_id) == {1, 2}
    base = run.model.predict(run.next_features).toPandas().set_index("material_id")
    one = out[out.request_id == 1].set_index("material_id")
    shift = (500 - base.active_projects) * run.model.slopes["active_projects"]
    want = np.maximum(0, (base.predicted + shift).round(2))
    np.testing.assert_allclose(one.predicted_demand.sort_index(), want.sort_index(), atol=0.011)
    two = out[out.request_id == 2].set_index("material_id")
    np.testing.assert_allclose(two.reorder_qty, two.predicted_demand, atol=1e-9)


def test_what_if_looks_up_name_effects_before_pairing(spark):
    effects = spark.createDataFrame([("Plate", 10.0)], "level string, effect double")
    model = fc.DemandModel({f: 0.0 for f in fc.FEATURES} | {"prev_demand": 2.0}, 1.0, effects, 1)
    rows = spark.createDataFrame([(1, "Plate"), (2, "Unseen")], "material_id long, material_name string").selectExpr(
        "*", *[f"3D as {f}" for f in fc.FEATURES])
    scenarios = spark.range(7, 9).selectExpr("id as request_id", "if(id = 7, 5D, null) as prev_demand",
                                             *[f"cast(null as double) as {f}" for f in fc.FEATURES[1:]], "true as ok")
    out = fc.what_if_forecast(model, rows, scenarios)
    assert sorted(map(tuple, out.collect())) == [(7, 1, 20.0, 17.0), (7, 2, 11.0, 8.0), (8, 1, 16.0, 13.0), (8, 2, 7.0, 4.0)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Cross") < plan.index("Join LeftOuter")


def test_reorder_alert_picks_largest_gap_lowest_id(spark):
    f = spark.createDataFrame([(1, 40.0), (2, 80.0), (3, 80.0)], "material_id long, predicted_demand double")
    m = spark.createDataFrame([(1, "Plate", "pcs", 10.0), (2, "Bar", "kg", 40.0), (3, "Tube", "pcs", 40.0)],
                              "material_id long, material_name string, unit string, current_stock double") \
        .withColumn("current_stock", F.col("current_stock").cast("decimal(12,2)"))
    latest = spark.createDataFrame([("Bar", 64.0)], "material_name string, demand_qty double")
    r = fc.reorder_alert(f, m, latest).collect()
    assert [(x.material_name, x.unit, x.pct, x.reorder) for x in r] == [("Bar", "kg", 25, 40)]
