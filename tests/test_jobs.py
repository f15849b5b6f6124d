"""Jobs that write: idempotent panel upsert, forecast stores and request split."""

import datetime as dt
import os

from pyspark.sql import functions as F
from steelyard.operators import panel as P
from steelyard.plans import jobs
from steelyard.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1, 6, 0)


def test_panel_upsert_is_idempotent_and_keeps_ids(spark, root_tiny, scratch_dir):
    t = Tables(spark, root_tiny)
    d = lambda n: os.path.join(scratch_dir, n)
    first = jobs.refresh_monthly_demand(spark, t, d("none"), d("panel1"), d("audit"), AS_OF)
    second = jobs.refresh_monthly_demand(spark, t, d("panel1"), d("panel2"), d("audit"), AS_OF)
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0
    assert first.select("id").distinct().count() == first.count()
    assert spark.read.parquet(d("audit")).where("action = 'AGGREGATE_MONTHLY_DEMAND'").count() == 2


def test_panel_continued_from_new_rows_equals_a_rebuild(spark, root_tiny, scratch_dir):
    t = Tables(spark, root_tiny)
    d = lambda n: os.path.join(scratch_dir, n)
    ledger = t.stock_movements
    # Rows made up for the test: one before the first month, one in the middle, a large issue and a later month.
    last = ledger.agg(F.max("movement_id")).first()[0]
    day = ledger.agg(F.min("movement_date"), F.max("movement_date")).first()
    posted = [(last + 1, 1, "ISSUANCE", 7, day[0] - dt.timedelta(40)), (last + 2, 2, "ISSUANCE", 900000, day[0] + dt.timedelta(70)),
              (last + 3, 2, "RECEIPT", 5, day[1] + dt.timedelta(60)), (last + 4, 1, "RECEIPT", 3, day[0] + dt.timedelta(70))]
    new = spark.createDataFrame([(*row, None, None) for row in posted], "a long, b long, c string, d int, e date, f long, g string").toDF(*ledger.columns)
    new = new.withColumn("quantity", F.col("quantity").cast("decimal(12,2)"))
    steps = [ledger.where(F.col("movement_id") <= last // 2), ledger, ledger.unionByName(new), ledger.unionByName(new)]
    for i, rows in enumerate(steps):
        place = lambda k: {"panel": d(f"panel{k}"), "totals": d(f"totals{k}")}
        panel = jobs.continue_monthly_demand(spark, t.replace(stock_movements=rows), place(i), place(i + 1), d("audit"), AS_OF)
        full = P.monthly_demand(t.materials, rows, t.transactions, t.projects)
        months = full.select("period_month").distinct()
        kept = panel.drop("id").join(months, "period_month", "left_semi").select(full.columns)
        assert sorted(kept.collect()) == sorted(full.collect())
    assert spark.read.parquet(d("panel3")).exceptAll(spark.read.parquet(d("panel4"))).isEmpty()


def test_forecast_job_writes_stores(spark, root_small, scratch_dir):
    t = Tables(spark, root_small)
    d = lambda n: os.path.join(scratch_dir, n)
    stores = {"panel": d("p0"), "forecasts": d("f0"), "metrics": d("metrics")}
    outs = {"panel": d("p1"), "forecasts": d("f1")}
    f = jobs.run_demand_forecast(spark, t, stores, outs, d("audit"), AS_OF)
    assert spark.read.parquet(d("f1")).count() == f.count()
    again = jobs.run_demand_forecast(spark, t, {"panel": d("p1"), "forecasts": d("f1"), "metrics": d("metrics")},
                                     {"panel": d("p2"), "forecasts": d("f2")}, d("audit"), AS_OF)
    f1, f2 = spark.read.parquet(d("f1")), spark.read.parquet(d("f2"))
    assert f1.count() == f2.count() and f1.exceptAll(f2).count() == 0
    m = spark.read.parquet(d("metrics"))
    assert sorted(r.metric_id for r in m.collect()) == [1, 2]
    assert spark.read.parquet(d("audit")).where("action = 'RUN_FORECAST'").count() == 2


def test_split_requests(spark, root_small, scratch_dir):
    t = Tables(spark, root_small)
    d = lambda n: os.path.join(scratch_dir, n)
    tagged = jobs.split_requests(t, d("ok"), d("bad"))
    ok, bad = spark.read.parquet(d("ok")), spark.read.parquet(d("bad"))
    assert ok.count() + bad.count() == tagged.count()
    assert bad.where(F.col("rule").isNull()).count() == 0


def test_sign_in_replay_writes_final_account_state(spark, root_small, scratch_dir):
    t = Tables(spark, root_small)
    out = jobs.replay_sign_ins(spark, t, os.path.join(scratch_dir, "users"))
    users = spark.read.parquet(os.path.join(scratch_dir, "users"))
    assert users.count() == t.users.count()
    last = (out.where("outcome != 'unknown'").join(t.login_attempts.select("attempt_id", "attempted_at"), "attempt_id")
            .groupBy("username").agg(F.max_by("failed_count", F.struct("attempted_at", "attempt_id")).alias("n")))
    j = users.join(last, "username").where(F.col("failed_attempts") != F.col("n"))
    assert j.count() == 0


def _shop(spark, root, bodies):
    """The sample tables with a request log made up for the test: (path, body) by an active administrator."""
    t = Tables(spark, root)
    admin = t.users.where("is_active and role = 'System Administrator'").agg(F.min("username")).first()[0]
    rows = [(i, AS_OF, "198.51.100.7", admin, "POST", path, body) for i, (path, body) in enumerate(bodies, 1)]
    return t.replace(api_requests=spark.createDataFrame(rows, t.api_requests.schema))
