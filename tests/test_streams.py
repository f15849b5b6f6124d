"""Streams give their batch results across micro-batch splits and a restart."""

import os
import time

import pytest
from pyspark.sql import functions as F
from steelyard.sources.tables import Tables
from steelyard.streaming import ledger, lockouts as LK, windows as WN


def _split(spark, root, name, key, parts, dest, only=None):
    """Write the table as ``parts`` files in arrival (key) order, oldest first."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    hi = df.agg(F.max(key)).first()[0]
    step = hi // parts + 1
    for i in range(parts) if only is None else only:
        df.where((F.col(key) >= i * step) & (F.col(key) < (i + 1) * step)).coalesce(1) \
            .write.mode("append").parquet(dest)
        time.sleep(1.1)


def _same(a, b):
    """Exact comparison of the two row multisets (collected: the results are small)."""
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = sorted((tuple(r) for r in a.select(*b.columns).collect()), key=key)
    want = sorted((tuple(r) for r in b.collect()), key=key)
    assert got == want


def test_lockouts_stream_survives_restart(spark, root_small, scratch_dir):
    t = Tables(spark, root_small)
    src, sink, ckpt = (os.path.join(scratch_dir, d) for d in ("src", "sink", "ckpt"))
    _split(spark, root_small, "login_attempts", "attempt_id", 6, src, only=range(3))
    LK.stream_lockouts(spark, src, t.users, sink, ckpt, max_files=1)
    _split(spark, root_small, "login_attempts", "attempt_id", 6, src, only=range(3, 6))
    out = LK.stream_lockouts(spark, src, t.users, sink, ckpt, max_files=2)
    _same(out, LK.login_lockouts(t.login_attempts, t.users))


def test_accepted_movements_are_appended_once(spark, root_small, scratch_dir):
    t = Tables(spark, root_small)
    src, sink, ckpt, moves = (os.path.join(scratch_dir, d) for d in ("src", "sink", "ckpt", "moves"))
    run = lambda: ledger.stock_ledger_stream(spark, src, t.users, t.materials, sink, ckpt, max_files=1, movements=moves, first_id=10**6)
    _split(spark, root_small, "api_requests", "request_id", 4, src, only=range(2))
    run()
    first = spark.read.parquet(moves).count()
    _split(spark, root_small, "api_requests", "request_id", 4, src, only=range(2, 4))
    run()
    run()
    found = spark.read.parquet(moves)
    decided = spark.read.parquet(sink).where("outcome = 'accepted'")
    assert 0 < first < found.count() == decided.count() == found.select("movement_id").distinct().count()
    # Opening stock and all rows of a material give its last balance in the stream.
    signed = F.when(F.col("movement_type") == "RECEIPT", F.col("quantity")).otherwise(-F.col("quantity"))
    sums = found.groupBy("material_id").agg(F.sum(signed).alias("moved")).join(t.materials, "material_id")
    last = decided.groupBy("material_id").agg(F.max_by("balance_cents", F.struct("received_at", "request_id")).alias("cents"))
    assert sums.join(last, "material_id").where((F.col("current_stock") + F.col("moved")) * 100 != F.col("cents")).isEmpty()


def test_sessions_gap_of_exactly_thirty_minutes_does_not_split(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc)
    rows = [(1, t0, "a"), (2, t0 + dt.timedelta(minutes=30), "a"), (3, t0 + dt.timedelta(minutes=61), "a")]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, username string")
    out = sorted((r.requests for r in WN.idle_sessions(df).collect()))
    assert out == [1, 2]
