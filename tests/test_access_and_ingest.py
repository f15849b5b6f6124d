"""Access decisions on hand cases, table ingest counts and schema checks, id sequences."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from steelyard.operators.access import access_decisions
from steelyard.sources.stores import sequence_ids
from steelyard.sources.tables import SchemaMismatch, ingest_tables, read_raw


def test_access_decisions_first_match(spark):
    # Accounts and requests made up for the test.
    users = spark.createDataFrame([("ana", "Inventory Personnel"), ("mo", "Management/Owner")],
                                  "username string, role string")
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("ana", "POST", "/api/inventory/stock-out", json.dumps({"itemId": "MAT-0001", "qty": 1})),
            ("ana", "GET", "/api/transactions", None),
            (None, "GET", "/api/dashboard", None),
            (None, "POST", "/api/login", json.dumps({"username": "ana"})),
            ("mo", "GET", "/api/reports/inventory/pdf", None),
            ("mo", "POST", "/api/inventory/save", json.dumps({"name": "x" * 501})),
            ("ghost", "GET", "/api/me", None),
            ("ghost", "GET", "/api/forecast", None)]
    reqs = spark.createDataFrame([(i, t0, "10.0.0.1", u, m, p, b) for i, (u, m, p, b) in enumerate(rows, 1)],
                                 "request_id long, received_at timestamp, client_ip string, username string, "
                                 "method string, path string, body string")
    got = {r.request_id: (r.module, r.decision) for r in access_decisions(reqs, users).collect()}
    assert [got[i] for i in range(1, 9)] == [
        ("inventory", "allowed"), ("transactions", "forbidden"), (None, "unauthenticated"),
        (None, "public"), ("reports", "allowed"), ("inventory", "too_long"), (None, "allowed"),
        ("forecasting", "forbidden")]


def test_ingest_counts_repeats(spark, root_small, scratch_dir):
    report = {r.table_name: r for r in ingest_tables(spark, root_small, scratch_dir).collect()}
    for name, r in report.items():
        t = pq.read_table(os.path.join(root_small, f"{name}.parquet"))
        key = t.column_names[0]
        assert r.rows_read == t.num_rows
        assert r.rows_kept == len(set(t.column(key).to_pylist()))
        assert r.repeats == r.rows_read - r.rows_kept
        assert spark.read.parquet(os.path.join(scratch_dir, name)).count() == r.rows_kept


def test_ingest_removes_repeats_from_every_table(spark, root_tiny, scratch_dir):
    names = ["customers", "materials"]
    for name in names:
        rows = read_raw(spark, root_tiny, name)
        rows.union(rows.limit(3)).write.parquet(os.path.join(scratch_dir, "in", f"{name}.parquet"))
    out = os.path.join(scratch_dir, "out")
    for r in ingest_tables(spark, os.path.join(scratch_dir, "in"), out, names).collect():
        assert r.repeats == 3 and spark.read.parquet(os.path.join(out, r.table_name)).count() == r.rows_kept == r.rows_read - 3


def test_schema_mismatch_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "materials.parquet")
    # A made-up materials file whose id column has the wrong type.
    spark.createDataFrame([("1", "MAT-0001")], "material_id string, material_code string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch_dir, "materials")


def test_sequence_ids_are_consecutive(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 2)
    ids = [r.seq for r in sequence_ids(df, "seq", 501).collect()]
    assert sorted(ids) == list(range(501, 1501))
