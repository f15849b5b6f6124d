"""Jobs that write: they compute with the operators and store snapshots, appends and audit rows.

Every job writes to folders given as arguments and never overwrites a folder
it reads: a snapshot goes to a new folder (by convention named by run), and
appends add files to a store folder. Writing an audit row never fails a job.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import changes as C
from ..operators import forecast as fc
from ..operators import panel as P
from ..operators import posting as PO
from ..operators import consolidation, quality, replay
from ..operators.audit import audit_rows
from ..sources import requests as R
from ..sources import schemas as S
from ..sources.stores import upsert
from ..sources.tables import Tables

log = logging.getLogger(__name__)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_store(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A stored table, or None when the folder does not exist yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else None


def append_audit(spark: SparkSession, audit_dir: str, rows: DataFrame) -> None:
    """Append audit rows (username, action, details, logged_at); failures are logged, not raised."""
    try:
        rows.select("username", "action", "details", F.col("logged_at").cast("timestamp_ntz")) \
            .write.mode("append").parquet(audit_dir)
    except Exception:  # an audit failure must never fail the job
        log.exception("could not append audit rows to %s", audit_dir)


def _audit_row(spark, action: str, details: str, as_of: dt.datetime, username: str = "system") -> DataFrame:
    return spark.createDataFrame([(username, action, details, as_of)],
                                 "username string, action string, details string, logged_at timestamp")


def refresh_monthly_demand(spark: SparkSession, tables: Tables, store: str, out: str, audit_dir: str,
                           as_of: dt.datetime) -> DataFrame:
    """Upsert the rebuilt panel into the stored panel; write the new snapshot to ``out``.

    Stored keys keep their ids, other stored rows stay, and a rerun on the
    same input gives the same store. Returns the new snapshot.
    """
    P.require_rows(tables.materials, "materials")
    P.require_rows(tables.stock_movements, "stock movements")
    panel = P.monthly_demand(tables.materials, tables.stock_movements, tables.transactions, tables.projects)
    return _store_panel(spark, panel, store, out, audit_dir, as_of)


def continue_monthly_demand(spark: SparkSession, tables: Tables, stores: dict[str, str], outs: dict[str, str], audit_dir: str,
                            as_of: dt.datetime) -> DataFrame:
    """Refresh the stored panel from the ledger rows posted since the last call; equals a full rebuild.

    ``stores`` and ``outs`` name 'panel' and 'totals' (read and new snapshot
    folders). The totals hold one row per material and month and the highest
    movement_id counted; the filter on it reaches the scan, so older parts of
    the ledger aren't read again. New rows may be dated in any month. They need
    higher ids than all rows before, as stock posting gives them. After rows
    were deleted or changed, start again from a totals folder that doesn't exist.
    """
    P.require_rows(tables.materials, "materials")
    before = read_store(spark, stores["totals"], S.MONTHLY_TOTALS)
    counted = None if before is None else before.agg(F.max("last_movement_id")).first()[0]
    ledger = tables.stock_movements
    fresh = ledger if counted is None else ledger.where(F.col("movement_id") > counted)
    P.monthly_totals(fresh, before).write.mode("errorifexists").parquet(outs["totals"])
    totals = spark.read.schema(S.MONTHLY_TOTALS).parquet(outs["totals"])
    P.require_rows(totals, "stock movements")
    panel = P.monthly_demand(tables.materials, ledger, tables.transactions, tables.projects, totals.drop("last_movement_id"))
    return _store_panel(spark, panel, stores["panel"], outs["panel"], audit_dir, as_of)


def _store_panel(spark: SparkSession, panel: DataFrame, store: str, out: str, audit_dir: str, as_of: dt.datetime) -> DataFrame:
    """Write the stored panel with the rows of ``panel`` replaced or added, and append the audit row."""
    new = upsert(read_store(spark, store, S.MONTHLY_DEMAND), panel, ["material_id", "period_month"], "id")
    new.write.mode("errorifexists").parquet(out)
    snapshot = spark.read.schema(S.MONTHLY_DEMAND).parquet(out)
    n = snapshot.count()
    append_audit(spark, audit_dir, _audit_row(spark, "AGGREGATE_MONTHLY_DEMAND",
                                              f"Rebuilt {n} monthly rows.", as_of))
    return snapshot


def run_demand_forecast(spark: SparkSession, tables: Tables, stores: dict[str, str], outs: dict[str, str],
                        audit_dir: str, as_of: dt.datetime, username: str = "system") -> DataFrame:
    """Refresh the panel, fit, evaluate and forecast; upsert forecasts and append metrics.

    ``stores`` and ``outs`` name 'panel' and 'forecasts' (read and new
    snapshot folders); ``stores['metrics']`` is appended to. Returns the
    forecast rows of this run.
    """
    panel = refresh_monthly_demand(spark, tables, stores["panel"], outs["panel"], audit_dir, as_of)
    run = fc.run_forecast(tables.materials, tables.stock_movements, tables.transactions, tables.projects,
                          panel=panel.drop("id"))
    rows = fc.forecast_store_rows(run.forecasts, as_of)
    key = ["material_id", "forecast_month", "model_name"]
    upsert(read_store(spark, stores["forecasts"], S.FORECAST_RESULTS), rows, key, "forecast_id") \
        .write.mode("errorifexists").parquet(outs["forecasts"])
    metrics = fc.metrics_store_rows(run.metrics(), as_of)
    old = read_store(spark, stores["metrics"], S.MODEL_METRICS)
    start = old.agg(F.coalesce(F.max("metric_id"), F.lit(0))).first()[0] + 1 if old is not None else 1
    metrics.withColumn("metric_id", F.lit(start).cast("long")).select(*S.MODEL_METRICS.names) \
        .write.mode("append").parquet(stores["metrics"])
    m = run.metrics().first()
    append_audit(spark, audit_dir, _audit_row(
        spark, "RUN_FORECAST", f"{fc.MODEL_NAME}: R2={m.r2}, MAE={m.mae}.", as_of, username))
    return run.forecasts


def _apply_saves(spark: SparkSession, snapshot: DataFrame, saves: DataFrame, entity: str, name: str,
                 schema: StructType, out: str, audit_dir: str) -> DataFrame:
    """Write a table's snapshot after its saves and append an audit row for each applied save."""
    snapshot.write.mode("errorifexists").parquet(out)
    append_audit(spark, audit_dir, audit_rows(
        saves.where("ok"),
        F.when(F.col("edit_code").isNotNull(), f"{entity.upper()}_UPDATED").otherwise(f"{entity.upper()}_ADDED"),
        F.concat(F.lit(f"Saved {entity} "), F.coalesce("edit_code", name))))
    return spark.read.schema(schema).parquet(out)


def apply_material_saves(spark: SparkSession, tables: Tables, out: str, audit_dir: str) -> DataFrame:
    """Write the materials snapshot after the logged saves and append their audit rows."""
    saves = C.material_saves(tables.api_requests, tables.users)
    snapshot, _ = C.merge_materials(tables.materials, saves)
    return _apply_saves(spark, snapshot, saves, "material", "material_name", S.MATERIALS, out, audit_dir)


def apply_customer_saves(spark: SparkSession, tables: Tables, out: str, audit_dir: str) -> DataFrame:
    """Write the customers snapshot after the logged saves and append their audit rows."""
    saves = C.customer_saves(tables.api_requests, tables.users)
    snapshot, _ = C.merge_customers(tables.customers, saves)
    return _apply_saves(spark, snapshot, saves, "customer", "name", S.CUSTOMERS, out, audit_dir)


def apply_project_saves(spark: SparkSession, tables: Tables, out: str, audit_dir: str) -> DataFrame:
    """Write the projects snapshot after the logged saves and append their audit rows."""
    saves = C.project_saves(tables.api_requests, tables.users, tables.customers)
    snapshot, _ = C.merge_projects(tables.projects, saves)
    return _apply_saves(spark, snapshot, saves, "project", "project_name", S.PROJECTS, out, audit_dir)


def _apply_deletes(spark: SparkSession, tables: Tables, path: str, action: str, left: dict[str, DataFrame],
                   outs: dict[str, str], audit_dir: str) -> None:
    """Write what deletes leave of each table and append an audit row for each delete request."""
    for name, rows in left.items():
        rows.write.mode("errorifexists").parquet(outs[name])
    requests = C.change_requests(tables.api_requests, tables.users, path)
    append_audit(spark, audit_dir, audit_rows(
        requests, F.lit(action), F.concat(F.lit("Delete request for "), F.coalesce(R.text("id"), F.lit("?")))))


def apply_material_deletes(spark: SparkSession, tables: Tables, outs: dict[str, str], audit_dir: str) -> DataFrame:
    """Write 'materials' and 'stock_movements' without the deleted materials, to the folders in ``outs``; one row per request."""
    t = tables
    outcome, materials, movements = C.delete_materials(t.api_requests, t.users, t.materials, t.stock_movements)
    _apply_deletes(spark, t, C.MATERIAL_DELETE, "MATERIAL_DELETED",
                   {"materials": materials, "stock_movements": movements}, outs, audit_dir)
    return outcome


def apply_customer_deletes(spark: SparkSession, tables: Tables, outs: dict[str, str], audit_dir: str) -> DataFrame:
    """Write the 'customers' left, and 'projects' and 'transactions' unlinked from the others; one row per request."""
    t = tables
    outcome, customers, projects, sales = C.delete_customers(t.api_requests, t.users, t.customers, t.projects, t.transactions)
    _apply_deletes(spark, t, C.CUSTOMER_DELETE, "CUSTOMER_DELETED",
                   {"customers": customers, "projects": projects, "transactions": sales}, outs, audit_dir)
    return outcome


def apply_project_deletes(spark: SparkSession, tables: Tables, outs: dict[str, str], audit_dir: str) -> DataFrame:
    """Write the 'projects' left, and 'transactions' and 'stock_movements' unlinked from the others; one row per request."""
    t = tables
    outcome, projects, sales, movements = C.delete_projects(t.api_requests, t.users, t.projects, t.transactions, t.stock_movements)
    _apply_deletes(spark, t, C.PROJECT_DELETE, "PROJECT_DELETED",
                   {"projects": projects, "transactions": sales, "stock_movements": movements}, outs, audit_dir)
    return outcome


def consolidate_customers(tables: Tables, outs: dict[str, str]) -> DataFrame:
    """Write 'customers' without the merged ones, and 'projects' and 'transactions' linked to the masters; one row per customer."""
    t = tables
    masters = consolidation.customer_masters(t.customers).where("customer_id = master_id").select("customer_id")
    t.customers.join(masters, "customer_id", "left_semi").write.mode("errorifexists").parquet(outs["customers"])
    for name in ("projects", "transactions"):
        consolidation.relinked(t[name], t.customers).write.mode("errorifexists").parquet(outs[name])
    return consolidation.customer_consolidation(t.customers, t.projects, t.transactions)


def post_stock_requests(spark: SparkSession, tables: Tables, outs: dict[str, str], audit_dir: str) -> DataFrame:
    """Post stock requests and sales; write materials with new stock, append movements and sales.

    ``outs``: 'materials' (new snapshot), 'movements' and 'transactions'
    (appended to). New movement and transaction ids continue after the
    stored maxima in request order.
    """
    from ..sources.stores import sequence_ids

    t = tables
    stock, sales, closing = PO.post_stock_and_sales(t.api_requests, t.users, t.materials, t.customers, t.projects)
    t.materials.drop("current_stock").join(closing, "material_id").select(*S.MATERIALS.names) \
        .write.mode("errorifexists").parquet(outs["materials"])
    ok_stock = stock.where(F.col("outcome") == "accepted").select(
        "received_at", "request_id", "material_id", "movement_type", "quantity",
        F.lit(None).cast("long").alias("project_id"), F.col("note").alias("remarks"))
    ok_sales = sales.where(F.col("outcome") == "accepted")
    sold = ok_sales.where(F.col("material_id").isNotNull()).select(
        "received_at", "request_id", "material_id", F.lit("ISSUANCE").alias("movement_type"), "quantity",
        "project_id", F.lit("Sold via transaction").alias("remarks"))
    moves = ok_stock.unionByName(sold).orderBy("received_at", "request_id")
    start = t.stock_movements.agg(F.coalesce(F.max("movement_id"), F.lit(0)) + 1).first()[0]
    sequence_ids(moves, "movement_id", start).select(
        "movement_id", "material_id", "movement_type", "quantity",
        F.to_date("received_at").alias("movement_date"), "project_id", "remarks") \
        .write.mode("append").parquet(outs["movements"])
    tstart = t.transactions.agg(F.coalesce(F.max("transaction_id"), F.lit(0)) + 1).first()[0]
    sequence_ids(ok_sales.orderBy("received_at", "request_id"), "transaction_id", tstart).select(
        "transaction_id", "project_id", "customer_id", "customer_name",
        F.to_date("received_at").alias("txn_date"), "amount", "material_name", "quantity", "unit_price",
        "payment_status", "payment_method").write.mode("append").parquet(outs["transactions"])
    append_audit(spark, audit_dir, ok_sales.select(
        F.coalesce("username", F.lit("system")).alias("username"), F.lit("TRANSACTION_CREATED").alias("action"),
        F.concat_ws(" ", "material_name", F.lit("x"), F.col("quantity").cast("string")).alias("details"),
        F.col("received_at").alias("logged_at")).unionByName(ok_stock.join(
            stock.select("request_id", "username"), "request_id").select(
        F.coalesce("username", F.lit("system")).alias("username"),
        F.when(F.col("movement_type") == "RECEIPT", "STOCK_IN").otherwise("STOCK_OUT").alias("action"),
        F.concat_ws(" ", F.col("quantity").cast("string"), F.lit("of material"),
                    F.col("material_id").cast("string")).alias("details"),
        F.col("received_at").alias("logged_at"))))
    return stock


def replay_change_requests(tables: Tables, outs: dict[str, str], audit_dir: str) -> DataFrame:
    """Write all five business tables after every change request of the log, and append the audit rows; one row per request."""
    t = tables
    done = replay.replay_requests(t.api_requests, t.users, t.materials, t.customers, t.projects)
    for name, rows in done.tables(t.materials, t.customers, t.projects, t.stock_movements, t.transactions).items():
        rows.write.mode("errorifexists").parquet(outs[name])
    append_audit(t.spark, audit_dir, done.audits)
    return done.outcomes


def split_requests(tables: Tables, accepted_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid write-requests to one folder and invalid ones, with their rule, to another."""
    accepted, quarantined = quality.split_validated(tables.api_requests)
    accepted.write.mode("errorifexists").parquet(accepted_dir)
    quarantined.write.mode("errorifexists").parquet(quarantine_dir)
    return quality.request_validation(tables.api_requests)


def export_reports(spark: SparkSession, reports_by_key: dict[str, DataFrame], formats: list[str], out_dir: str,
                   audit_dir: str, as_of: dt.date, username: str = "system") -> DataFrame:
    """Export each report in each format and append one REPORT_EXPORTED audit row per file.

    Unknown keys are rejected before anything is written.
    """
    from ..operators import reports as RP
    from ..session import materialize

    unknown = [k for k in reports_by_key if k not in RP.REPORTS]
    if unknown:
        raise KeyError(f"Unknown report keys: {unknown}")
    rows = []
    for key, report in reports_by_key.items():
        report = materialize(report)
        for fmt in formats:
            rows.append(RP.export_report(report, key, fmt, out_dir, as_of))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = materialize(out)
    stamp = dt.datetime(as_of.year, as_of.month, as_of.day)
    append_audit(spark, audit_dir, out.select(
        F.lit(username).alias("username"), F.lit("REPORT_EXPORTED").alias("action"),
        F.concat_ws(".", "name", "format").alias("details"), F.lit(stamp).alias("logged_at")))
    return out


def replay_sign_ins(spark: SparkSession, tables: Tables, users_out: str) -> DataFrame:
    """Replay the sign-in log and write users with their final failure count and lock."""
    from ..streaming import lockouts as LK

    outcomes = LK.login_lockouts(tables.login_attempts, tables.users)
    LK.final_account_state(outcomes, tables.login_attempts, tables.users).write.mode("errorifexists").parquet(users_out)
    return outcomes
