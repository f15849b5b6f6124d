"""Named queries: each takes a session and the folder of raw tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads only
the tables it needs (with declared schemas, one row per key) and composes
the operators; nothing is collected except the small scalars noted in the
operators (the model's 6 x 6 system, id offsets per partition).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, backtest, commissions as comm, consolidation, dashboard, forecast as fc, history, inventory as inv
from ..operators import pages, panel, reports
from ..operators.access import access_decisions as _access
from ..session import use_shop_clock, work_dir
from ..sources import requests as R
from ..sources.tables import Tables, ingest_tables
from ..streaming import ledger as LED
from ..streaming import lockouts as LK
from ..streaming import windows as WN
from . import jobs

# Parameters of the page queries: the inventory search text, the customer
# status filter and the inventory page shown.
SEARCH_TEXT = "  Angle BAR "
STATUS_FILTER = "Active"
PAGE, PAGE_SIZE = 3, 8


def _t(spark: SparkSession, root: str) -> Tables:
    use_shop_clock(spark)
    return Tables(spark, root)


# ---- inventory -------------------------------------------------------------

def stock_status(spark, root):
    return inv.stock_status(_t(spark, root).materials)


def inventory_list(spark, root):
    return inv.inventory_list(_t(spark, root).materials)


def material_catalog(spark, root):
    return inv.material_catalog(_t(spark, root).materials)


def stock_attention(spark, root):
    return inv.stock_attention(_t(spark, root).materials)


def inventory_status_counts(spark, root):
    return inv.inventory_status_counts(_t(spark, root).materials)


def text_search(spark, root):
    return inv.text_search(inv.inventory_list(_t(spark, root).materials), SEARCH_TEXT)


def paginate(spark, root):
    return inv.paginate(inv.inventory_list(_t(spark, root).materials), PAGE, PAGE_SIZE)


def inventory_by_category(spark, root):
    return inv.inventory_by_category(_t(spark, root).materials)


def stock_reconciliation(spark, root):
    t = _t(spark, root)
    return inv.stock_reconciliation(t.materials, t.stock_movements)


def project_material_usage(spark, root):
    t = _t(spark, root)
    return inv.project_material_usage(t.stock_movements, t.projects, t.materials)


def material_history(spark, root):
    t = _t(spark, root)
    return history.material_history(t.materials, t.stored("stock_movements"))


def stock_status_history(spark, root):
    t = _t(spark, root)
    return history.stock_status_history(t.materials, t.stock_movements)


def sales_stock_check(spark, root):
    t = _t(spark, root)
    return history.sales_stock_check(t.transactions, t.stored("stock_movements"), t.materials)


# ---- customers, projects, sales, users --------------------------------------

def customer_consolidation(spark, root):
    t = _t(spark, root)
    return consolidation.customer_consolidation(t.customers, t.projects, t.transactions)


def project_costing(spark, root):
    t = _t(spark, root)
    return history.project_costing(t.projects, t.stock_movements, t.materials, t.transactions)


def customer_activity(spark, root):
    t = _t(spark, root)
    return pages.customer_activity(t.customers, t.projects, t.transactions)


def column_filter(spark, root):
    rows = customer_activity(spark, root)
    return inv.column_filter(rows, "status", STATUS_FILTER).select("position", "customer_code", "status")


def customer_stats(spark, root):
    return pages.customer_stats(customer_activity(spark, root))


def project_list(spark, root):
    t = _t(spark, root)
    return pages.project_list(t.projects, t.customers, t.employees)


def project_stats(spark, root):
    return pages.project_stats(project_list(spark, root))


def transaction_list(spark, root):
    t = _t(spark, root)
    return pages.transaction_list(t.transactions, t.customers, t.projects)


def user_directory(spark, root):
    return pages.user_directory(_t(spark, root).users)


def invoice_totals(spark, root):
    return pages.invoice_totals(_t(spark, root).transactions)


# ---- dashboard and activity ------------------------------------------------------

def dashboard_kpis(spark, root):
    t = _t(spark, root)
    return dashboard.dashboard_kpis(t.projects, t.materials, t.transactions)


def monthly_usage(spark, root):
    return dashboard.monthly_usage(_t(spark, root).stock_movements)


def recent_transactions(spark, root):
    t = _t(spark, root)
    return dashboard.recent_transactions(t.transactions, t.projects)


def latest_month_sales(spark, root):
    return dashboard.latest_month_sales(_t(spark, root).transactions)


def sales_trend(spark, root):
    return dashboard.sales_trend(_t(spark, root).transactions)


def usage_by_period(spark, root):
    return dashboard.usage_by_period(_t(spark, root).stock_movements)


def weekly_activity(spark, root):
    return activity.weekly_activity(_t(spark, root).audit_logs)


def audit_tail(spark, root):
    return activity.audit_tail(_t(spark, root).audit_logs)


# ---- commissions --------------------------------------------------------------------

def commissions(spark, root):
    t = _t(spark, root)
    return comm.commissions(t.employees, t.projects)


def commission_summary(spark, root):
    return comm.commission_summary(commissions(spark, root))


# ---- demand panel -------------------------------------------------------------------

def monthly_movements(spark, root):
    return panel.monthly_movements(_t(spark, root).stock_movements)


def month_grid(spark, root):
    t = _t(spark, root)
    return panel.month_grid(t.materials, t.stock_movements)


def running_inventory(spark, root):
    t = _t(spark, root)
    return panel.running_inventory(t.materials, t.stock_movements).select(
        "material_id", "period_month", "inventory_balance", "inventory_value")


def monthly_transaction_volume(spark, root):
    return panel.monthly_transaction_volume(_t(spark, root).transactions)


def active_projects_by_month(spark, root):
    t = _t(spark, root)
    return panel.active_projects_by_month(t.projects, panel.panel_months(t.stock_movements))


def monthly_demand_refresh(spark, root):
    t = _t(spark, root)
    panel.require_rows(t.materials, "materials")
    panel.require_rows(t.stock_movements, "stock movements")
    return panel.monthly_demand(t.materials, t.stock_movements, t.transactions, t.projects)


def monthly_dataset(spark, root):
    t = _t(spark, root)
    out = panel.monthly_dataset(monthly_demand_refresh(spark, root), t.materials)
    panel.require_rows(out, "monthly panel rows")
    return out


# ---- forecasting --------------------------------------------------------------------

def forecast_run(spark, root) -> fc.ForecastRun:
    t = _t(spark, root)
    return fc.run_forecast(t.materials, t.stock_movements, t.transactions, t.projects)


def lag_features(spark, root):
    t = _t(spark, root)
    return fc.lag_features(monthly_dataset(spark, root))


def chronological_split(spark, root):
    return fc.chronological_split(lag_features(spark, root)).select("material_id", "period_month", "is_test")


def design_matrix(spark, root):
    return fc.design_matrix(fc.chronological_split(lag_features(spark, root)))


def demand_model_coefficients(spark, root):
    return forecast_run(spark, root).coefficients()


def holdout_predictions(spark, root):
    return forecast_run(spark, root).predictions()


def forecast_model_metrics(spark, root):
    return forecast_run(spark, root).metrics()


def next_month_features(spark, root):
    t = _t(spark, root)
    return fc.next_month_features(monthly_dataset(spark, root),
                                  fc.scheduled_projects(t.projects, t.stock_movements))


def scheduled_projects(spark, root):
    t = _t(spark, root)
    return fc.scheduled_projects(t.projects, t.stock_movements)


def demand_forecast_run(spark, root):
    return forecast_run(spark, root).forecasts


def what_if_forecast(spark, root):
    run = forecast_run(spark, root)
    return run.what_if(fc.forecast_scenarios(_t(spark, root).api_requests))


def forecast_trend(spark, root):
    return fc.forecast_trend(forecast_run(spark, root).forecasts)


def forecast_backtest(spark, root):
    return backtest.forecast_backtest(monthly_dataset(spark, root))


def forecast_vs_actual(spark, root):
    run = forecast_run(spark, root)
    return fc.forecast_vs_actual(run.panel, run.forecasts)


def _as_of(spark, root) -> dt.datetime:
    """Run time stamp of a job over the tables: the end of the latest ledger day."""
    d = _t(spark, root).stock_movements.select(F.max("movement_date")).collect()[0][0]
    d = d or dt.date(1970, 1, 1)
    return dt.datetime(d.year, d.month, d.day)


def latest_forecasts(spark, root):
    run = forecast_run(spark, root)
    store = fc.forecast_store_rows(run.forecasts, _as_of(spark, root))
    return fc.latest_forecasts(store, _t(spark, root).materials)


def latest_metrics(spark, root):
    run = forecast_run(spark, root)
    store = fc.metrics_store_rows(run.metrics(), _as_of(spark, root)).withColumn("metric_id", F.lit(1).cast("long"))
    return fc.latest_metrics(store)


def latest_demand(spark, root):
    return fc.latest_demand(monthly_dataset(spark, root))


def reorder_alert(spark, root):
    t = _t(spark, root)
    run = forecast_run(spark, root)
    return fc.reorder_alert(run.forecasts, t.materials, fc.latest_demand(run.dataset))


# ---- reports -------------------------------------------------------------------------

def inventory_report(spark, root):
    return reports.inventory_report(_t(spark, root).materials)


def customer_report(spark, root):
    return reports.customer_report(customer_activity(spark, root))


def project_report(spark, root):
    t = _t(spark, root)
    return reports.project_report(t.projects, t.customers)


def transaction_report(spark, root):
    t = _t(spark, root)
    return reports.transaction_report(t.transactions, t.customers)


def commission_report(spark, root):
    return reports.commission_report(commissions(spark, root))


def forecast_report(spark, root):
    t = _t(spark, root)
    run = forecast_run(spark, root)
    return reports.forecast_report(run.forecasts, t.materials, run.metrics())


REPORT_QUERIES = {"inventory": inventory_report, "customer": customer_report,
                  "project": project_report, "transaction": transaction_report,
                  "commission": commission_report, "forecast": forecast_report}


def report_export(spark, root, out_dir: str | None = None, audit_dir: str | None = None):
    """Export every report in every format to a fresh folder; one row, and one audit row, per file written."""
    use_shop_clock(spark)
    out_dir = out_dir or work_dir(spark)
    built = {key: build(spark, root) for key, build in REPORT_QUERIES.items()}
    return jobs.export_reports(spark, built, reports.EXPORT_FORMATS, out_dir, audit_dir or f"{out_dir}-audit", _as_of(spark, root))


# ---- ingest, quality and access ------------------------------------------------------

def table_ingest(spark, root, out_dir: str | None = None):
    use_shop_clock(spark)
    return ingest_tables(spark, root, out_dir or work_dir(spark))


def access_decisions(spark, root):
    t = _t(spark, root)
    return _access(t.api_requests, t.users)


def oversized_fields(spark, root):
    return R.oversized_fields(_t(spark, root).api_requests)


# ---- change batches -------------------------------------------------------------------


CHANGE_PATHS = [
                ]


def _changes(t: Tables) -> DataFrame:
    """The authorised change requests of the log, computed once per Tables."""
    if "_changes" not in t._cache:
        from ..operators.access import authorise
        t._cache["_changes"] = authorise(t.api_requests, t.users, CHANGE_PATHS)
    return t._cache["_changes"]


# ---- event logs --------------------------------------------------------------------------


def login_lockouts_batch(spark, root):
    t = _t(spark, root)
    return LK.login_lockouts(t.login_attempts, t.users)


def rate_limit_breaches_batch(spark, root):
    return WN.rate_limit_breaches(_t(spark, root).api_requests)


def idle_sessions_batch(spark, root):
    return WN.idle_sessions(_t(spark, root).api_requests)


def request_log_batch(spark, root):
    r = _t(spark, root).api_requests
    ok = F.when(F.col("body").isNotNull(), R.is_object(F.try_parse_json("body")))
    return r.select(*r.columns, ok.alias("body_ok"))


# ---- streams over the table files --------------------------------------------------------


def _files(root: str, name: str) -> str:
    """Glob of a table's Parquet files (a single file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def _stream_dirs(spark) -> tuple[str, str]:
    base = work_dir(spark)
    return f"{base}/sink", f"{base}/checkpoint"


def stock_ledger_stream(spark, root):
    t = _t(spark, root)
    sink, ckpt = _stream_dirs(spark)
    first_id = t.stock_movements.agg(F.coalesce(F.max("movement_id"), F.lit(0)) + 1).first()[0]
    return LED.stock_ledger_stream(spark, _files(root, "api_requests"), t.users, t.materials, sink, ckpt,
                                   movements=f"{sink}-movements", first_id=first_id)


def login_lockouts(spark, root):
    t = _t(spark, root)
    sink, ckpt = _stream_dirs(spark)
    return LK.stream_lockouts(spark, _files(root, "login_attempts"), t.users, sink, ckpt)


def rate_limit_breaches(spark, root):
    use_shop_clock(spark)
    sink, ckpt = _stream_dirs(spark)
    return WN.stream_rate_limits(spark, _files(root, "api_requests"), sink, ckpt)


def idle_sessions(spark, root):
    use_shop_clock(spark)
    sink, ckpt = _stream_dirs(spark)
    return WN.stream_sessions(spark, _files(root, "api_requests"), sink, ckpt)


def permission_matrix(spark, root):
    from ..operators.access import permission_matrix as matrix
    return matrix(_t(spark, root).users)
