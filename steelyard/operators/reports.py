"""Display reports: rows of display strings, with titles and column headings.

All output formats are written from the same report rows, so a preview and
an exported file can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import EM_DASH, VAT_RATE, general_number, money, or_default, padded_code, relabel
from ..functions import stock_status as status_of
from ..functions import trimmed_number
from .common import date_text, with_position
from .pages import DISPLAY_STATUS


@dataclass(frozen=True)
class ReportSpec:
    key: str
    title: str
    subtitle: str
    file_stem: str
    columns: tuple[str, ...]   # output columns after ``position``
    headings: tuple[str, ...]  # column titles, in the same order


# Report titles, file names and column headings as shown to users.
REPORTS = {
    "inventory": ReportSpec("inventory", "Inventory Report", "Stock levels and valuation",
                            "Inventory_Report",
                            ("item", "category", "qty", "unit_price", "value", "status"),
                            ("Item", "Category", "Qty", "Unit Price", "Value", "Status")),
    "customer": ReportSpec("customer", "Customer Report", "Accounts and activity", "Customer_Report",
                           ("customer", "contact", "status", "projects", "transactions"),
                           ("Customer", "Contact", "Status", "Projects", "Transactions")),
    "project": ReportSpec("project", "Project Report", "Status and budgets", "Project_Report",
                          ("project", "customer", "status", "progress", "budget", "due"),
                          ("Project", "Customer", "Status", "Progress", "Budget", "Due")),
    "transaction": ReportSpec("transaction", "Client Transaction Report", "Invoices incl. 12% VAT",
                              "Transaction_Report",
                              ("invoice", "customer", "material", "qty", "total", "status", "date"),
                              ("Invoice", "Customer", "Material", "Qty", "Total", "Status", "Date")),
    "commission": ReportSpec("commission", "Commission Report",
                             "Per-employee summary — computed from completed projects",
                             "Commission_Report",
                             ("employee", "role", "completed", "rate", "sales", "monthly"),
                             ("Employee", "Role", "Completed", "Rate", "Sales", "Monthly Commission")),
    "forecast": ReportSpec("forecast", "Demand Forecast Report", "Predicted demand for the coming month",
                           "Forecast_Report",
                           ("material", "month", "predicted", "current_stock", "trend", "model_fit"),
                           ("Material", "Month", "Predicted", "Current Stock", "Trend", "Model Fit")),
}


def inventory_report(materials: DataFrame) -> DataFrame:
    rows = materials.select(
        "material_id", "material_name", F.col("material_name").alias("item"),
        or_default("category", EM_DASH).alias("category"),
        F.concat(general_number("current_stock"), F.lit(" "), F.col("unit")).alias("qty"),
        money("unit_cost").alias("unit_price"),
        money(F.col("current_stock") * F.col("unit_cost")).alias("value"),
        status_of("current_stock", "reorder_level").alias("status"))
    return with_position(rows, "material_name", "material_id").select(
        "position", *REPORTS["inventory"].columns)


def customer_report(activity: DataFrame) -> DataFrame:
    """From customer_activity rows, in the same order."""
    return activity.select(
        "position", F.col("name").alias("customer"), or_default("contact", EM_DASH).alias("contact"),
        "status", F.col("projects").cast("string").alias("projects"),
        F.col("txns").cast("string").alias("transactions"))


def project_report(projects: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", F.col("name").alias("_customer"))
    j = projects.where(F.col("project_code").isNotNull()).join(cust, "customer_id", "left")
    rows = j.select(
        "project_id", "start_date", F.col("project_name").alias("project"),
        F.coalesce("_customer", F.lit(EM_DASH)).alias("customer"),
        relabel("status", DISPLAY_STATUS).alias("status"),
        F.concat(F.coalesce("progress", F.lit(0)).cast("string"), F.lit("%")).alias("progress"),
        money("budget").alias("budget"), date_text("end_date", EM_DASH).alias("due"))
    return with_position(rows, F.col("start_date").desc(), F.col("project_id").desc()).select(
        "position", *REPORTS["project"].columns)


def transaction_report(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", F.col("name").alias("_customer"))
    j = transactions.join(cust, "customer_id", "left")
    zero = F.lit(0).cast("decimal(12,2)")
    total = (F.coalesce("quantity", zero) * F.coalesce("unit_price", zero)
             * (F.lit(1) + F.lit(VAT_RATE).cast("decimal(3,2)")))
    rows = j.select(
        "transaction_id", "txn_date", padded_code("TXN-", "transaction_id", 4).alias("invoice"),
        F.coalesce("_customer", F.lit(EM_DASH)).alias("customer"),
        F.coalesce("material_name", F.lit(EM_DASH)).alias("material"),
        trimmed_number("quantity").alias("qty"), money(total).alias("total"),
        or_default("payment_status", "Pending").alias("status"),
        date_text("txn_date", EM_DASH).alias("date"))
    return with_position(rows, F.col("txn_date").desc(), F.col("transaction_id").desc()).select(
        "position", *REPORTS["transaction"].columns)


def commission_report(rows: DataFrame) -> DataFrame:
    """From commissions rows, in the same order."""
    return rows.select(
        "position", F.col("name").alias("employee"), "role",
        F.col("completed").cast("string").alias("completed"),
        F.concat(general_number("rate"), F.lit("%")).alias("rate"),
        money("total_sales").alias("sales"), money("monthly").alias("monthly"))


def _six(c: str):
    return F.col(c).cast("decimal(14,6)").cast("string")


def forecast_report(forecasts: DataFrame, materials: DataFrame, metrics: DataFrame) -> DataFrame:
    """Forecast rows by material name with the run's fit metrics in the subtitle.

    The one-row metrics are read through scalar subqueries.
    """
    m = metrics.select(
        F.concat(F.lit(REPORTS["forecast"].subtitle + " — MAE "), _six("mae"),
                 F.lit(", RMSE "), _six("rmse"),
                 F.lit(", MAPE "), F.coalesce(_six("mape"), F.lit("None")),
                 F.lit("%, R² "), _six("r2")).alias("subtitle"),
        F.concat(F.lit("R² "), _six("r2")).alias("fit"))
    subtitle = m.select("subtitle").scalar()
    fit = m.select("fit").scalar()
    j = forecasts.select("material_id", "forecast_month", "predicted_demand").join(
        materials.select("material_id", "material_name", "current_stock", "unit"), "material_id")
    rows = j.select(
        "material_id", "material_name", F.col("material_name").alias("material"),
        F.date_format("forecast_month", "yyyy-MM-dd").alias("month"),
        F.concat(general_number("predicted_demand"), F.lit(" "), F.col("unit")).alias("predicted"),
        F.concat(general_number("current_stock"), F.lit(" "), F.col("unit")).alias("current_stock"),
        F.lit(EM_DASH).alias("trend"), F.coalesce(fit, F.lit(EM_DASH)).alias("model_fit"),
        subtitle.alias("subtitle"))
    return with_position(rows, "material_name", "material_id").select(
        "position", *REPORTS["forecast"].columns, "subtitle")


EXPORT_FORMATS = ("csv", "json", "parquet")


def export_name(key: str, as_of) -> str:
    """File name of an export: the report's stem and the run date as yyyyMMdd."""
    if key not in REPORTS:
        raise KeyError(f"Unknown report key: {key!r}")
    return f"{REPORTS[key].file_stem}_{as_of.strftime('%Y%m%d')}"


def export_report(report: DataFrame, key: str, fmt: str, out_dir: str, as_of) -> DataFrame:
    """Write report rows with the report's headings to ``out_dir/<name>.<fmt>``.

    The rows are written in report order. Returns one row: key, format,
    name and the number of rows written (read back from the written files).
    """
    if key not in REPORTS:
        raise KeyError(f"Unknown report key: {key!r}")
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"Unknown export format: {fmt!r}")
    spec = REPORTS[key]
    name = export_name(key, as_of)
    body = report.orderBy("position").select(
        *[F.col(c).alias(h) for c, h in zip(spec.columns, spec.headings)])
    path = f"{out_dir.rstrip('/')}/{name}.{fmt}"
    writer = body.write.mode("errorifexists")
    if fmt == "csv":
        (writer.option("header", True).option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    spark = report.sparkSession
    written = read_export(spark, path, fmt, spec)
    return spark.range(1).select(F.lit(key).alias("key"), F.lit(fmt).alias("format"),
                                 F.lit(name).alias("name"),
                                 written.select(F.count(F.lit(1))).scalar().alias("rows"))


def read_export(spark, path: str, fmt: str, spec: ReportSpec) -> DataFrame:
    """Read an exported report back with its headings as string columns."""
    schema = ", ".join(f"`{h}` string" for h in spec.headings)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.parquet(path)


CUSTOMER_REPORT_SQL = """
with pc as (select customer_id, count(*) n from projects where customer_id is not null group by 1),
tc as (select customer_id, count(*) n from transactions where customer_id is not null group by 1)
select row_number() over (order by c.name, c.customer_id) as position, c.name as customer,
       coalesce(nullif(c.contact_person, ''), '—') as contact, c.status,
       cast(coalesce(pc.n, 0) as varchar) as projects, cast(coalesce(tc.n, 0) as varchar) as transactions
from customers c left join pc using (customer_id) left join tc using (customer_id)
"""
