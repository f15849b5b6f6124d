"""Dashboard figures, sales summaries and usage charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import EM_DASH, VAT_RATE, month_label, padded_code
from .common import one_row


def dashboard_kpis(projects: DataFrame, materials: DataFrame, transactions: DataFrame) -> DataFrame:
    """Ongoing projects, materials, materials below reorder level, sales in the latest month.

    Each figure is a one-row aggregate evaluated as a scalar subquery.
    """
    spark = projects.sparkSession
    latest = transactions.select(F.trunc(F.max("txn_date"), "MM")).scalar()
    return one_row(
        spark,
        ongoing_projects=projects.select(F.count_if(F.col("status") == "Ongoing")).scalar(),
        total_materials=materials.select(F.count(F.lit(1))).scalar(),
        low_stock=materials.select(F.count_if(F.col("current_stock") < F.col("reorder_level"))).scalar(),
        month_transactions=transactions.select(
            F.count_if(F.trunc("txn_date", "MM") == latest)).scalar())


def monthly_usage(movements: DataFrame, n: int = 6) -> DataFrame:
    """Issued quantity of the ``n`` latest months that had issuances, oldest first."""
    months = (movements.where(F.col("movement_type") == "ISSUANCE")
              .groupBy(F.trunc("movement_date", "MM").alias("period_month"))
              .agg(F.sum("quantity").alias("issued"))
              .orderBy(F.col("period_month").desc()).limit(n))
    # At most n rows remain, so the unpartitioned window is harmless.
    w = Window.orderBy("period_month")
    return months.select(F.row_number().over(w).cast("int").alias("position"), "period_month",
                         month_label("period_month").alias("label"), "issued")


def recent_transactions(transactions: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest sales; 'Paid' only when the linked project is exactly 'Completed'."""
    top = transactions.orderBy(F.col("txn_date").desc(), F.col("transaction_id").desc()).limit(k)
    j = top.join(projects.select("project_id", F.col("status").alias("_ps")), "project_id", "left")
    w = Window.orderBy(F.col("txn_date").desc(), F.col("transaction_id").desc())
    return j.select(
        F.row_number().over(w).cast("int").alias("position"),
        padded_code("TXN-", "transaction_id", 4).alias("invoice"),
        F.coalesce("customer_name", F.lit(EM_DASH)).alias("customer"),
        F.coalesce("amount", F.lit(0).cast("decimal(14,2)")).alias("total"), "txn_date",
        F.when(F.col("_ps") == "Completed", F.lit("Paid")).otherwise(F.lit("Pending")).alias("pay"))


def latest_month_sales(transactions: DataFrame) -> DataFrame:
    """Count, paid, pending or partial, and revenue with VAT in the latest month of sales."""
    latest = transactions.select(F.trunc(F.max("txn_date"), "MM")).scalar()
    zero = F.lit(0).cast("decimal(12,2)")
    rev = (F.coalesce("quantity", zero) * F.coalesce("unit_price", zero)
           * (F.lit(1) + F.lit(VAT_RATE).cast("decimal(3,2)")))
    ps = F.col("payment_status")
    rows = transactions.where(F.trunc("txn_date", "MM") == latest)
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.coalesce(ps == "Paid", F.lit(False))).alias("paid"),
                   F.count_if(ps.isNull() | ps.isin("Pending", "Partial")).alias("pending"),
                   F.coalesce(F.sum(rev), F.lit(0)).cast("decimal(30,4)").alias("revenue"))
    return agg.select(latest.alias("period_month"), "total", "paid", "pending", "revenue")


def sales_trend(transactions: DataFrame) -> DataFrame:
    """Monthly count and revenue, year-to-date revenue, and growth on the same month a year before.

    The monthly table is calendar-sized; the year-to-date window is
    partitioned by year and the prior-year value is a self-join on month.
    """
    m = transactions.groupBy(F.trunc("txn_date", "MM").alias("period_month")).agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum(F.coalesce("amount", F.lit(0).cast("decimal(14,2)"))), F.lit(0))
        .cast("decimal(24,2)").alias("revenue"))
    w = (Window.partitionBy(F.year("period_month")).orderBy("period_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    m = m.withColumn("ytd_revenue", F.sum("revenue").over(w).cast("decimal(24,2)"))
    prior = m.select(F.add_months("period_month", 12).alias("period_month"),
                     F.col("revenue").alias("prior_revenue"))
    j = m.join(F.broadcast(prior), "period_month", "left")
    growth = F.when(F.col("prior_revenue") != 0,
                    (F.col("revenue") - F.col("prior_revenue")).cast("double")
                    / F.col("prior_revenue").cast("double") * 100)
    return j.select("period_month", "count", "revenue", "ytd_revenue", "prior_revenue",
                    growth.alias("growth_pct"))


def usage_by_period(movements: DataFrame) -> DataFrame:
    """Issued quantity for the 7 days and the 6 Monday-Sunday weeks ending at the latest movement.

    Periods without issuances show 0. The calendar comes from a scalar
    subquery on the latest movement date.
    """
    d = movements.select(F.max("movement_date")).scalar()
    monday = F.trunc(d, "week")
    spark = movements.sparkSession
    days = spark.range(1).select(F.lit("day").alias("grain"),
                                 F.explode(F.sequence(F.date_sub(d, 6), d)).alias("period_start"))
    weeks = spark.range(1).select(F.lit("week").alias("grain"), F.explode(
        F.sequence(F.date_sub(monday, 35), monday, F.expr("interval 7 days"))).alias("period_start"))
    iss = movements.where((F.col("movement_type") == "ISSUANCE")
                          & (F.col("movement_date") >= F.date_sub(monday, 35)))
    by_day = (iss.where(F.col("movement_date") >= F.date_sub(d, 6))
              .groupBy(F.col("movement_date").alias("period_start")).agg(F.sum("quantity").alias("q"))
              .select(F.lit("day").alias("grain"), "period_start", "q"))
    by_week = (iss.groupBy(F.trunc("movement_date", "week").alias("period_start"))
               .agg(F.sum("quantity").alias("q")).select(F.lit("week").alias("grain"), "period_start", "q"))
    periods = days.unionByName(weeks)
    sums = by_day.unionByName(by_week)
    return periods.join(sums, ["grain", "period_start"], "left").select(
        "grain", "period_start",
        F.coalesce("q", F.lit(0)).cast("decimal(22,2)").alias("issued"))


DASHBOARD_KPIS_SQL = """
select (select count(*) from projects where status = 'Ongoing') as ongoing_projects,
       (select count(*) from materials) as total_materials,
       (select count(*) from materials where current_stock < reorder_level) as low_stock,
       (select count(*) from transactions
        where date_trunc('month', txn_date) = (select date_trunc('month', max(txn_date)) from transactions))
         as month_transactions
"""

MONTHLY_USAGE_SQL = """
with mv as (select distinct * from stock_movements),
m as (select cast(date_trunc('month', movement_date) as date) as period_month, sum(quantity) as issued
      from mv where movement_type = 'ISSUANCE' group by 1 order by 1 desc limit 6)
select cast(row_number() over (order by period_month) as int) as position, period_month,
       strftime(period_month, '%b') as label, cast(issued as decimal(22,2)) as issued
from m
"""

RECENT_TRANSACTIONS_SQL = """
with t as (select * from transactions order by txn_date desc, transaction_id desc limit 5)
select cast(row_number() over (order by t.txn_date desc, t.transaction_id desc) as int) as position,
       printf('TXN-%04d', t.transaction_id) as invoice,
       coalesce(t.customer_name, '—') as customer, coalesce(t.amount, 0) as total, t.txn_date,
       case when p.status = 'Completed' then 'Paid' else 'Pending' end as pay
from t left join projects p on p.project_id = t.project_id
"""

LATEST_MONTH_SALES_SQL = """
with m as (select date_trunc('month', max(txn_date)) as mm from transactions),
r as (select t.* from transactions t, m where date_trunc('month', t.txn_date) = m.mm)
select (select cast(mm as date) from m) as period_month, cast(count(*) as bigint) as total,
       cast(count(*) filter (where payment_status = 'Paid') as bigint) as paid,
       cast(count(*) filter (where payment_status is null or payment_status in ('Pending', 'Partial')) as bigint) as pending,
       cast(coalesce(sum(coalesce(quantity, 0) * coalesce(unit_price, 0) * 1.12), 0) as decimal(30,4)) as revenue
from r
"""

SALES_TREND_SQL = """
with m as (select cast(date_trunc('month', txn_date) as date) as period_month, count(*) as count,
                  cast(sum(coalesce(amount, 0)) as decimal(24,2)) as revenue
           from transactions group by 1)
select a.period_month, cast(a.count as bigint) as count, a.revenue,
       cast(sum(a.revenue) over (partition by year(a.period_month) order by a.period_month) as decimal(24,2)) as ytd_revenue,
       b.revenue as prior_revenue,
       case when b.revenue <> 0 then cast(a.revenue - b.revenue as double) / cast(b.revenue as double) * 100 end as growth_pct
from m a left join m b on b.period_month = cast(a.period_month - interval 12 month as date)
"""

USAGE_BY_PERIOD_SQL = """
with mv as (select distinct * from stock_movements),
d as (select max(movement_date) as d from mv),
iss as (select movement_date, quantity from mv where movement_type = 'ISSUANCE'),
days as (select 'day' as grain, cast(d.d - cast(i as integer) as date) as period_start from d, range(0, 7) t(i)),
weeks as (select 'week' as grain, cast(cast(date_trunc('week', d.d) as date) - cast(7 * i as integer) as date) as period_start
          from d, range(0, 6) t(i)),
p as (select * from days union all select * from weeks)
select p.grain, p.period_start,
       cast(coalesce((select sum(quantity) from iss
                      where (p.grain = 'day' and iss.movement_date = p.period_start)
                         or (p.grain = 'week' and iss.movement_date >= p.period_start
                             and iss.movement_date < p.period_start + 7)), 0) as decimal(22,2)) as issued
from p
"""
