"""Sales commissions of active staff from their completed projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import EM_DASH, or_default
from .common import with_position


def commissions(employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Per 'Active' employee: completed projects, their budgets, commission and monthly average.

    commission = sales x rate / 100; monthly = commission / max(1, number of
    distinct end months of the completed projects). Projects are reduced to
    one row per staff code before meeting the employees.
    """
    done = projects.where(F.col("status") == "Completed")
    per_staff = done.groupBy("staff").agg(
        F.count(F.lit(1)).alias("completed"),
        F.sum("budget").alias("sales"),
        F.count_distinct(F.trunc("end_date", "MM")).alias("months"))
    emp = employees.where(F.col("status") == "Active")
    j = emp.join(per_staff, emp.employee_code == per_staff.staff, "left")
    rate = F.coalesce(F.col("commission_rate").cast("double"), F.lit(0.0))
    sales = F.coalesce(F.col("sales").cast("double"), F.lit(0.0))
    commission = sales * rate / 100
    months = F.greatest(F.coalesce("months", F.lit(0)), F.lit(1))
    rows = j.select("employee_id", "employee_code", "name", or_default("role", EM_DASH).alias("role"),
                    rate.alias("rate"), F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
                    sales.alias("total_sales"), commission.alias("commission"),
                    (commission / months).alias("monthly"))
    out = with_position(rows, "name", "employee_id")
    return out.select("position", "employee_code", "name", "role", "rate", "completed",
                      "total_sales", "commission", "monthly")


def commission_summary(rows: DataFrame) -> DataFrame:
    """Total monthly commission, completed projects, mean rate and the top earner (first by name on ties)."""
    top = F.min_by(F.struct(F.col("name").alias("n"), F.col("commission").alias("c")),
                   F.struct(-F.col("commission"), F.col("name")))
    return rows.agg(F.coalesce(F.sum("monthly"), F.lit(0.0)).alias("total_monthly"),
                    F.coalesce(F.sum("completed"), F.lit(0)).cast("long").alias("completed_total"),
                    F.coalesce(F.avg("rate"), F.lit(0.0)).alias("avg_rate"),
                    top.alias("_t")).select("total_monthly", "completed_total", "avg_rate",
                                            F.col("_t.n").alias("top_earner"),
                                            F.col("_t.c").alias("top_commission"))


COMMISSIONS_SQL = """
with d as (select staff, count(*) as completed, sum(budget) as sales,
                  count(distinct date_trunc('month', end_date)) as months
           from projects where status = 'Completed' group by staff)
select row_number() over (order by e.name, e.employee_id) as position, e.employee_code, e.name,
       coalesce(nullif(e.role, ''), '—') as role, coalesce(cast(e.commission_rate as double), 0) as rate,
       cast(coalesce(d.completed, 0) as bigint) as completed,
       coalesce(cast(d.sales as double), 0) as total_sales,
       coalesce(cast(d.sales as double), 0) * coalesce(cast(e.commission_rate as double), 0) / 100 as commission,
       coalesce(cast(d.sales as double), 0) * coalesce(cast(e.commission_rate as double), 0) / 100
         / greatest(coalesce(d.months, 0), 1) as monthly
from employees e left join d on d.staff = e.employee_code
where e.status = 'Active'
"""
