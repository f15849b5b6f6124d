"""Audit-trail views: the latest entries and actions per user and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import or_default


def audit_tail(audit_logs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` entries with the largest log_id, time cut to the minute."""
    top = audit_logs.orderBy(F.col("log_id").desc()).limit(k)
    w = Window.orderBy(F.col("log_id").desc())  # at most k rows
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "log_id",
        F.coalesce(F.date_format("logged_at", "yyyy-MM-dd HH:mm"), F.lit("")).alias("time"),
        or_default("username", "System").alias("user"),
        or_default("details", F.col("action")).alias("action"),
        F.col("action").alias("module"))


def weekly_activity(audit_logs: DataFrame) -> DataFrame:
    """Audit rows per user and ISO weekday (1 = Monday)."""
    return (audit_logs.where(F.col("logged_at").isNotNull())
            .groupBy(or_default("username", "System").alias("user"),
                     (F.weekday("logged_at") + 1).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("actions")))


AUDIT_TAIL_SQL = """
with t as (select * from audit_logs order by log_id desc limit 100)
select cast(row_number() over (order by log_id desc) as int) as position, log_id,
       coalesce(strftime(logged_at, '%Y-%m-%d %H:%M'), '') as time,
       coalesce(nullif(username, ''), 'System') as "user",
       coalesce(nullif(details, ''), action) as action, action as module
from t
"""

WEEKLY_ACTIVITY_SQL = """
select coalesce(nullif(username, ''), 'System') as "user", cast(isodow(logged_at) as int) as weekday,
       cast(count(*) as bigint) as actions
from audit_logs where logged_at is not null group by 1, 2
"""
