"""Request-log windows: per-client quota breaches and idle-time sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request quotas of the application: (endpoint, window, quota). Endpoints not
# listed get the default pair.
QUOTAS = [
    ("/api/login", "minute", 10), ("/api/login", "hour", 60),
    ("/api/forecast", "minute", 6),
    ("/api/reports/<key>/data", "minute", 30),
    ("/api/reports/<key>/pdf", "minute", 15),
    ("/api/reports/<key>/excel", "minute", 15),
]
DEFAULT_QUOTAS = [("minute", 200), ("hour", 3000)]
SESSION_GAP = "30 minutes"


def endpoint_of(path: Column) -> Column:
    """The path with a report key replaced by '<key>'."""
    return F.regexp_replace(path, r"^/api/reports/[^/]+/", "/api/reports/<key>/")


def quota_table(spark):
    """(endpoint, window, quota) rows; endpoint null stands for every unlisted endpoint."""
    rows = [(e, w, q) for e, w, q in QUOTAS] + [(None, w, q) for w, q in DEFAULT_QUOTAS]
    return spark.createDataFrame(rows, "endpoint string, window string, quota int")


def _quota(endpoint: Column, window: str) -> Column:
    listed = {e for e, _, _ in QUOTAS}
    out = None
    for e, w, q in QUOTAS:
        if w == window:
            c = endpoint == e
            out = F.when(c, F.lit(q)) if out is None else out.when(c, F.lit(q))
    default = dict(DEFAULT_QUOTAS).get(window)
    other = F.when(~endpoint.isin(*listed), F.lit(default)) if default else F.lit(None)
    return (out.otherwise(other) if out is not None else other).cast("int")


def window_counts(requests: DataFrame) -> DataFrame:
    """Requests per client, endpoint and clock-aligned minute and hour (partial aggregation first)."""
    r = requests.select("client_ip", endpoint_of(F.col("path")).alias("endpoint"), "received_at")
    grains = F.explode(F.array(F.lit("minute"), F.lit("hour"))).alias("window")
    e = r.select("client_ip", "endpoint", "received_at", grains)
    start = F.when(F.col("window") == "minute", F.date_trunc("minute", "received_at")).otherwise(
        F.date_trunc("hour", "received_at"))
    return e.groupBy("client_ip", "endpoint", "window", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"))


def with_quota(counts: DataFrame) -> DataFrame:
    q = F.when(F.col("window") == "minute", _quota(F.col("endpoint"), "minute")).otherwise(
        _quota(F.col("endpoint"), "hour"))
    return counts.withColumn("quota", q)


def rate_limit_breaches(requests: DataFrame) -> DataFrame:
    """Client, endpoint and window whose request count exceeds its quota."""
    c = with_quota(window_counts(requests))
    return c.where(F.col("quota").isNotNull() & (F.col("requests") > F.col("quota"))).select(
        "client_ip", "endpoint", "window", "window_start", "requests", "quota")


def idle_sessions(requests: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions per signed-in user: a gap of more than ``gap`` starts a new one.

    Spark's session windows merge sessions within each partition before the
    shuffle, so a very busy user is reduced map-side. A gap of exactly
    ``gap`` keeps the session.
    """
    r = requests.where(F.col("username").isNotNull())
    s = r.groupBy("username", F.session_window("received_at", gap).alias("_w")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"))
    return s.select("username", "session_start", "session_end", "requests")


# ---- streaming forms ------------------------------------------------------------------

def stream_rate_limits(spark, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Window counts kept up to date by a stream; returns the breaches over all rows.

    The counts are keyed by client, endpoint and window start without an
    event-time watermark, so a row is counted however late it arrives (the
    state holds one counter per window seen). Each micro-batch appends the
    counters it changed, tagged with the batch id; the final table takes
    each counter's last version.
    """
    from .common import run_available, stream_table

    src = stream_table(spark, source, "api_requests", max_files).dropDuplicates(["request_id"])
    counts = window_counts(src)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    versions = spark.read.parquet(sink)
    latest = versions.groupBy("client_ip", "endpoint", "window", "window_start").agg(
        F.max_by("requests", "batch_id").alias("requests"))
    c = with_quota(latest)
    return c.where(F.col("quota").isNotNull() & (F.col("requests") > F.col("quota"))).select(
        "client_ip", "endpoint", "window", "window_start", "requests", "quota")


def stream_sessions(spark, source: str, sink: str, checkpoint: str, lateness: str | None = None,
                    gap: str = SESSION_GAP, max_files: int | None = None) -> DataFrame:
    """Sessions closed by the watermark are appended by a stream; returns all sessions.

    Requests are de-duplicated within the watermark; sessions still open when
    the input ends are built in batch from each user's requests after the
    end of their last emitted session. A user whose emitted sessions count
    fewer requests than there are had late ones, and gets all sessions anew.
    """
    from .common import LATENESS, run_available, stream_table

    lateness = lateness or LATENESS["api_requests"]
    src = stream_table(spark, source, "api_requests", max_files)
    r = (src.where(F.col("username").isNotNull()).withWatermark("received_at", lateness)
         .dropDuplicatesWithinWatermark(["request_id"]))
    s = r.groupBy("username", F.session_window("received_at", gap).alias("_w")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests")).drop("_w")
    run_available(s.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    emitted = spark.read.schema("username string, session_start timestamp, session_end timestamp, "
                                "requests bigint").parquet(sink).distinct()
    static = spark.read.schema(src.schema).parquet(source).distinct().where(F.col("username").isNotNull())
    last = emitted.groupBy("username").agg(F.max("session_end").alias("_end"), F.sum("requests").alias("_counted"))
    placed = static.join(last, "username", "left")
    late = (placed.where(F.col("received_at") <= F.col("_end")).groupBy("username")
            .agg((F.count(F.lit(1)) != F.max("_counted")).alias("_late")).where("_late"))
    rest = (placed.join(late, "username", "left")
            .where(F.col("_late").isNotNull() | F.col("_end").isNull() | (F.col("received_at") > F.col("_end"))))
    return emitted.join(late, "username", "left_anti").unionByName(idle_sessions(rest.select(static.columns), gap))


# DuckDB statements stating the batch results over the raw request log.
RATE_LIMIT_BREACHES_SQL = """
with r as (select distinct * from api_requests),
e as (select client_ip, regexp_replace(path, '^/api/reports/[^/]+/', '/api/reports/<key>/') as endpoint,
             received_at from r),
c as (select client_ip, endpoint, 'minute' as "window", date_trunc('minute', received_at) as window_start,
             count(*) as requests from e group by all
      union all
      select client_ip, endpoint, 'hour', date_trunc('hour', received_at), count(*) from e group by all),
q as (select *, case
        when "window" = 'minute' and endpoint = '/api/login' then 10
        when "window" = 'hour' and endpoint = '/api/login' then 60
        when "window" = 'minute' and endpoint = '/api/forecast' then 6
        when "window" = 'minute' and endpoint = '/api/reports/<key>/data' then 30
        when "window" = 'minute' and endpoint in ('/api/reports/<key>/pdf', '/api/reports/<key>/excel') then 15
        when endpoint in ('/api/login', '/api/forecast', '/api/reports/<key>/data',
                          '/api/reports/<key>/pdf', '/api/reports/<key>/excel') then null
        when "window" = 'minute' then 200 else 3000 end as quota from c)
select client_ip, endpoint, "window", window_start, cast(requests as bigint) as requests, cast(quota as int) as quota
from q where quota is not null and requests > quota
"""

IDLE_SESSIONS_SQL = """
with r as (select distinct * from api_requests where username is not null),
g as (select username, received_at,
             case when lag(received_at) over w is null
                    or received_at - lag(received_at) over w > interval 30 minute then 1 else 0 end as new
      from r window w as (partition by username order by received_at, request_id)),
s as (select *, sum(new) over (partition by username order by received_at
                               rows between unbounded preceding and current row) as sid from g)
select username, min(received_at) as session_start, max(received_at) as session_end,
       cast(count(*) as bigint) as requests
from s group by username, sid
"""
