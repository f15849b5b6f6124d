"""Sign-in lockout replay: five failures lock an account for fifteen minutes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_by_value
from ..sources import requests as R

MAX_FAILED = 5
LOCK_MINUTES = 15

OUT = T.StructType([T.StructField("attempt_id", T.LongType()), T.StructField("username", T.StringType()),
                    T.StructField("outcome", T.StringType()), T.StructField("failed_count", T.IntegerType()),
                    T.StructField("locked_until", T.TimestampType())])


def attempts_with_accounts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Attempts with the trimmed username and the matching account's is_active (null if unknown)."""
    acc = users.select(F.col("username").alias("_u"), F.col("is_active").alias("_active"))
    a = attempts.withColumn("username", R.strip(F.col("username")))
    return a.join(acc, a.username == acc._u, "left").select(
        "attempt_id", "attempted_at", "username", "password_ok", "_active")


def lockout_step(count: int, locked_us, active, ok, ts_us, max_failed: int, lock_us: int):
    """One attempt: returns (outcome, count, locked_until) with times in microseconds."""
    if not active:
        return "blocked", count, locked_us
    if locked_us is not None and locked_us > ts_us:
        return "locked", count, locked_us
    if ok:
        return "success", 0, None
    count += 1
    if count >= max_failed:
        return "lockout", count, ts_us + lock_us
    return "failed", count, locked_us


def _fold(max_failed: int, lock_minutes: int):
    """Replay sorted rows; a row with ``_open`` set carries a starting count and lock."""
    lock_us = lock_minutes * 60 * 1_000_000

    def run(batches):
        cur, count, locked = None, 0, None
        for pdf in batches:
            users = pdf["username"].to_numpy()
            ids = pdf["attempt_id"].to_numpy()
            ts = pdf["attempted_at"].astype("int64").to_numpy() // 1000
            active = pdf["_active"].to_numpy()
            ok = pdf["password_ok"].to_numpy()
            opening = pdf["_open"].to_numpy()
            o_cnt = pdf["_open_count"].to_numpy()
            o_lock = pdf["_open_locked"].to_numpy()
            n = len(pdf)
            keep = np.zeros(n, dtype=bool)
            outc = np.empty(n, dtype=object)
            cnt = np.zeros(n, dtype=np.int32)
            lk = np.full(n, np.nan)
            for i in range(n):
                if users[i] != cur:
                    cur, count, locked = users[i], 0, None
                if opening[i]:
                    count = int(o_cnt[i])
                    locked = None if pd.isna(o_lock[i]) else int(o_lock[i])
                    continue
                o, count, locked = lockout_step(count, locked, bool(active[i]), bool(ok[i]), int(ts[i]),
                                                max_failed, lock_us)
                keep[i], outc[i], cnt[i] = True, o, count
                lk[i] = np.nan if locked is None else float(locked)
            locked_ts = pd.to_datetime(pd.Series(lk[keep]), unit="us", utc=True)
            yield pd.DataFrame({"attempt_id": ids[keep], "username": users[keep], "outcome": outc[keep],
                                "failed_count": cnt[keep], "locked_until": locked_ts.to_numpy()})
    return run


def login_lockouts(attempts: DataFrame, users: DataFrame, max_failed: int = MAX_FAILED,
                   lock_minutes: int = LOCK_MINUTES, openings: DataFrame | None = None) -> DataFrame:
    """Outcome of every attempt: unknown, blocked, locked, failed, lockout or success.

    Per account the attempts are replayed in (attempted_at, attempt_id)
    order from a zero count and no lock; only a success clears the count.
    The replay shuffles by account and streams each sorted partition
    through ``mapInPandas``, so a busy account costs time, not memory.
    """
    a = attempts_with_accounts(attempts, users)
    unknown = a.where(F.col("_active").isNull()).select(
        "attempt_id", "username", F.lit("unknown").alias("outcome"),
        F.lit(None).cast("int").alias("failed_count"), F.lit(None).cast("timestamp").alias("locked_until"))
    known = a.where(F.col("_active").isNotNull()).select(
        "*", F.lit(False).alias("_open"), F.lit(None).cast("int").alias("_open_count"),
        F.lit(None).cast("long").alias("_open_locked"))
    if openings is not None:
        # Rows carrying each account's state before the first attempt: username,
        # failed_count, locked_until.
        known = known.unionByName(openings.select(
            F.lit(None).cast("long").alias("attempt_id"), F.lit(None).cast("timestamp").alias("attempted_at"),
            "username", F.lit(None).cast("boolean").alias("password_ok"),
            F.lit(True).alias("_active"), F.lit(True).alias("_open"),
            F.col("failed_count").cast("int").alias("_open_count"),
            F.unix_micros("locked_until").alias("_open_locked")))
    n = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replayed = (known.repartition(n, "username")
                .sortWithinPartitions("username", F.col("_open").desc(), "attempted_at", "attempt_id")
                .mapInPandas(_fold(max_failed, lock_minutes), OUT))
    return unknown.unionByName(replayed)


def final_account_state(outcomes: DataFrame, attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Users with failed_attempts and locked_until after their last replayed attempt."""
    o = outcomes.where(F.col("outcome") != "unknown").join(
        attempts.select("attempt_id", "attempted_at"), "attempt_id")
    last = o.groupBy("username").agg(F.max_by(F.struct("failed_count", "locked_until"),
                                              F.struct("attempted_at", "attempt_id")).alias("_s"))
    j = users.join(last, "username", "left")
    return j.select(*[F.coalesce(F.col("_s.failed_count"), F.col("failed_attempts")).alias(c)
                      if c == "failed_attempts" else
                      F.when(F.col("_s").isNotNull(), F.col("_s.locked_until")).otherwise(F.col(c)).alias(c)
                      if c == "locked_until" else F.col(c) for c in users.columns])


# ---- streaming form ------------------------------------------------------------------

STREAM_OUT = T.StructType([*OUT.fields, T.StructField("attempted_at", T.TimestampType())])
STATE = T.StructType([
    T.StructField("count", T.IntegerType()), T.StructField("locked", T.LongType()),
    T.StructField("last_ts", T.LongType()), T.StructField("last_id", T.LongType()),
    T.StructField("b_ts", T.ArrayType(T.LongType())), T.StructField("b_id", T.ArrayType(T.LongType())),
    T.StructField("b_ok", T.ArrayType(T.BooleanType())), T.StructField("b_active", T.ArrayType(T.BooleanType()))])


def _stream_step(max_failed: int, lock_minutes: int):
    lock_us = lock_minutes * 60 * 1_000_000

    def apply(key, pdfs, state):
        (user,) = key
        frames = [p for p in pdfs]
        new = pd.concat(frames, ignore_index=True) if frames else None
        if state.exists:
            count, locked, last_ts, last_id, b_ts, b_id, b_ok, b_active = state.get
            b_ts, b_id, b_ok, b_active = list(b_ts), list(b_id), list(b_ok), list(b_active)
            locked = None if locked is None or locked < 0 else int(locked)
        else:
            count, locked, last_ts, last_id, b_ts, b_id, b_ok, b_active = 0, None, -(1 << 62), -1, [], [], [], []
        out = []
        if new is not None:
            ts = new["attempted_at"].astype("int64").to_numpy() // 1000
            seen = set(b_id)
            for i in range(len(new)):
                rid = int(new["attempt_id"].iloc[i])
                if rid in seen:
                    continue
                seen.add(rid)
                active = new["_active"].iloc[i]
                if pd.isna(active):
                    out.append((rid, "unknown", None, None, int(ts[i])))
                    continue
                if (int(ts[i]), rid) <= (last_ts, last_id):
                    out.append((rid, "late", None, None, int(ts[i])))
                    continue
                b_ts.append(int(ts[i])); b_id.append(rid)
                b_ok.append(bool(new["password_ok"].iloc[i])); b_active.append(bool(active))
        wm_us = state.getCurrentWatermarkMs() * 1000
        keep = []
        for i in sorted(range(len(b_ts)), key=lambda j: (b_ts[j], b_id[j])):
            if b_ts[i] > wm_us:
                keep.append(i)
                continue
            o, count, locked = lockout_step(count, locked, b_active[i], b_ok[i], b_ts[i], max_failed, lock_us)
            last_ts, last_id = b_ts[i], b_id[i]
            out.append((b_id[i], o, count, locked, b_ts[i]))
        pick = lambda xs: [xs[i] for i in keep]
        state.update((count, -1 if locked is None else locked, last_ts, last_id,
                      pick(b_ts), pick(b_id), pick(b_ok), pick(b_active)))
        if keep:
            state.setTimeoutTimestamp(min(b_ts[i] for i in keep) // 1000 + 1)
        if out:
            ids, outc, cnt, lk, tss = zip(*out)
            yield pd.DataFrame({
                "attempt_id": np.array(ids, dtype=np.int64), "username": user, "outcome": list(outc),
                "failed_count": pd.array(cnt, dtype="Int32"),
                "locked_until": pd.to_datetime(pd.Series(lk, dtype="float64"), unit="us", utc=True).to_numpy(),
                "attempted_at": pd.to_datetime(np.array(tss, dtype=np.int64), unit="us", utc=True)})
    return apply


def lockout_stream(attempts: DataFrame, users: DataFrame, lateness: str,
                   max_failed: int = MAX_FAILED, lock_minutes: int = LOCK_MINUTES) -> DataFrame:
    """Stateful replay per account over a stream of attempts (append mode)."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    a = attempts_with_accounts(attempts.withWatermark("attempted_at", lateness), users)
    return a.groupBy("username").applyInPandasWithState(
        _stream_step(max_failed, lock_minutes), STREAM_OUT, STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def stream_lockouts(spark, source: str, users: DataFrame, sink: str, checkpoint: str,
                    lateness: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the lockout stream over everything available, then return every attempt's outcome.

    Attempts the stream still holds when the input ends are replayed in
    batch from each account's last emitted state. An account with an attempt
    that came after later ones were decided is replayed from its start.
    """
    from .common import LATENESS, run_available, stream_table

    lateness = lateness or LATENESS["login_attempts"]
    src = stream_table(spark, source, "login_attempts", max_files)
    run_available(lockout_stream(src, users, lateness).writeStream.format("parquet")
                  .option("path", sink).outputMode("append"), checkpoint)
    emitted = spark.read.schema(STREAM_OUT).parquet(sink)
    rank = F.when(F.col("outcome") == "late", F.lit(1)).otherwise(F.lit(0))
    decided = emitted.groupBy("attempt_id").agg(F.min_by(F.struct(*[c for c in STREAM_OUT.names if c != "attempt_id"]),
                                                         rank).alias("r")).select("attempt_id", "r.*")
    decided = decided.where(F.col("outcome") != "late")
    static = spark.read.schema(src.schema).parquet(source).distinct().withColumn("username", R.strip(F.col("username")))
    order = F.struct("attempted_at", "attempt_id")
    last = (decided.where(F.col("outcome") != "unknown").groupBy("username")
            .agg(F.max_by(F.struct("failed_count", "locked_until"), order).alias("s"), F.max(order).alias("_at")))
    late = (static.join(decided.select("attempt_id"), "attempt_id", "left_anti").join(last, "username")
            .where(order < F.col("_at")).select("username").distinct())
    decided, last = decided.join(late, "username", "left_anti"), last.join(late, "username", "left_anti")
    rest = static.join(decided.select("attempt_id"), "attempt_id", "left_anti")
    tail = login_lockouts(rest, users, openings=last.select("username", "s.failed_count", "s.locked_until"))
    return decided.select(*OUT.names).unionByName(tail)


ship_by_value(__name__)
