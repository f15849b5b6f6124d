"""Lockout replay against a plain loop and the relock case."""

import datetime as dt

from pyspark.sql import functions as F

from steelyard.sources.tables import Tables
from steelyard.streaming import lockouts as LK


def _users(spark, rows=((1, "ana", True), (2, "off", False))):
    return spark.createDataFrame(list(rows), "user_id long, username string, is_active boolean")


def test_relock_after_expiry(spark):
    # Sign-in attempts and accounts made up for the test.
    t0 = dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc)
    rows = [(i, t0 + dt.timedelta(minutes=i), "10.0.0.1", "ana", False) for i in range(1, 6)]
    rows.append((6, t0 + dt.timedelta(minutes=21), "10.0.0.1", " ana ", False))
    rows.append((7, t0 + dt.timedelta(minutes=22), "10.0.0.1", "ana", True))
    rows.append((8, t0 + dt.timedelta(minutes=23), "10.0.0.1", "off", True))
    rows.append((9, t0 + dt.timedelta(minutes=24), "10.0.0.1", "nobody", True))
    att = spark.createDataFrame(rows, "attempt_id long, attempted_at timestamp, client_ip string, "
                                      "username string, password_ok boolean")
    out = {r.attempt_id: (r.outcome, r.failed_count) for r in LK.login_lockouts(att, _users(spark)).collect()}
    assert [out[i] for i in range(1, 10)] == [
        ("failed", 1), ("failed", 2), ("failed", 3), ("failed", 4), ("lockout", 5),
        ("lockout", 6), ("locked", 6), ("blocked", 0), ("unknown", None)]


def test_replay_matches_loop(spark, root_small):
    t = Tables(spark, root_small)
    got = {r.attempt_id: (r.outcome, r.failed_count, r.locked_until)
           for r in LK.login_lockouts(t.login_attempts, t.users).collect()}
    users = {r.username: r.is_active for r in t.users.collect()}
    state = {}
    want = {}
    for r in sorted(t.login_attempts.collect(), key=lambda r: (r.attempted_at, r.attempt_id)):
        name = r.username.strip()
        if name not in users:
            want[r.attempt_id] = ("unknown", None, None)
            continue
        count, locked = state.get(name, (0, None))
        if not users[name]:
            o = "blocked"
        elif locked is not None and locked > r.attempted_at:
            o = "locked"
        elif r.password_ok:
            o, count, locked = "success", 0, None
        else:
            count += 1
            o = "failed"
            if count >= 5:
                o, locked = "lockout", r.attempted_at + dt.timedelta(minutes=15)
        state[name] = (count, locked)
        want[r.attempt_id] = (o, count, locked)
    assert got == want
