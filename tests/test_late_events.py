"""Streams give the batch result when events come days late, in any order and split; all events are made up for the test."""

import datetime as dt
import json
import os
import random
import time
from decimal import Decimal

import pytest
from steelyard.sources import schemas as S
from steelyard.streaming import lockouts as LK, windows as WN

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def feed(spark, scratch_dir):
    """Writes rows in random order as several files, one for each micro-batch, with some rows repeated."""
    def write(rows, schema, seed):
        draw, path = random.Random(seed), os.path.join(scratch_dir, "source")
        rows = rows + draw.sample(rows, 5)
        draw.shuffle(rows)
        for part in range(3):
            spark.createDataFrame(rows[part::3], schema).coalesce(1).write.mode("append").parquet(path)
            time.sleep(1.1)
        return path, os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")

    return write


def same(found, expected):
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(found.select(*expected.columns).collect()) == order(expected.collect())


def test_lockouts(spark, feed):
    draw = random.Random(2)
    rows = [(i, START + dt.timedelta(minutes=7 * i), "10.0.0.1", draw.choice(["ann", " ann", "bob", "off", "nobody"]), draw.random() < 0.2) for i in range(240)]
    users = spark.createDataFrame([("ann", True), ("bob", True), ("off", False)], "username string, is_active boolean")
    source, sink, checkpoint = feed(rows, S.LOGIN_ATTEMPTS, 1)
    same(LK.stream_lockouts(spark, source, users, sink, checkpoint, max_files=1), LK.login_lockouts(spark.createDataFrame(rows, S.LOGIN_ATTEMPTS), users))


def test_sessions(spark, feed):
    draw = random.Random(3)
    rows = [(i, START + dt.timedelta(minutes=draw.randint(0, 6000)), "10.0.0.1", draw.choice(["ann", "bob", None]), "GET", "/", None) for i in range(240)]
    source, sink, checkpoint = feed(rows, S.API_REQUESTS, 2)
    same(WN.stream_sessions(spark, source, sink, checkpoint, max_files=1), WN.idle_sessions(spark.createDataFrame(rows, S.API_REQUESTS)))
