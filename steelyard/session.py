"""Session construction and lineage helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic, and
# adaptive execution so joins, skewed partitions and partition counts are
# re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "steelyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def work_dir(spark: SparkSession) -> str:
    """A fresh folder for files a job writes when no output path is given.

    It lies under ``steelyard.work.dir`` when set, else under the session's
    checkpoint folder, else under the SQL warehouse folder; each call returns
    a new sub-folder so runs never overwrite each other.
    """
    base = (spark.conf.get("steelyard.work.dir", None)
            or checkpoint_dir(spark)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/steelyard-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut or pin the lineage of a result that several later steps reuse.

    With a checkpoint folder configured the rows are written there, so a lost
    executor does not force recomputation from the raw tables; otherwise the
    rows are persisted in memory and disk, which Spark recomputes on loss.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to executors by value rather than by import.

    Functions run in Python workers (``mapInPandas`` folds, stateful stream
    handlers) are pickled with their code, so executors need no installed
    copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def use_shop_clock(spark: SparkSession) -> None:
    """Interpret event times in UTC, the clock the shop's logs are kept in.

    Dates derived from time stamps (a request's day, clock-aligned windows)
    then do not depend on where the job runs.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
