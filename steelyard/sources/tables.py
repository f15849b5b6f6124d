"""Typed table reads and the ingest job that writes clean copies.

Tables are Parquet files or folders named after the table under one root.
Every read declares its schema and refuses a file whose column types differ,
instead of letting Spark cast values silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A table file's column types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless the file has every declared column with its type."""
    actual = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} "
                            f"is not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_raw(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read a table exactly as stored, with its declared schema."""
    schema, _ = RAW_TABLES[name]
    path = table_path(root, name)
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read a table with one row per key.

    Tables whose repeated rows are exact copies sharing the key keep one
    row per key. De-duplicating on the key (rather than on whole rows) lets
    Catalyst prune the columns a query does not use before the shuffle, and
    the shuffle is keyed by a unique id, so it spreads evenly however skewed
    any other column is.
    """
    schema, has_copies = RAW_TABLES[name]
    df = read_raw(spark, root, name, check)
    if has_copies:
        df = df.dropDuplicates([schema.fields[0].name])
    return df


@dataclass
class Tables:
    """Lazily read domain tables under one root folder, cached per name."""

    spark: SparkSession
    root: str
    check: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    overrides: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.check)
        return self._cache[name]

    def stored(self, name: str) -> DataFrame:
        """A table with its repeated rows."""
        return self.overrides[name] if name in self.overrides else read_raw(self.spark, self.root, name, self.check)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same tables with some replaced, e.g. after a change job."""
        return Tables(self.spark, self.root, self.check, self._cache,
                      {**self.overrides, **frames})


def load_report(spark: SparkSession, root: str, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Rows read, written to ``out_dir`` and left out as repeats per table; fails on a schema mismatch."""
    frames = []
    for name in names or list(RAW_TABLES):
        written = spark.read.parquet(f"{out_dir}/{name}").select(F.count(F.lit(1))).scalar()
        frames.append(read_raw(spark, root, name).agg(F.count(F.lit(1)).alias("rows_read"))
                      .withColumn("rows_kept", written)
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept",
                              (F.col("rows_read") - F.col("rows_kept")).alias("repeats")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_tables(spark: SparkSession, root: str, out_dir: str,
                  names: list[str] | None = None) -> DataFrame:
    """Write typed copies of the tables, one row per key (the first column), and a load report.

    Each table goes to ``out_dir/<name>``; the report goes to
    ``out_dir/_load_report`` and is returned as read back from there.
    """
    names = names or list(RAW_TABLES)
    for name in names:
        key = RAW_TABLES[name][0].fields[0].name
        read_raw(spark, root, name).dropDuplicates([key]).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    load_report(spark, root, out_dir, names).write.mode("errorifexists").parquet(f"{out_dir}/_load_report")
    return spark.read.parquet(f"{out_dir}/_load_report")
