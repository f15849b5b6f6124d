"""Helpers shared by the text operators."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: The blank characters that separate words: space, tab, line feed, vertical
#: tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows in one Arrow batch sent to a Python worker; low, as texts can be long.
ROWS_PER_BATCH = "500"


@functools.cache
def _package() -> str:
    """A zip file of this package, for the executors."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    return shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="steelyard-"), "steelyard"), "zip", root, "steelyard")


def prepare(spark: SparkSession) -> SparkSession:
    """Make the session ready for Python functions over long texts.

    Texts go to Python in small batches, and executors get this package, so that
    they can import it and keep what they learn (encoded words) between tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    if not any(path.endswith("steelyard.zip") for path in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(_package())
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The whole text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(column: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def keeps_columns(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator that returns rows with their columns use names with a leading underscore, even if the table has them too."""

    @functools.wraps(operate)
    def apart(documents: DataFrame, *args, **options) -> DataFrame:
        prefix = "own"
        while any(name.startswith(prefix) for name in documents.columns):
            prefix += "_"
        names = {name: prefix + name for name in documents.columns if name.startswith("_")}
        return operate(documents.withColumnsRenamed(names), *args, **options).withColumnsRenamed({new: old for old, new in names.items()})

    return apart


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
