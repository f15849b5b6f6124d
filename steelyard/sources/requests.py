"""Request-log bodies as Spark values: JSON parsing, text and number rules, string walks.

Bodies are parsed once into a Variant (``try_parse_json``); a body that is
not valid JSON gives null. Fields are read with ``try_variant_get``, so
these rules run inside Spark. Only the walk over all strings of a long body, at
any depth, is a Python function over Arrow batches.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-key caps on string lengths in request bodies; any other key gets 500.
FIELD_LIMITS = {"password": 256, "username": 60, "remarks": 4000, "description": 4000,
                "notes": 4000, "address": 4000}
DEFAULT_FIELD_LIMIT = 500

_WS = r"^\s+|\s+$"


def parse_body(requests: DataFrame) -> DataFrame:
    """Add ``_v``: the parsed body, null when absent or not valid JSON."""
    return requests.withColumn("_v", F.try_parse_json(F.col("body")))


def is_object(v: Column | str = "_v") -> Column:
    """True when the parsed value is a JSON object."""
    v = F.col(v) if isinstance(v, str) else v
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT<")), F.lit(False))


def field(key: str, v: Column | str = "_v") -> Column:
    """The value under a top-level key as a Variant (JSON null is a non-null Variant)."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, f"$.{key}", "variant")


def text(key: str, v: Column | str = "_v") -> Column:
    """A top-level value as text (numbers as written); null when missing or JSON null."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, f"$.{key}", "string")


def strip(c: Column) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(c, _WS, "")


def trimmed(key: str, v: Column | str = "_v") -> Column:
    """A top-level value as stripped text, '' when missing or null."""
    return F.coalesce(strip(text(key, v)), F.lit(""))


def decimal_text(value: Column) -> Column:
    """A number from text in plain or exponent notation; null for anything else, such as ``5d`` or ``0x1p3``."""
    stripped = strip(value)
    return F.when(stripped.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), stripped).try_cast("double")


def number_of(value: Column) -> Column:
    """A JSON number, or a string that parses as a finite number after stripping; else null."""
    t = F.schema_of_variant(value)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))
    n = F.when(numeric, F.try_variant_get(value, "$", "double")).when(
        t == "STRING", decimal_text(F.try_variant_get(value, "$", "string")))
    return F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), n)


def is_blank(key: str, v: Column | str = "_v") -> Column:
    """Missing, JSON null or the empty string: values that count as 0 in numeric fields."""
    value = field(key, v)
    return value.isNull() | F.is_variant_null(value) | (text(key, v) == F.lit(""))


def number(key: str, v: Column | str = "_v") -> Column:
    """The numeric value of a field: 0 when blank, null when present but not a number."""
    return F.when(is_blank(key, v), F.lit(0.0)).otherwise(number_of(field(key, v)))


def bad_number(key: str, v: Column | str = "_v") -> Column:
    """True when the field is present (not blank) and not a number."""
    return ~is_blank(key, v) & number_of(field(key, v)).isNull()


def posts(requests: DataFrame, *paths: str) -> DataFrame:
    """POST requests to the given paths."""
    return requests.where((F.col("method") == "POST") & F.col("path").isin(*paths))


def in_order(c: str = "received_at"):
    """Sort key of change requests: arrival time, then request id."""
    return [F.col(c).asc(), F.col("request_id").asc()]


def _long_fields(body: Column) -> Column:
    """Keys of a JSON body whose strings exceed their cap, each with its longest length.

    Items of a list inherit the list's key; a top-level string has key ''. One
    pass with a stack walks objects and lists of any depth. A string is never
    longer than the JSON text that holds it, so only bodies longer than the
    smallest cap are sent to Python.
    """
    smallest = min(DEFAULT_FIELD_LIMIT, *FIELD_LIMITS.values())
    found = pa.list_(pa.struct([("field", pa.string()), ("length", pa.int64()), ("max_length", pa.int32())]))

    def walk(text: str | None) -> list[dict]:
        todo, longest = [], {}
        if text is not None:
            todo.append(("", json.JSONDecoder(strict=False).raw_decode(text.lstrip())[0]))
        while todo:
            key, value = todo.pop()
            if isinstance(value, dict):
                todo.extend(value.items())
            elif isinstance(value, list):
                todo.extend((key, item) for item in value)
            elif isinstance(value, str) and len(value) > FIELD_LIMITS.get(key, DEFAULT_FIELD_LIMIT):
                longest[key] = max(longest.get(key, 0), len(value))
        return [{"field": k, "length": n, "max_length": FIELD_LIMITS.get(k, DEFAULT_FIELD_LIMIT)} for k, n in longest.items()]

    @F.arrow_udf("array<struct<field: string, length: long, max_length: int>>")
    def walked(bodies: pa.Array) -> pa.Array:
        return pa.array([walk(text) for text in bodies.to_pylist()], found)

    return walked(F.when((F.length(body) > smallest) & F.try_parse_json(body).isNotNull(), body))


def oversized_fields(requests: DataFrame) -> DataFrame:
    """Per request and key, the longest string value when it exceeds the key's cap."""
    return requests.select("request_id", F.explode(_long_fields(F.col("body"))).alias("f")).select("request_id", "f.*")


def has_oversized_field(body: Column | str = "body") -> Column:
    """Row-wise: does any string in the parsed body exceed its key's cap?"""
    return F.size(_long_fields(F.col(body) if isinstance(body, str) else body)) > 0


def extract(df: DataFrame, keys: list[str], v: str = "_v") -> DataFrame:
    """Add ``_f_<key>`` (the value as a Variant), ``_t_<key>`` (as text) and ``_y_<key>`` (its type).

    Reading each field once into its own column keeps later rule expressions
    small, so they compile into whole-stage code instead of re-reading the
    body in every rule.
    """
    cols = []
    for k in keys:
        f = F.try_variant_get(F.col(v), f"$.{k}", "variant")
        cols += [f.alias(f"_f_{k}"), F.try_variant_get(F.col(v), f"$.{k}", "string").alias(f"_t_{k}")]
    out = df.select("*", *cols)
    return out.select("*", *[F.schema_of_variant(F.col(f"_f_{k}")).alias(f"_y_{k}") for k in keys])


def x_number_of(k: str) -> Column:
    """Number rule over extracted columns (see ``number_of``)."""
    t, f = F.col(f"_y_{k}"), F.col(f"_f_{k}")
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))
    n = F.when(numeric, F.try_variant_get(f, "$", "double")).when(
        t == "STRING", decimal_text(F.col(f"_t_{k}")))
    return F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), n)


def x_is_blank(k: str) -> Column:
    return F.col(f"_f_{k}").isNull() | (F.col(f"_y_{k}") == "VOID") | (F.col(f"_t_{k}") == F.lit(""))


def x_number(k: str) -> Column:
    return F.when(x_is_blank(k), F.lit(0.0)).otherwise(x_number_of(k))


def x_bad_number(k: str) -> Column:
    return ~x_is_blank(k) & x_number_of(k).isNull()


def x_trimmed(k: str) -> Column:
    return F.coalesce(strip(F.col(f"_t_{k}")), F.lit(""))
