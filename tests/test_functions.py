from pyspark.sql import functions as F

from steelyard.functions import (compact_money, general_number, initials, money, month_title, padded_code,
                                 short_name, to_payload, trimmed_number)


def _one(spark, col, value, type_="double"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(col(F.col("x")).alias("y")).first().y


def test_money(spark):
    assert _one(spark, money, 1234.5) == "₱1,234.50"
    assert _one(spark, money, -5.0) == "₱-5.00"
    assert _one(spark, money, None) == "₱0.00"
    assert _one(spark, money, 0.125) == "₱0.13"


def test_general_number_matches_c_g(spark):
    for value in [1234567.0, 4.5, 1746.5, 100000.0, 0.0, 0.0001, 0.00001, 276.0, 999999.5, -12.25]:
        assert _one(spark, general_number, value) == f"{value:g}", value


def test_trimmed_number(spark):
    assert _one(spark, trimmed_number, 1000.0) == "1,000"
    assert _one(spark, trimmed_number, 7.5) == "7.5"
    assert _one(spark, trimmed_number, None) == "0"


def test_padded_code(spark):
    assert _one(spark, lambda c: padded_code("TXN-", c, 4), 7, "long") == "TXN-0007"
    assert _one(spark, lambda c: padded_code("TXN-", c, 4), 12345, "long") == "TXN-12345"
    assert _one(spark, lambda c: padded_code("USR-", c, 2), 3, "long") == "USR-03"


def test_compact_money(spark):
    assert _one(spark, compact_money, 3456789.0) == "₱3.46M"
    assert _one(spark, lambda c: compact_money(c, 1), 3456789.0) == "₱3.5M"
    assert _one(spark, compact_money, 12345.0) == "₱12.3K"
    assert _one(spark, compact_money, 999.5) == "₱999.50"


def test_names(spark):
    assert _one(spark, initials, "maria  de la cruz", "string") == "MD"
    assert _one(spark, initials, None, "string") == "?"
    assert _one(spark, short_name, "Anchor Bolt 1/2\" (local)", "string") == "Anchor Bolt 1/2\""


def test_month_title_and_payload(spark):
    import datetime as dt
    assert _one(spark, month_title, dt.date(2026, 7, 1), "date") == "July 2026"
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    assert df.select(to_payload("id", "name").alias("j")).first().j == '{"id":1,"name":"a"}'
