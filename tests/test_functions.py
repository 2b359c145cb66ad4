"""Hand-worked cases for the column rules (inputs are small rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F, types as T
from receiptflow.functions.text import strip_ws
from receiptflow.functions.timestamps import format_utc_z, parse_iso_utc
from receiptflow.operators.finance import net_to_owner, quote
from receiptflow.operators.registry import text_slices


def _one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_keeps_inner_blanks(spark):
    assert _one(spark, "t string", [(" \t a b \n",)], strip_ws("t")) == ["a b"]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05.123456Z", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("2024-01-02T03:04:05.5+00:00", dt.datetime(2024, 1, 2, 3, 4, 5, 500000)),
    ("2024-01-02T03:04:05.000001+00:00Z", dt.datetime(2024, 1, 2, 3, 4, 5, 1)),
    ("2024-01-02T03:04:05+01:00", None),
    ("2024-02-30T00:00:00", None),
    ("not-a-date", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_parse_iso_utc(spark, text, expected):
    assert _one(spark, "t string", [(text,)], parse_iso_utc("t")) == [expected]


def test_format_utc_z(spark):
    got = _one(spark, "t string", [("2024-01-02T03:04:05.5Z",)], format_utc_z(parse_iso_utc("t")))
    assert got == ["2024-01-02T03:04:05.500000Z"]


@pytest.mark.parametrize("length,slices", [(0, 1), (90, 1), (91, 2), (181, 3)])
def test_text_slices(spark, length, slices):
    text = ("é" * length) if length else None
    got = _one(spark, "t string", [(text,)], text_slices(F.col("t")))[0]
    assert len(got) == slices and "".join(got) == (text or "")


def test_quote_uses_exact_decimals(spark):
    schema = T.StructType([T.StructField("v", T.DecimalType(20, 4)), T.StructField("ltv", T.DecimalType(3, 2))])
    df = spark.createDataFrame([(Decimal("25000"), Decimal("0.70")), (Decimal("45000"), Decimal("0.70"))], schema)
    mx, sug = quote(F.col("v"), F.col("ltv"))
    assert [(r[0], r[1]) for r in df.select(mx, sug).collect()] == [(17500, 14000), (31500, 25200)]


def test_net_to_owner_can_be_negative(spark):
    schema = "p decimal(20,4), a decimal(20,4), f decimal(20,4)"
    got = _one(spark, schema, [(Decimal(10000), Decimal(14000), Decimal(700)), (Decimal(5), None, None)],
               net_to_owner(F.col("p"), F.col("a"), F.col("f")))
    assert got == [Decimal("-4700.0000"), Decimal("5.0000")]
