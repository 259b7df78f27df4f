import decimal

import pytest
from pyspark.sql import functions as F

from tripnet.functions.formatting import (
    INBOUND_SENTENCE,
    SINK_SENTENCE,
    double_text,
    rank_score,
    sentence,
    station_label,
)


def jvm_text(x: float) -> str:
    """The JVM layout of a double, built from Python's shortest digits."""
    if x == 0:
        return "0.0"
    sign, digits, exponent = decimal.Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e10 = len(digits) + exponent - 1
    s = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            whole = ds.ljust(e10 + 1, "0")
            return s + whole[: e10 + 1] + "." + (whole[e10 + 1:] or "0")
        return s + "0." + "0" * (-e10 - 1) + ds
    return s + ds[0] + "." + (ds[1:] or "0") + "E" + str(e10)


VALUES = [1.0, 2 / 3, 1.5, 0.001, 6.6e-4, 1e7, 9999999.5, 12345678.9, 2.0 ** -24, (1 / 12) ** 3,
          1 / 3 * 1 / 3 * 1 / 3, 123.0, 1e-5, 5e-324, 1.7976931348623157e308, -0.25, 3.5789473684210527]


@pytest.mark.parametrize("x", VALUES)
def test_double_text_is_shortest_jvm_layout(spark, x):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(double_text("x").alias("s")).first().s == jvm_text(x)


def test_double_text_specials(spark):
    df = spark.createDataFrame([(0.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r.s for r in df.select(double_text("x").alias("s")).collect()] == ["0.0", "NaN", "Infinity", None]


def test_label_shows_null_and_keeps_commas(spark):
    df = spark.createDataFrame([("Cedar, North", None, "-1.5")], "n string, a string, o string")
    assert df.select(station_label("n", "a", "o").alias("l")).first().l == "Cedar, North,null,-1.5"


def test_score_truncates(spark):
    df = spark.createDataFrame([(2.169,), (0.8066,), (0.15,)], "r double")
    assert [r.s for r in df.select(rank_score("r").alias("s")).collect()] == [216, 80, 15]


def test_sentences(spark):
    df = spark.createDataFrame([("A,1,2", 3, 1.5)], "l string, n bigint, r double")
    row = df.select(
        sentence(INBOUND_SENTENCE, F.col("l"), F.col("n")).alias("a"),
        sentence(SINK_SENTENCE, F.col("l"), double_text("r")).alias("b"),
    ).first()
    assert row.a == "A,1,2 has 3 in degrees."
    assert row.b == "A,1,2 has a in/out degree ratio of 1.5"
