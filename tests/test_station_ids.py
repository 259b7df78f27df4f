import pytest
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value

CASES = [
    ("118", 118),
    ("118.0", 118),
    (" 118 ", 118),
    ("  118.000 ", 118),
    ("+7", 7),
    ("-5", -5),
    ("0005", 5),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("99999999999999999999999", None),
    ("118.5", None),
    ("118.01", None),
    ("NULL", None),
    ("null", None),
    ("", None),
    ("   ", None),
    ("x7", None),
    ("1e3", None),
    ("1,000", None),
    (None, None),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_station_id_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(station_id_value("t").alias("v")).first().v == expected


def test_result_type_is_int(spark):
    df = spark.createDataFrame([("12",)], "t string").select(station_id_value(F.col("t")).alias("v"))
    assert df.schema["v"].dataType.simpleString() == "int"
