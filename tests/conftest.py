"""Shared fixtures: a local Spark session, small trip tables built in the
tests, and the folder of generated table sets named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import collections
import math
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from tripnet.schema import TRIP_COLUMNS

# Eight trips, made up for the tests: a repeated route (1->2), a self-loop
# (1->1), station 2 renamed ("Birch Plaza"), a comma in a name (3), an
# arrivals-only depot without coordinates (4), a departures-only station (5)
# and a trip with no bike id.
EIGHT_TRIPS = [
    ("600", "2018-01-01 08:00:00", "2018-01-01 08:10:00", "1", "Alder", "37.1", "-122.1", "2", "Birch", "37.2", "-122.2", "10", "Subscriber"),
    ("600", "2018-01-01 09:00:00", "2018-01-01 09:10:00", "1", "Alder", "37.1", "-122.1", "2", "Birch", "37.2", "-122.2", "11", "Subscriber"),
    ("600", "2018-01-01 10:00:00", "2018-01-01 10:10:00", "2", "Birch", "37.2", "-122.2", "3", "Cedar, North", "37.3", "-122.3", "10", "Customer"),
    ("600", "2018-01-01 11:00:00", "2018-01-01 11:10:00", "3", "Cedar, North", "37.3", "-122.3", "1", "Alder", "37.1", "-122.1", "10", "Subscriber"),
    ("600", "2018-01-01 12:00:00", "2018-01-01 12:10:00", "1", "Alder", "37.1", "-122.1", "1", "Alder", "37.1", "-122.1", "11", "Subscriber"),
    ("600", "2018-01-01 13:00:00", "2018-01-01 13:10:00", "2", "Birch Plaza", "37.2", "-122.2", "4", "Dock", None, None, "12", "Customer"),
    ("600", "2018-01-01 14:00:00", "2018-01-01 14:10:00", "5", "Elm", "37.5", "-122.5", "1", "Alder", "37.1", "-122.1", None, "Subscriber"),
    ("600", "2018-01-01 15:00:00", "2018-01-01 15:10:00", "3", "Cedar, North", "37.3", "-122.3", "2", "Birch Plaza", "37.2", "-122.2", "12", "Subscriber"),
]

# Rows made up for the tests whose station ids do not all read: empty, the
# text NULL, null, letters, a non-zero fraction, and one beyond 32 bits.
BAD_ID_TRIPS = [
    ("60", "t0", "t1", "", "Ghost", "1", "2", "1", "Alder", "37.1", "-122.1", "20", "Customer"),
    ("60", "t0", "t1", "1", "Alder", "37.1", "-122.1", "NULL", "Ghost", "1", "2", "21", "Customer"),
    ("60", "t0", "t1", None, "Ghost", None, None, None, "Ghost", None, None, None, None),
    ("60", "t0", "t1", "x7", "Ghost", "1", "2", "2.5", "Ghost", "1", "2", "22", "Customer"),
    ("60", "t0", "t1", "2147483648", "Ghost", "1", "2", "1", "Alder", "37.1", "-122.1", "23", "Customer"),
]

# Rows made up for the tests whose ids read once trimmed or without their zero fraction.
ODD_GOOD_TRIPS = [
    ("60", "t0", "t1", " 2.0 ", "Birch", "37.2", "-122.2", "+3", "Cedar, North", "37.3", "-122.3", "24", "Customer"),
    ("60", "t0", "t1", "0005", "Elm", "37.5", "-122.5", "4.000", "Dock", None, None, "24", "Customer"),
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripnet-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripnet-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripnet-test-")


def trips_frame(spark: SparkSession, rows) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def eight_trips(spark) -> DataFrame:
    return trips_frame(spark, EIGHT_TRIPS)


def _normal(value):
    if isinstance(value, float) and not math.isnan(value):
        return round(value, 9)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_normal(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    got, want = as_multiset(actual), as_multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.elements())[:5]} extra {list(extra.elements())[:5]}"
