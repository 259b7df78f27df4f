import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import BAD_ID_TRIPS, EIGHT_TRIPS, ODD_GOOD_TRIPS, assert_same_rows, trips_frame
from tripnet.operators import trips as T
from tripnet.schema import TRIP_COLUMNS


def test_cast_drop_keeps_readable_rows_and_repeats(spark):
    rows = EIGHT_TRIPS + EIGHT_TRIPS[:1] + BAD_ID_TRIPS + ODD_GOOD_TRIPS
    out = T.cast_station_ids(trips_frame(spark, rows), on_bad_id="drop")
    assert out.columns == list(TRIP_COLUMNS)
    assert out.schema["start_station_id"].dataType.simpleString() == "int"
    assert out.count() == len(EIGHT_TRIPS) + 1 + len(ODD_GOOD_TRIPS)
    odd = {(r.start_station_id, r.end_station_id) for r in out.where(F.col("bike_id") == "24").collect()}
    assert odd == {(2, 3), (5, 4)}


def test_cast_error_names_the_bad_value(spark):
    out = T.cast_station_ids(trips_frame(spark, EIGHT_TRIPS + BAD_ID_TRIPS[1:2]))
    with pytest.raises(PySparkException, match="NULL"):
        out.collect()


def test_cast_error_passes_clean_input(spark, eight_trips):
    assert T.cast_station_ids(eight_trips).count() == 8


def test_quarantine_and_drop_partition_the_input(spark):
    rows = EIGHT_TRIPS + BAD_ID_TRIPS + BAD_ID_TRIPS[:1] + ODD_GOOD_TRIPS
    trips = trips_frame(spark, rows)
    bad = T.quarantined_trips(trips)
    assert bad.columns == list(TRIP_COLUMNS) + ["bad_side"]
    sides = sorted(r.bad_side for r in bad.collect())
    assert sides == sorted(["start", "end", "both", "both", "start", "start"])
    good = T.cast_station_ids(trips, "drop")
    assert bad.count() + good.count() == len(rows)
    # Quarantined rows stay verbatim.
    assert_same_rows([r[:13] for r in bad.collect()], BAD_ID_TRIPS + BAD_ID_TRIPS[:1])


def test_station_events_two_per_trip_verbatim(spark):
    rows = EIGHT_TRIPS + BAD_ID_TRIPS
    events = T.station_events(trips_frame(spark, rows))
    assert events.columns == ["time", "station_id", "station_name", "latitude", "longitude", "bike_id", "status"]
    got = events.collect()
    expected = []
    for r in rows:
        expected.append((r[1], r[3], r[4], r[5], r[6], r[11], "start"))
        expected.append((r[2], r[7], r[8], r[9], r[10], r[11], "end"))
    assert_same_rows(got, expected)


def test_station_events_plan_has_no_shuffle(spark, eight_trips):
    plan = T.station_events(eight_trips)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_trip_count_counts_everything(spark):
    rows = EIGHT_TRIPS + EIGHT_TRIPS + BAD_ID_TRIPS
    assert T.trip_count(trips_frame(spark, rows)).first().n_trips == len(rows)
    assert T.trip_count(trips_frame(spark, [])).first().n_trips == 0


def test_records_and_routes(spark, eight_trips):
    good = T.good_trips(eight_trips)
    assert T.origin_records(good).count() == 5
    assert T.destination_records(good).count() == 5
    records = T.station_records(good)
    assert records.columns == ["station_id", "station_name", "latitude", "longitude"]
    assert_same_rows(records.collect(), [
        (1, "Alder", "37.1", "-122.1"), (2, "Birch", "37.2", "-122.2"), (2, "Birch Plaza", "37.2", "-122.2"),
        (3, "Cedar, North", "37.3", "-122.3"), (4, "Dock", None, None), (5, "Elm", "37.5", "-122.5"),
    ])
    routes = T.routes(good)
    assert routes.columns == ["src", "dst", "weight"]
    assert_same_rows(routes.collect(), [
        (1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 1, 1), (2, 4, 1), (5, 1, 1), (3, 2, 1),
    ])


def test_records_keep_text_verbatim(spark):
    rows = [
        ("1", "t0", "t1", "7", " Oak ", "37.10", "-122.1", "7", "Oak", "37.1", "-122.1", "1", "x"),
    ]
    records = T.station_records(T.good_trips(trips_frame(spark, rows)))
    assert records.count() == 2


def test_duplicating_trips_changes_no_graph_input(spark, eight_trips):
    doubled = eight_trips.unionByName(eight_trips)
    for op in (T.routes, T.station_records):
        assert_same_rows(op(T.good_trips(doubled)).collect(), op(T.good_trips(eight_trips)).collect())


def test_graph_counts_one_scan(spark):
    rows = EIGHT_TRIPS + EIGHT_TRIPS[:2] + BAD_ID_TRIPS
    counts = T.graph_counts(trips_frame(spark, rows)).first()
    assert counts.asDict() == {"n_rows": 15, "n_station_records": 6, "n_vertices": 5, "n_edges": 7}
    named = T.graph_counts(trips_frame(spark, rows), coordinates=False).first()
    assert named.n_station_records == 6
    empty = T.graph_counts(trips_frame(spark, [])).first()
    assert empty.asDict() == {"n_rows": 0, "n_station_records": 0, "n_vertices": 0, "n_edges": 0}


def test_sample_is_a_sub_multiset_of_about_a_tenth(spark):
    rows = [tuple([str(i)] + list(EIGHT_TRIPS[i % 8][1:])) for i in range(4000)]
    trips = trips_frame(spark, rows).repartition(4)
    sample = T.sample_trips(trips, 0.1, seed=7)
    n = sample.count()
    assert abs(n - 400) <= 5 * (0.09 * 4000) ** 0.5 + 1
    assert sample.exceptAll(trips).count() == 0
    assert sorted(sample.collect()) == sorted(T.sample_trips(trips, 0.1, seed=7).collect())


def test_keyed_sample_ignores_the_partitioning(spark):
    rows = [tuple([str(i)] + list(EIGHT_TRIPS[i % 8][1:])) for i in range(4000)]
    trips = trips_frame(spark, rows)
    one = T.sample_trips(trips.repartition(3), 0.1, seed=42, key="duration_sec")
    other = T.sample_trips(trips.repartition(7), 0.1, seed=42, key="duration_sec")
    assert sorted(one.collect()) == sorted(other.collect())
    assert abs(one.count() - 400) <= 5 * (0.09 * 4000) ** 0.5 + 1


def test_quarantine_table_and_passed_on_trips_hold_every_row(spark, scratch):
    trips = trips_frame(spark, EIGHT_TRIPS + BAD_ID_TRIPS + BAD_ID_TRIPS[:1])
    path = os.path.join(scratch, "quarantine")
    passed = T.quarantine_bad_trips(trips, path)
    assert passed.schema["start_station_id"].dataType.simpleString() == "int" and passed.count() == len(EIGHT_TRIPS)
    assert_same_rows(spark.read.parquet(path).drop("bad_side").collect(), BAD_ID_TRIPS + BAD_ID_TRIPS[:1])
    with pytest.raises(PySparkException):
        T.quarantine_bad_trips(trips, path)
