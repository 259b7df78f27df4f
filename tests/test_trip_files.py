"""Reading and writing trip files: headered and positional CSV, first lines,
landed-line parsing, ranking exports and station event files."""

import csv
import io
import os

import pytest
from pyspark.errors import PySparkException

from conftest import EIGHT_TRIPS, assert_same_rows, trips_frame
from tripnet.operators import trips as T
from tripnet.schema import TRIP_COLUMNS, TRIP_FIELDS
from tripnet.sources import exports, trip_files

HEADER = ",".join(TRIP_COLUMNS)
OTHER_HEADER = "Duration (sec),Start Time,End Time,Start Station ID,Start Station Name,Start Lat,Start Lon,End Station ID,End Station Name,End Lat,End Lon,Bike ID,Rider Type"


def csv_line(values) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(["" if v is None else v for v in values])
    return out.getvalue()


def write_file(folder: str, name: str, lines: list[str], final_newline: bool = True) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + ("\n" if final_newline else ""))
    return path


# Trips made up for the tests, with odd values: doubled quotes, outer spaces
# and a non-ASCII name.
ODD_TRIPS = [
    ("61", "t0", "t1", "7", 'Say "Hi" Plaza', "37.7", "-122.7", "8", " Ñandú Way ", "37.8", "-122.8", "30", "Customer"),
    ("62", "t0", "t1", "8", " Ñandú Way ", "37.8", "-122.8", "7", 'Say "Hi" Plaza', "37.7", "-122.7", "31", "Subscriber"),
]


def test_read_trips_csv_round_trips_every_value(spark, scratch):
    rows = EIGHT_TRIPS + ODD_TRIPS
    folder = os.path.join(scratch, "trips")
    write_file(folder, "a.csv", [HEADER] + [csv_line(r) for r in rows[:5]])
    write_file(folder, "b.data", [HEADER] + [csv_line(r) for r in rows[5:]], final_newline=False)
    df = trip_files.read_trips_csv(spark, folder)
    assert df.columns == list(TRIP_COLUMNS)
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert_same_rows(df.collect(), rows)
    single = trip_files.read_trips_csv(spark, os.path.join(folder, "b.data"))
    assert_same_rows(single.collect(), rows[5:])


def test_a_blank_line_between_trips_is_a_row_of_nulls(spark, scratch):
    folder = os.path.join(scratch, "spool")
    rows = [csv_line(r) for r in EIGHT_TRIPS[:2]]
    write_file(folder, "one.csv", [HEADER, rows[0], "", "", rows[1], ""])
    write_file(folder, "two.csv", [HEADER, "", rows[0]], final_newline=False)
    found = trip_files.read_trips_positional(spark, folder)
    assert_same_rows(found.collect(), [r[:12] for r in (*EIGHT_TRIPS[:2], EIGHT_TRIPS[0])] + [(None,) * 12] * 3)


def test_read_positional_ignores_headers_and_extra_fields(spark, scratch):
    folder = os.path.join(scratch, "spool")
    short = list(EIGHT_TRIPS[0][:9])
    write_file(folder, "one.csv", [HEADER] + [csv_line(r) for r in EIGHT_TRIPS[:3]] + [""])
    write_file(folder, "two.csv", [OTHER_HEADER + ",extra"] + [csv_line(list(r) + ["Yes"]) for r in ODD_TRIPS])
    write_file(folder, "three.csv", [HEADER, csv_line(short)], final_newline=False)
    df = trip_files.read_trips_positional(spark, folder)
    assert df.columns == list(TRIP_FIELDS)
    expected = [r[:12] for r in EIGHT_TRIPS[:3] + ODD_TRIPS] + [tuple(short) + (None,) * 3]
    assert_same_rows(df.collect(), expected)


def test_file_first_lines(spark, scratch):
    folder = os.path.join(scratch, "spool")
    write_file(folder, "one.csv", [HEADER] + [csv_line(r) for r in EIGHT_TRIPS])
    write_file(folder, "two.csv", [OTHER_HEADER, csv_line(EIGHT_TRIPS[0])])
    got = trip_files.file_first_lines(spark, folder).collect()
    assert sorted((r.file_name, r.line) for r in got) == [("one.csv", HEADER), ("two.csv", OTHER_HEADER)]


def test_parse_trip_lines(spark):
    lines = [HEADER, csv_line(EIGHT_TRIPS[2]), "", OTHER_HEADER, csv_line(ODD_TRIPS[0]), csv_line(EIGHT_TRIPS[0][:9])]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    headers = spark.createDataFrame([(HEADER,), (OTHER_HEADER,)], "line string")
    got = trip_files.parse_trip_lines(df, headers)
    expected = [EIGHT_TRIPS[2][:12], ODD_TRIPS[0][:12], tuple(EIGHT_TRIPS[0][:9]) + (None,) * 3]
    assert_same_rows(got.collect(), expected)


def test_ranking_export_is_one_ordered_file_and_never_overwrites(spark, scratch):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(1, 200)], "position int, line string")
    path = os.path.join(scratch, "export")
    exports.write_ranking_lines(lines.repartition(7), path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        assert f.read().splitlines() == [f"line {i}" for i in range(1, 200)]
    with pytest.raises(PySparkException):
        exports.write_ranking_lines(lines, path)


def test_station_events_file_round_trip(spark, scratch):
    rows = EIGHT_TRIPS + ODD_TRIPS + [("1", "t0", "t1", "NULL", "Ghost", None, None, "118.0", "x,y", "1", "2", None, "C")]
    events = T.station_events(trips_frame(spark, rows))
    path = os.path.join(scratch, "events")
    exports.write_station_events(events, path)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert raw.startswith(b"time,station_id,station_name,latitude,longtitude,bike_id,status\r\n")
    assert b'"Say ""Hi"" Plaza"' in raw and b'"Cedar, North"' in raw
    assert_same_rows(exports.read_station_events(spark, path).collect(), events.collect())
