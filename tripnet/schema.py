"""Column names of trip data and of the tables derived from it.

A trip file is a headered CSV with one ride per line.  The analyses bind the
first twelve fields by position; the monthly export adds ``user_type`` as a
thirteenth field that no analysis reads.
"""

from __future__ import annotations

# The twelve positional trip fields, in file order.
TRIP_FIELDS = (
    "duration_sec",
    "start_time",
    "end_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
)

# The monthly export: the twelve fields plus the rider type.
TRIP_COLUMNS = TRIP_FIELDS + ("user_type",)

# Station fields of each end of a trip: (id, name, latitude, longitude).
START_FIELDS = (
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
)
END_FIELDS = (
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
)

# A station record as the rankings and the station list hold it.
RECORD_COLUMNS = ("station_id", "station_name", "latitude", "longitude")

# Header of the station events file; ``longtitude`` is the published spelling.
EVENT_COLUMNS = ("time", "station_id", "station_name", "latitude", "longitude", "bike_id", "status")
EVENT_FILE_HEADER = ("time", "station_id", "station_name", "latitude", "longtitude", "bike_id", "status")


def trip_schema_ddl(columns=TRIP_FIELDS) -> str:
    """DDL string of all-text trip columns, for positional CSV reads."""
    return ", ".join(f"{name} string" for name in columns)
