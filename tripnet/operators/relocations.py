"""Bikes that were moved without a ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value


def _place(station: str) -> Column:
    """A station for ordering, unknown ones last."""
    return F.struct(F.col(station).isNull().alias("unknown"), F.col(station).alias("id"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """``(from_station, to_station, n_moves)``: moves between the end of a bike's trip and the start of its next.

    A bike's trips follow each other by start time, end time and stations.
    There was a move if the next trip starts at another station, no earlier
    than the one before had ended.  Trips with an unreadable station id keep
    their place in the order but show no move on that side.  Trips equal in
    bike, times and stations are one, and trips without a bike are left out.

    A busy bike's trips are compared hour by hour.  What lies between two
    hours is compared through the first and last trip of each, so that no
    task needs to hold all trips of a bike.
    """
    own = ["bike_id", "start_time", "end_time", "src", "dst"]
    rides = trips.where("bike_id is not null").select(
        "bike_id", "start_time", "end_time", station_id_value("start_station_id").alias("src"), station_id_value("end_station_id").alias("dst")
    ).groupBy(*own).agg(F.count("*").alias("copies"))
    place = F.struct("start_time", "end_time", _place("src").alias("src"), _place("dst").alias("dst")).alias("ride")
    rides = rides.select("bike_id", F.substring("start_time", 1, 13).alias("hour"), place)

    next_ride = F.lead("ride").over(Window.partitionBy("bike_id", "hour").orderBy("ride"))
    within = rides.select("ride", next_ride.alias("next"))
    hours = rides.groupBy("bike_id", "hour").agg(F.min("ride").alias("first"), F.max("ride").alias("ride"))
    between = hours.select("ride", F.lead("first").over(Window.partitionBy("bike_id").orderBy("hour")).alias("next"))

    start, end = F.col("next.src.id"), F.col("ride.dst.id")
    moved = within.union(between).where((start != end) & (F.col("next.start_time") >= F.col("ride.end_time")))
    return moved.groupBy(end.alias("from_station"), start.alias("to_station")).agg(F.count("*").alias("n_moves"))
