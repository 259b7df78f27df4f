"""How many bikes and free docks a station needs at the start of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value


def _digest(columns: list[str]) -> Column:
    """A row's SHA-256 over all its values, each with its length so that no two rows read alike."""
    texts = [F.col(f"`{name}`").cast("string") for name in columns]
    sized = [F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*sized).cast("binary"), 256))


def daily_stock_needs(trips: DataFrame) -> DataFrame:
    """``(station_id, day, bikes_needed, docks_needed)`` for every day that a station sees a bike come or go.

    Over a day, a station's balance is its arrivals less its departures so
    far.  The lowest balance tells how many bikes must stand there in the
    morning, and the highest how many docks must be free.  Bikes that come
    and go at the same moment offset each other.  Rows equal in all columns
    are one trip, and each end counts if its own station id reads.  To find
    equal rows, only their ids, times and a digest of the whole row move.

    A busy station's day is cut into hours, each with its own running
    balance, and events move once, to their hour.  The few hours are then
    put in a row, so no task needs to hold the whole day.
    """
    def change(end: str, n: int) -> Column:
        return F.struct(
            F.col(f"{end}_station_id").alias("station_id"), F.substring(f"{end}_time", 1, 13).alias("hour"),
            F.expr(f"substring({end}_time, 14)").alias("moment"), F.lit(n).alias("n"),
        )

    ids = [station_id_value(name).alias(name) for name in ("start_station_id", "end_station_id")]
    once = trips.select(*ids, "start_time", "end_time", _digest(trips.columns).alias("digest")).distinct()
    changes = once.select(F.inline(F.array(change("start", -1), change("end", 1)))).where("station_id is not null and hour is not null")
    hours = ["station_id", "hour"]
    moments = changes.repartition(*hours).groupBy(*hours, "moment").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*hours).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0))
    hourly = moments.withColumn("balance", so_far).groupBy(*hours).agg(
        F.sum("n").alias("n"), F.min("balance").alias("lowest"), F.max("balance").alias("highest")
    ).withColumn("day", F.substring("hour", 1, 10))
    earlier = Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    needs = hourly.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).groupBy("station_id", "day")
    return needs.agg(
        F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).cast("bigint").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max(F.col("before") + F.col("highest"))).cast("bigint").alias("docks_needed"),
    )
