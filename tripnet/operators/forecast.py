"""Hourly departures per station, forecast for days that are held out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.functions.station_ids import station_id_value


def station_demand_forecast(trips: DataFrame, days_ahead: int = 7, caution: float = 2.0) -> DataFrame:
    """``(station_id, day, hour, actual, forecast)`` for the last ``days_ahead`` days that have departures.

    The forecast uses the days before alone.  It is the station's mean for
    that hour, times how much busier or quieter the whole network is on that
    weekday at that hour.  Few weeks say little about a weekday, so its factor
    is held back as if ``caution`` more such days had been average.

    Every station with a departure in the days before has all hours of all
    days ahead, also those without departures.  Repeated rows count again.
    """
    begun = F.col("start_time").rlike(r"^\d{4}-\d\d-\d\d \d\d")
    departures = trips.where(begun).select(
        station_id_value("start_station_id").alias("station_id"), F.substring("start_time", 1, 10).alias("day"),
        F.substring("start_time", 12, 2).cast("int").alias("hour"),
    )
    counts = cut_lineage(departures.where("station_id is not null").groupBy("station_id", "day", "hour").agg(F.count("*").alias("n")))
    # One row per calendar day.
    days = sorted(r["day"] for r in counts.select("day").distinct().collect())
    known, ahead = days[:-days_ahead], days[-days_ahead:]
    past = counts.where(F.col("day").isin(known))

    weekday = F.dayofweek(F.col("day").try_cast("date"))
    calendar = trips.sparkSession.createDataFrame([(d,) for d in known], "day string").groupBy(weekday.alias("weekday")).agg(F.count("*").alias("days"))
    network = past.groupBy("hour").agg((F.sum("n") / max(1, len(known))).alias("usual"))
    factors = past.groupBy(weekday.alias("weekday"), "hour").agg(F.sum("n").alias("n")).join(calendar, "weekday").join(network, "hour")
    factor = (F.col("n") / F.col("usual") + caution) / (F.col("days") + caution)
    factors = factors.select("weekday", "hour", factor.alias("factor"))

    means = past.groupBy("station_id", "hour").agg((F.sum("n") / max(1, len(known))).alias("mean"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    wanted = F.array(*(F.lit(d) for d in ahead)).cast("array<string>")
    grid = past.select("station_id").distinct().select("station_id", F.explode(wanted).alias("day")).select("station_id", "day", hours)
    full = (
        grid.withColumn("weekday", weekday)
        .join(means, ["station_id", "hour"], "left").join(factors, ["weekday", "hour"], "left")
        .join(counts.withColumnRenamed("n", "actual"), ["station_id", "day", "hour"], "left")
    )
    forecast = F.coalesce("mean", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return full.select("station_id", "day", "hour", F.coalesce("actual", F.lit(0)).alias("actual"), forecast.alias("forecast"))
