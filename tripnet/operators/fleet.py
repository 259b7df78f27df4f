"""Bike usage: fleet size and the most-ridden bikes as maintenance candidates.

Bike ids are compared as exact text.  A null bike id is one bike that has
ridden zero trips: it counts towards the fleet size, and its group reports
``n_trips`` 0 because only non-null ids are counted.  Bike use is heavily
skewed; every aggregation here combines map-side first, so a bike that
appears in a third of all rows still sends one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.operators.rankings import top_k


def bike_order() -> list[Column]:
    """Most trips first; ties by bike id ascending, the null bike last."""
    return [F.col("n_trips").desc(), F.col("bike_id").asc_nulls_last()]


def trips_per_bike(trips: DataFrame) -> DataFrame:
    """(bike_id, n_trips) per distinct bike id; the null group has 0."""
    return trips.groupBy("bike_id").agg(F.count("bike_id").alias("n_trips"))


def bike_count(trips: DataFrame) -> DataFrame:
    """One row, ``n_bikes``: distinct bike ids with null counted as one value."""
    return trips.select("bike_id").distinct().agg(F.count(F.lit(1)).alias("n_bikes"))


def approx_bike_count(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row, ``n_bikes_est``: HyperLogLog++ estimate of distinct non-null ids.

    Each task keeps a fixed-size sketch, whatever the number of rows or bikes;
    the sketches merge in one final aggregation.
    """
    estimate = F.approx_count_distinct("bike_id", rsd=relative_sd)
    return trips.agg(estimate.cast("bigint").alias("n_bikes_est"))


def top_bikes(trips: DataFrame, k: int | None = 30) -> DataFrame:
    """(position, bike_id, n_trips): the first ``k`` bikes by trips, no threshold."""
    ranked = top_k(trips_per_bike(trips), bike_order(), k)
    return ranked.select("position", "bike_id", "n_trips")


def maintenance_candidates(trips: DataFrame, k: int | None = 30) -> DataFrame:
    """Top bikes with the fleet size on every row.

    Trips are read once: the counts per bike are written to the checkpoint
    folder, and both the ranking and the fleet size come from there.
    """
    per_bike = cut_lineage(trips_per_bike(trips))
    n_bikes = per_bike.agg(F.count(F.lit(1))).scalar()
    ranked = top_k(per_bike, bike_order(), k)
    return ranked.select("position", "bike_id", "n_trips", n_bikes.alias("n_bikes"))
