"""Recovering station ids from station names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value


def ids_by_name(stations: DataFrame) -> DataFrame:
    """``(name, id)`` of the names that exactly one station id carries, without outer spaces."""
    named = stations.groupBy(F.trim("station_name").alias("name")).agg(F.min("station_id").alias("id"), F.max("station_id").alias("other"))
    return named.where("name is not null and id = other").select("name", "id")


def repair_station_ids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every trip with integer station ids, looked up by name where the text doesn't read.

    An id that reads never changes.  ``start_id_source`` and
    ``end_id_source`` say ``given``, ``repaired`` or ``missing``; a missing
    id is null.  ``stations`` is the published list.  Rows and repeats stay
    as they are.
    """
    names = ids_by_name(stations)
    repaired = trips
    for end in ("start", "end"):
        given = station_id_value(f"{end}_station_id")
        # Only trips without a readable id look for their name.
        wanted = F.when(given.isNull(), F.trim(f"{end}_station_name"))
        own = names.select(F.col("name").alias(f"_{end}_name"), F.col("id").alias(f"_{end}_id"))
        repaired = repaired.join(own, wanted == F.col(f"_{end}_name"), "left")

    def source(end: str) -> Column:
        given = station_id_value(f"{end}_station_id").isNotNull()
        return F.when(given, "given").when(F.col(f"_{end}_id").isNotNull(), "repaired").otherwise("missing")

    values = {f"{end}_station_id": F.coalesce(station_id_value(f"{end}_station_id"), f"_{end}_id") for end in ("start", "end")}
    columns = [values.get(c, F.col(c)).alias(c) for c in trips.columns]
    return repaired.select(*columns, *(source(end).alias(f"{end}_id_source") for end in ("start", "end")))


def set_incomplete_aside(trips: DataFrame, stations: DataFrame, path: str) -> None:
    """Write the trips that the repair leaves without an id to a new table, with all their values as they came."""
    texts = trips.withColumns({"_start_text": F.col("start_station_id"), "_end_text": F.col("end_station_id")})
    incomplete = repair_station_ids(texts, stations).where("'missing' in (start_id_source, end_id_source)")
    verbatim = {"start_station_id": F.col("_start_text"), "end_station_id": F.col("_end_text")}
    columns = [verbatim.get(c, F.col(c)).alias(c) for c in trips.columns]
    incomplete.select(*columns, "start_id_source", "end_id_source").write.parquet(path)
