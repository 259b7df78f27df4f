"""The station graph as a pair of DataFrames: routes (edges) and station
records (vertex labels), and the per-station metrics over it.

Edges are distinct routes, not trips: a route travelled a thousand times is
one edge, so degrees count distinct neighbours and a self-loop adds one to
each degree.  Stations with a zero degree have no row; nothing is filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.functions.formatting import DEFAULT_STATION_LABEL, station_label


def in_degrees(routes: DataFrame) -> DataFrame:
    """(station_id, in_degree): routes into each station; zeros absent."""
    return routes.groupBy(F.col("dst").alias("station_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(routes: DataFrame) -> DataFrame:
    """(station_id, out_degree): routes out of each station; zeros absent."""
    return routes.groupBy(F.col("src").alias("station_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def station_degrees(routes: DataFrame) -> DataFrame:
    """(station_id, in_degree, out_degree) for every route endpoint, 0 where none.

    One aggregation over both ends of each route instead of two aggregations
    and a join: a single shuffle keyed by station.
    """
    ends = F.array(
        F.struct(F.col("dst").alias("station_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("station_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return (
        routes.select(F.inline(ends))
        .groupBy("station_id")
        .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
    )


def degree_pairs(routes: DataFrame) -> DataFrame:
    """(station_id, in_degree, out_degree) of stations with both degrees non-zero.

    The same rows as an inner join of the two degree tables, which drops
    stations that only send or only receive.
    """
    return station_degrees(routes).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))


def degree_ratios(pairs: DataFrame) -> DataFrame:
    """(station_id, in_out_ratio, out_in_ratio) as doubles, from degree pairs."""
    i = F.col("in_degree").cast("double")
    o = F.col("out_degree").cast("double")
    return pairs.select("station_id", (i / o).alias("in_out_ratio"), (o / i).alias("out_in_ratio"))


def one_way_stations(routes: DataFrame) -> DataFrame:
    """Stations that only receive (``sink_only``) or only send (``source_only``).

    These are exactly the stations that ratio rankings leave out.
    """
    degrees = station_degrees(routes)
    kind = (
        F.when(F.col("out_degree") == 0, F.lit("sink_only"))
        .when(F.col("in_degree") == 0, F.lit("source_only"))
    )
    return (
        degrees.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("station_id", "kind", "in_degree", "out_degree")
    )


def station_id_conflicts(records: DataFrame) -> DataFrame:
    """Ids with two or more records: (station_id, n_records, n_names).

    Such a station takes several places in any ranking joined to records.
    """
    return (
        records.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("station_name").alias("n_names"))
        .where(F.col("n_records") >= 2)
    )


def route_endpoints(routes: DataFrame) -> DataFrame:
    """Distinct station ids at either end of a route: the graph's vertices."""
    ends = F.array(F.col("src"), F.col("dst"))
    return routes.select(F.explode(ends).alias("station_id")).distinct()


def station_vertices(
    routes: DataFrame, published: DataFrame, default_label: str = DEFAULT_STATION_LABEL
) -> DataFrame:
    """(station_id bigint, label): one vertex per route endpoint or listed id.

    The label is the smallest published record of the id (by name, latitude,
    longitude, nulls last), shown as ``name,latitude,longitude``; an id with
    no record gets ``default_label``.  Listed stations without trips appear
    too.  The min-by aggregate keeps one record per id after a map-side
    combine, so a station listed many times costs one row per task.
    """
    order_key = F.struct(
        F.col("station_name").isNull(), F.col("station_name"),
        F.col("latitude").isNull(), F.col("latitude"),
        F.col("longitude").isNull(), F.col("longitude"),
    )
    labels = published.groupBy("station_id").agg(
        F.min_by(station_label("station_name", "latitude", "longitude"), order_key).alias("label")
    )
    ids = route_endpoints(routes).unionByName(published.select("station_id")).distinct()
    return ids.join(labels, "station_id", "left").select(
        F.col("station_id").cast("bigint").alias("station_id"),
        F.coalesce(F.col("label"), F.lit(default_label)).alias("label"),
    )


def route_trip_counts(good: DataFrame) -> DataFrame:
    """(src, dst, n_trips): trips per directed route, repeats counted.

    The weight that the distinct-route graph leaves out.  A map-side combine
    turns a hub's many trips into one partial count per route and task.
    """
    pairs = good.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_trips"))


def station_daily_flows(good: DataFrame) -> DataFrame:
    """(station_id, day, departures, arrivals, net_arrivals) per station and day.

    The day is the date part (first ten characters) of the undock time for
    departures and of the dock time for arrivals; times stay text.  A station
    that fills up or empties on a day shows a large positive or negative
    ``net_arrivals``.  One generator and one aggregation, no join.
    """
    ends = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"), F.substring("start_time", 1, 10).alias("day"),
            F.lit(1).alias("d"), F.lit(0).alias("a"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"), F.substring("end_time", 1, 10).alias("day"),
            F.lit(0).alias("d"), F.lit(1).alias("a"),
        ),
    )
    flows = good.select(F.inline(ends)).groupBy("station_id", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
