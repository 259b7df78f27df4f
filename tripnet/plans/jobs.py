"""Jobs over a folder of trip tables, one function per result.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``trip_rows.parquet``, ``station_records.parquet``, ...) and returns a lazy
DataFrame.  Most run nothing until the caller acts on it.  Rankings of station
records read the trips at once, a single time, and PageRank runs its rounds.  Graph results use the good
trips only (both station ids readable); counts of rows and bikes use every
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripnet.checkpoints import new_output_dir
from tripnet.operators import communities, fleet, forecast, relocations, repair, stock
from tripnet.operators import graph as G
from tripnet.operators import trips as T
from tripnet.operators.pagerank import pagerank
from tripnet.plans.station_graph import StationGraph
from tripnet.sources.tables import published_stations, trip_rows


def _graph(spark: SparkSession, table_dir: str) -> StationGraph:
    return StationGraph(trip_rows(spark, table_dir))


def _good(spark: SparkSession, table_dir: str) -> DataFrame:
    return T.good_trips(trip_rows(spark, table_dir))


# Trip rows -------------------------------------------------------------------


def trip_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Input rows, reported as datapoints; nothing is filtered."""
    return T.trip_count(trip_rows(spark, table_dir))


def cast_station_ids(spark: SparkSession, table_dir: str, on_bad_id: str = "error") -> DataFrame:
    """Trips with integer station ids, failing on the first unreadable one and naming it.

    ``on_bad_id="drop"`` leaves out trips with an unreadable id instead.
    """
    return T.cast_station_ids(trip_rows(spark, table_dir), on_bad_id)


def readable_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips whose two station ids read, with integer ids."""
    return cast_station_ids(spark, table_dir, "drop")


def quarantine_bad_station_ids(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set trips with an unreadable station id aside, verbatim, with the failing side.

    Writes them to ``out_dir/quarantine`` and the other trips, with integer
    ids, to ``out_dir/trips``, and returns the former.  Without ``out_dir``
    that is a new folder under the checkpoint folder.
    """
    out_dir = _export_dir(spark, out_dir, "quarantine")
    T.quarantine_bad_trips(trip_rows(spark, table_dir), f"{out_dir}/quarantine").write.parquet(f"{out_dir}/trips")
    return spark.read.parquet(f"{out_dir}/quarantine")


def repair_station_ids(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every trip, with unreadable station ids looked up by station name in the published list.

    Trips that still miss an id are also written to ``out_dir``, as they came.
    """
    trips, stations = trip_rows(spark, table_dir), published_stations(spark, table_dir)
    repair.set_incomplete_aside(trips, stations, _export_dir(spark, out_dir, "incomplete-trips"))
    return repair.repair_station_ids(trips, stations)


def sample_trips(spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """A uniform random tenth of the trip rows, taken before anything else."""
    return T.sample_trips(trip_rows(spark, table_dir), fraction, seed)


def station_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """A start event and an end event per trip, values verbatim."""
    return T.station_events(trip_rows(spark, table_dir))


def origin_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct origin station records (id, name, latitude, longitude) of good trips."""
    return T.origin_records(_good(spark, table_dir))


def destination_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct destination station records of good trips."""
    return T.destination_records(_good(spark, table_dir))


def station_records_union(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct station record seen at either end of a good trip."""
    return T.station_records(_good(spark, table_dir))


def routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph's edges: distinct (src, dst) station pairs, self-loops kept."""
    return T.routes(_good(spark, table_dir))


# Station graph ---------------------------------------------------------------


def station_vertices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vertices labelled from the published station list, with a default label."""
    routes_ = T.routes(_good(spark, table_dir))
    return G.station_vertices(routes_, published_stations(spark, table_dir))


def graph_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Station records, vertices, edges and routes fed in, as a size check."""
    return _graph(spark, table_dir).summary()


def in_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct origins whose trips reach each station."""
    return _graph(spark, table_dir).in_degrees()


def out_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct destinations that trips from each station reach."""
    return _graph(spark, table_dir).out_degrees()


def degree_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """In- and out-degree of the stations that have both."""
    return _graph(spark, table_dir).degree_pairs()


def degree_ratios(spark: SparkSession, table_dir: str) -> DataFrame:
    """In/out and out/in degree ratios of the stations that have both degrees."""
    return _graph(spark, table_dir).degree_ratios()


def one_way_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stations that only receive or only send, which ratio rankings leave out."""
    return G.one_way_stations(_graph(spark, table_dir).routes)


def station_id_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Station ids with several records, which take several ranking places."""
    return G.station_id_conflicts(_graph(spark, table_dir).records)


def station_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Thresholded, unnormalised PageRank of every station over distinct routes."""
    return _graph(spark, table_dir).pagerank()


def station_pagerank_normalized(spark: SparkSession, table_dir: str) -> DataFrame:
    """The same PageRank rescaled so that ranks sum to the number of stations."""
    return _graph(spark, table_dir).pagerank_normalized()


def weighted_station_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """PageRank by traffic: each station passes its rank on in proportion to the trips of its routes."""
    return pagerank(route_trip_counts(spark, table_dir), weight="n_trips")


def top_inbound(spark: SparkSession, table_dir: str, k: int | None = 10) -> DataFrame:
    """Station records reached from the most distinct origins."""
    return _graph(spark, table_dir).cache_inputs().top_inbound(k)


def top_outbound(spark: SparkSession, table_dir: str, k: int | None = 10) -> DataFrame:
    """Station records whose trips reach the most distinct destinations."""
    return _graph(spark, table_dir).cache_inputs().top_outbound(k)


def top_sinks(spark: SparkSession, table_dir: str, k: int | None = 10) -> DataFrame:
    """Station records with the highest in/out degree ratio."""
    return _graph(spark, table_dir).cache_inputs().top_sinks(k)


def top_sources(spark: SparkSession, table_dir: str, k: int | None = 10) -> DataFrame:
    """Station records with the highest out/in degree ratio."""
    return _graph(spark, table_dir).cache_inputs().top_sources(k)


def top_pagerank(spark: SparkSession, table_dir: str, k: int | None = 10) -> DataFrame:
    """Station records with the highest raw PageRank, with the integer score."""
    return _graph(spark, table_dir).cache_inputs().top_pagerank(k)


# Fleet -------------------------------------------------------------------------


def bike_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fleet size: distinct bike ids, a missing id counting as one bike."""
    return fleet.bike_count(trip_rows(spark, table_dir))


def approx_bike_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fleet size estimated in bounded memory (HyperLogLog++), non-null ids only."""
    return fleet.approx_bike_count(trip_rows(spark, table_dir))


def trips_per_bike(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per bike id over every row; the missing id has 0."""
    return fleet.trips_per_bike(trip_rows(spark, table_dir))


def top_bikes(spark: SparkSession, table_dir: str, k: int | None = 30) -> DataFrame:
    """The most-ridden bikes, as maintenance candidates; no threshold applies."""
    return fleet.top_bikes(trip_rows(spark, table_dir), k)


# Exports -----------------------------------------------------------------------


def _export_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir is not None else new_output_dir(spark, name)


def export_degrees(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full in- and out-degree rankings as ``name,lat,lon,degree`` lines.

    Writes ``out_dir/in`` and ``out_dir/out`` (a new folder under the
    checkpoint folder when ``out_dir`` is None) and returns the
    ``(kind, position, line)`` rows that were written.
    """
    graph = _graph(spark, table_dir).cache_inputs()
    return graph.export_degrees(_export_dir(spark, out_dir, "degree-exports"))


def export_cubed_ratios(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full sink and source rankings as ``name,lat,lon,ratio^3`` lines.

    Writes ``out_dir/sink`` and ``out_dir/source`` and returns the rows.
    """
    graph = _graph(spark, table_dir).cache_inputs()
    return graph.export_cubed_ratios(_export_dir(spark, out_dir, "ratio-exports"))


# Sampled graph size --------------------------------------------------------------


def sampled_graph_size_report(
    spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Graph size estimated from a random ``fraction`` of the trip rows.

    Rows are sampled first, before ids are read; the counts are those of the
    graph size report over the kept rows, from one scan: kept rows, station
    records (id, name), stations and routes.
    """
    sampled = T.sample_trips(trip_rows(spark, table_dir), fraction, seed)
    counts = T.graph_counts(sampled, coordinates=False)
    return counts.withColumnRenamed("n_rows", "n_sampled_rows")


# Route weights and daily flows ---------------------------------------------------


def route_trip_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per directed route over the good trips, repeats counted."""
    return G.route_trip_counts(_good(spark, table_dir))


def station_daily_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Departures, arrivals and net arrivals per station and day."""
    return G.station_daily_flows(_good(spark, table_dir))


# Fleet and station planning ------------------------------------------------------


def daily_stock_needs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs in the morning, so that nobody is turned away that day."""
    return stock.daily_stock_needs(trip_rows(spark, table_dir))


def bike_relocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Between which stations bikes were moved without a ride, and how often."""
    return relocations.bike_relocations(trip_rows(spark, table_dir))


def station_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of stations that exchange more trips than their traffic alone would explain."""
    return communities.station_communities(route_trip_counts(spark, table_dir))


def station_demand_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly departures per station in the last seven days, as forecast from the days before and as they were."""
    return forecast.station_demand_forecast(trip_rows(spark, table_dir))
