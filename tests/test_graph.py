from conftest import EIGHT_TRIPS, assert_same_rows, trips_frame
from tripnet.operators import graph as G
from tripnet.operators import trips as T
from tripnet.plans.station_graph import StationGraph


def _routes(trips):
    return T.routes(T.good_trips(trips))


def test_degrees_match_the_eight_trips(spark, eight_trips):
    routes = _routes(eight_trips)
    assert_same_rows(G.in_degrees(routes).collect(), [(1, 3), (2, 2), (3, 1), (4, 1)])
    assert_same_rows(G.out_degrees(routes).collect(), [(1, 2), (2, 2), (3, 2), (5, 1)])
    assert_same_rows(G.degree_pairs(routes).collect(), [(1, 3, 2), (2, 2, 2), (3, 1, 2)])
    ratios = G.degree_ratios(G.degree_pairs(routes))
    assert_same_rows(ratios.collect(), [(1, 1.5, 2 / 3), (2, 1.0, 1.0), (3, 0.5, 2.0)])


def test_degree_sums_equal_the_route_count(spark, eight_trips):
    routes = _routes(eight_trips)
    n = routes.count()
    assert sum(r.in_degree for r in G.in_degrees(routes).collect()) == n
    assert sum(r.out_degree for r in G.out_degrees(routes).collect()) == n


def test_one_way_stations(spark, eight_trips):
    routes = _routes(eight_trips)
    assert_same_rows(G.one_way_stations(routes).collect(), [(4, "sink_only", 1, 0), (5, "source_only", 0, 1)])


def test_self_loop_station_is_never_one_way(spark):
    rows = [("1", "a", "b", "9", "Loop", "1", "2", "9", "Loop", "1", "2", "1", "x")]
    routes = _routes(trips_frame(spark, rows))
    assert G.one_way_stations(routes).count() == 0
    assert_same_rows(G.station_degrees(routes).collect(), [(9, 1, 1)])


def test_station_id_conflicts(spark, eight_trips):
    records = T.station_records(T.good_trips(eight_trips))
    assert_same_rows(G.station_id_conflicts(records).collect(), [(2, 2, 2)])


def test_vertices_default_label_and_listed_only_stations(spark, eight_trips):
    routes = _routes(eight_trips)
    published = spark.createDataFrame(
        [(1, "Alder", "37.1", "-122.1"), (2, "Birch Plaza", "37.2", "-122.2"), (2, "Birch", "37.2", "-122.2"),
         (3, "Cedar, North", "37.3", "-122.3"), (4, "Dock", None, None), (9, "Retired", "37.9", None)],
        "station_id int, station_name string, latitude string, longitude string",
    )
    vertices = G.station_vertices(routes, published)
    assert vertices.schema["station_id"].dataType.simpleString() == "bigint"
    assert_same_rows(vertices.collect(), [
        (1, "Alder,37.1,-122.1"), (2, "Birch,37.2,-122.2"), (3, "Cedar, North,37.3,-122.3"),
        (4, "Dock,null,null"), (5, "Missing Station"), (9, "Retired,37.9,null"),
    ])


def test_vertex_label_prefers_non_null_coordinates(spark):
    routes = spark.createDataFrame([(1, 1)], "src int, dst int")
    published = spark.createDataFrame(
        [(1, "A", None, None), (1, "A", "37.1", "-122.1")],
        "station_id int, station_name string, latitude string, longitude string",
    )
    assert G.station_vertices(routes, published).first().label == "A,37.1,-122.1"


def test_summary_of_the_eight_trips(spark, eight_trips):
    summary = StationGraph(eight_trips).summary().first().asDict()
    assert summary == {"n_station_records": 6, "n_vertices": 5, "n_edges": 7, "n_routes": 7}


def test_header_only_input_gives_empty_results(spark):
    empty = trips_frame(spark, [])
    graph = StationGraph(empty)
    assert graph.in_degrees().count() == 0
    assert graph.top_inbound().count() == 0
    assert graph.pagerank().count() == 0
    assert graph.summary().first().n_edges == 0


def test_route_trip_counts_keep_repeats(spark):
    counts = G.route_trip_counts(T.good_trips(trips_frame(spark, EIGHT_TRIPS + EIGHT_TRIPS[:1])))
    rows = {(r.src, r.dst): r.n_trips for r in counts.collect()}
    assert rows[(1, 2)] == 3
    assert sum(rows.values()) == 9
    assert len(rows) == 7


def test_station_daily_flows(spark):
    rows = [
        ("60", "2025-04-01 23:50:00.0", "2025-04-02 00:10:00.0", "1", "A", "1", "1", "2", "B", "2", "2", "7", "x"),
        ("60", "2025-04-02 08:00:00.0", "2025-04-02 08:10:00.0", "2", "B", "2", "2", "1", "A", "1", "1", "7", "x"),
        ("60", "2025-04-02 09:00:00.0", "2025-04-02 09:10:00.0", "NULL", "B", "2", "2", "1", "A", "1", "1", "7", "x"),
    ]
    flows = G.station_daily_flows(T.good_trips(trips_frame(spark, rows)))
    assert_same_rows(flows.collect(), [
        (1, "2025-04-01", 1, 0, -1), (2, "2025-04-02", 1, 1, 0), (1, "2025-04-02", 0, 1, 1),
    ])
