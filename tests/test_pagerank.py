import random

import pytest

from conftest import EIGHT_TRIPS, assert_same_rows, trips_frame
from tripnet.operators import pagerank as pagerank_module
from tripnet.operators import trips as T
from tripnet.operators.pagerank import pagerank
from tripnet.plans.station_graph import StationGraph


def brute_force_pagerank(edges, tol=1e-4, reset=0.15):
    """Straightforward in-memory statement of the delta recurrence."""
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    vertices = {v for e in edges for v in e}
    delta = {v: reset for v in vertices}
    rank = dict(delta)
    while True:
        received = {}
        for u, d_u in delta.items():
            if d_u > tol and u in out:
                share = d_u / len(out[u])
                for v in out[u]:
                    received[v] = received.get(v, 0.0) + share
        if not received:
            return rank
        delta = {v: (1 - reset) * x for v, x in received.items()}
        for v, x in delta.items():
            rank[v] += x


def test_eight_trips_ranks(spark, eight_trips):
    ranks = {r.station_id: r.rank for r in pagerank(T.routes(T.good_trips(eight_trips))).collect()}
    assert ranks == pytest.approx({1: 0.806641, 2: 0.679141, 3: 0.438609, 4: 0.438609, 5: 0.15}, abs=1e-6)


def test_eight_trips_normalized(spark, eight_trips):
    ranks = {r.station_id: r.rank for r in pagerank(T.routes(T.good_trips(eight_trips)), normalize=True).collect()}
    assert ranks == pytest.approx({1: 1.604937, 2: 1.351256, 3: 0.872680, 4: 0.872680, 5: 0.298448}, abs=1e-6)
    assert sum(ranks.values()) == pytest.approx(5.0)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    n = 40
    edges = {(rng.randrange(n), min(n - 1, int(rng.paretovariate(1.2)))) for _ in range(300)}
    edges |= {(rng.randrange(n), rng.randrange(n)) for _ in range(100)}
    routes = spark.createDataFrame(sorted(edges), "src int, dst int")
    got = {r.station_id: r.rank for r in pagerank(routes, rounds_per_checkpoint=3).collect()}
    assert got == pytest.approx(brute_force_pagerank(edges), rel=1e-12)


def test_weights_direct_rank_along_busy_routes(spark):
    counts = {(1, 2): 9, (1, 3): 1, (2, 1): 1, (3, 1): 1, (4, 3): 2, (4, 2): 1}
    routes = spark.createDataFrame([(*edge, n) for edge, n in counts.items()], "src int, dst int, n_trips long")
    got = {r.station_id: r.rank for r in pagerank(routes, weight="n_trips").collect()}
    # A route of n trips weighs as much as n equal routes.
    assert got == pytest.approx(brute_force_pagerank([edge for edge, n in counts.items() for _ in range(n)]), rel=1e-9)
    plain = {r.station_id: r.rank for r in pagerank(routes).collect()}
    assert got[2] > 2 * got[3] and plain[2] == pytest.approx(plain[3])


def test_laws(spark, eight_trips):
    routes = T.routes(T.good_trips(eight_trips))
    ranks = pagerank(routes).collect()
    assert all(r.rank >= 0.15 for r in ranks)
    # A station without outgoing routes keeps what it gets: ranks sum below N.
    assert sum(r.rank for r in ranks) < len(ranks)
    doubled = T.routes(T.good_trips(eight_trips.unionByName(eight_trips)))
    assert sorted(pagerank(doubled).collect()) == sorted(ranks)


def test_top_pagerank_scores_and_report(spark, eight_trips):
    graph = StationGraph(eight_trips)
    top = graph.top_pagerank().collect()
    assert [(r.position, r.station_id, r.station_name, r.score) for r in top] == [
        (1, 1, "Alder", 80), (2, 2, "Birch", 67), (3, 2, "Birch Plaza", 67),
        (4, 3, "Cedar, North", 43), (5, 4, "Dock", 43), (6, 5, "Elm", 15),
    ]
    lines = [r.line for r in graph.pagerank_report().collect()]
    assert lines[0] == "Alder,37.1,-122.1 has a pagerank of 80"
    assert lines[4] == "Dock,null,null has a pagerank of 43"


def test_trips_with_bad_ids_are_left_out(spark):
    rows = EIGHT_TRIPS + [("1", "a", "b", "NULL", "x", "1", "1", "1", "Alder", "37.1", "-122.1", "9", "x")]
    graph = StationGraph(trips_frame(spark, rows))
    assert graph.pagerank().count() == 5


def test_rounds_leave_the_edges_in_place(spark, monkeypatch):
    """With several partitions and no broadcast, a round shuffles deltas only, and ranks stay the same."""
    routes = spark.range(400).selectExpr("int(id % 20) as src", "int((id * 7 + id % 20) % 23) as dst").distinct()
    plans, one_round = [], pagerank_module._next_delta

    def watched(*args):
        found = one_round(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    expected = pagerank_module.pagerank(routes).collect()
    monkeypatch.setattr(pagerank_module, "_next_delta", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pagerank_module.pagerank(routes, edges_per_partition=50).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(src" not in plans[0] and "SortMergeJoin" in plans[0]
    assert_same_rows(found, expected)


def test_a_task_sums_one_partition_of_a_round(spark, monkeypatch):
    """Merging many small partitions would have a task hold a hash table for each of them."""
    routes = spark.range(400).selectExpr("int(id % 20) as src", "int((id * 7 + id % 20) % 23) as dst").distinct()
    parts, one_round = [], pagerank_module._next_delta

    def watched(*args):
        found = one_round(*args)
        parts.append(("Coalesce" in found._jdf.queryExecution().executedPlan().toString(), found.rdd.getNumPartitions()))
        return found

    monkeypatch.setattr(pagerank_module, "_next_delta", watched)
    settings = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    pagerank_module.pagerank(routes, tol=0.1, edges_per_partition=150)
    assert parts[0] == (False, 3)
    assert {key: spark.conf.get(key) for key in settings} == settings
