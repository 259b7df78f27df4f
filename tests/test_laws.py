"""Laws the table jobs obey, checked on generated table sets."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import table_set
from tripnet.plans import jobs
from tripnet.sources.tables import trip_rows

SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("name", SETS)
def test_graph_size_laws(spark, name):
    d = table_set(name)
    summary = jobs.graph_summary(spark, d).first()
    assert summary.n_vertices <= summary.n_station_records
    assert summary.n_edges == summary.n_routes == jobs.routes(spark, d).count()
    good = jobs.readable_trips(spark, d).count()
    assert summary.n_edges <= good
    in_total = jobs.in_degrees(spark, d).agg(F.sum("in_degree")).first()[0]
    out_total = jobs.out_degrees(spark, d).agg(F.sum("out_degree")).first()[0]
    assert in_total == out_total == summary.n_edges


@pytest.mark.parametrize("name", SETS)
def test_rows_are_partitioned_by_id_readability(spark, name):
    d = table_set(name)
    total = jobs.trip_count(spark, d).first().n_trips
    assert jobs.readable_trips(spark, d).count() + jobs.quarantine_bad_station_ids(spark, d).count() == total
    events = jobs.station_events(spark, d)
    assert events.count() == 2 * total
    assert events.where(F.col("status") == "start").count() == total


@pytest.mark.parametrize("name", SETS)
def test_ratio_and_one_way_laws(spark, name):
    d = table_set(name)
    for r in jobs.degree_ratios(spark, d).collect():
        assert r.in_out_ratio * r.out_in_ratio == pytest.approx(1.0)
    paired = {r.station_id for r in jobs.degree_pairs(spark, d).collect()}
    one_way = {r.station_id for r in jobs.one_way_stations(spark, d).collect()}
    endpoints = {r.station_id for r in jobs.in_degrees(spark, d).collect()}
    endpoints |= {r.station_id for r in jobs.out_degrees(spark, d).collect()}
    assert paired.isdisjoint(one_way)
    assert paired | one_way == endpoints


def test_pagerank_laws(spark):
    d = table_set("sf0.001")
    raw = {r.station_id: r.rank for r in jobs.station_pagerank(spark, d).collect()}
    normalized = {r.station_id: r.rank for r in jobs.station_pagerank_normalized(spark, d).collect()}
    assert min(raw.values()) >= 0.15 - 1e-12
    receivers = {r.station_id for r in jobs.in_degrees(spark, d).collect()}
    assert all(rank == pytest.approx(0.15) for sid, rank in raw.items() if sid not in receivers)
    senders = {r.station_id for r in jobs.out_degrees(spark, d).collect()}
    if set(raw) - senders:
        assert sum(raw.values()) < len(raw)
    assert math.isclose(sum(normalized.values()), len(normalized), rel_tol=1e-12)
    by_raw = sorted(raw, key=lambda s: (-round(raw[s], 12), s))
    by_normalized = sorted(normalized, key=lambda s: (-round(normalized[s] * sum(raw.values()) / len(raw), 12), s))
    assert by_raw == by_normalized


def test_sampled_graph_size_is_bounded_by_the_full_graph(spark):
    d = table_set("sf0.01")
    n = trip_rows(spark, d).count()
    full = jobs.graph_summary(spark, d).first()
    sampled = jobs.sampled_graph_size_report(spark, d).first()
    assert abs(sampled.n_sampled_rows - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert sampled.n_vertices <= full.n_vertices
    assert sampled.n_edges <= min(full.n_edges, sampled.n_sampled_rows)
    assert sampled.n_vertices <= sampled.n_station_records


@pytest.mark.parametrize("name", SETS)
def test_fleet_laws(spark, name):
    d = table_set(name)
    trips = trip_rows(spark, d)
    with_bike = trips.where(F.col("bike_id").isNotNull()).count()
    per_bike = jobs.trips_per_bike(spark, d).collect()
    assert sum(r.n_trips for r in per_bike) == with_bike
    assert jobs.bike_count(spark, d).first().n_bikes == len(per_bike)
    exact = trips.where(F.col("bike_id").isNotNull()).select("bike_id").distinct().count()
    estimate = jobs.approx_bike_count(spark, d).first().n_bikes_est
    assert abs(estimate - exact) <= 0.05 * exact
