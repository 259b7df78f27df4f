"""Physical plan checks: no Python in any job, top-k as a bounded sort, and
scans pruned to the columns a result needs."""

import pytest

from conftest import table_set
from tripnet.operators.trips import graph_facts
from tripnet.plans import jobs
from tripnet.sources.tables import trip_rows

LAZY_JOBS = [
    "trip_count", "readable_trips", "quarantine_bad_station_ids", "sample_trips", "station_events",
    "origin_records", "destination_records", "station_records_union", "routes", "station_vertices",
    "graph_summary", "in_degrees", "out_degrees", "degree_pairs", "degree_ratios", "one_way_stations",
    "station_id_conflicts", "top_inbound", "top_outbound", "top_sinks", "top_sources", "bike_count",
    "approx_bike_count", "trips_per_bike", "top_bikes", "sampled_graph_size_report", "route_trip_counts",
    "station_daily_flows",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, table_set("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["top_inbound", "top_outbound", "top_sinks", "top_sources", "top_bikes"])
def test_top_k_is_a_bounded_sort(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, table_set("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    d = table_set("sf0.001")
    bikes = plan_text(jobs.trips_per_bike(spark, d))
    assert "ReadSchema: struct<bike_id:string>" in bikes
    routes = plan_text(jobs.routes(spark, d))
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string>" in routes


@pytest.mark.parametrize("name", ["top_inbound", "top_sinks"])
def test_station_rankings_read_the_trips_once(spark, name):
    """The trips are read for the graph's facts, and the ranking reads only those."""
    assert "FileScan" not in plan_text(getattr(jobs, name)(spark, table_set("sf0.001")))
    facts = plan_text(graph_facts(trip_rows(spark, table_set("sf0.001"))))
    assert facts.count("FileScan") == 1
