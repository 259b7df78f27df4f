"""Relocations, stock needs, repaired ids, communities and forecasts, on trips made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import pytest

from conftest import assert_same_rows, table_set, trips_frame
from tripnet.operators.communities import modularity, station_communities
from tripnet.operators.forecast import station_demand_forecast
from tripnet.operators.relocations import bike_relocations
from tripnet.operators.repair import repair_station_ids, set_incomplete_aside
from tripnet.operators.stock import daily_stock_needs
from tripnet.sources.tables import trip_rows


def ride(start, end, src, dst, bike="1"):
    return ("60", start, end, src, f"Name {src}", None, None, dst, f"Name {dst}", None, None, bike, "Customer")


def busy_rides(count=3000):
    """A third of all rides on one bike and from one station, with repeated rows, ties and unreadable ids."""
    draw = random.Random(7)
    rides = []
    for _ in range(count):
        begin = draw.randrange(3 * 1440)
        end = begin + draw.randrange(90)
        times = [f"2025-04-{1 + t // 1440:02} {t % 1440 // 60:02}:{t % 60:02}:00.0000" for t in (begin, end)]
        hot = draw.random() < 1 / 3
        ids = [draw.choice(["1", "2", "3", " 4", "5.0", None, "NULL"]) for _ in range(2)]
        rides.append(ride(*times, "1" if hot else ids[0], ids[1], "1" if hot else draw.choice(["2", "3", None])))
    return rides + rides[:50]


def number(text):
    text = (text or "").strip()
    return int(float(text)) if text.replace(".", "").isdigit() else None


def test_relocations_of_a_busy_bike(spark):
    rides = busy_rides()
    bikes = collections.defaultdict(set)
    for r in rides:
        if r[11] is not None:
            bikes[r[11]].add((r[1], r[2], number(r[3]) or 99, number(r[7]) or 99))
    moves = collections.Counter()
    for own in bikes.values():
        own = sorted(own)
        for (_, docked, _, at), (begun, _, start, _) in zip(own, own[1:]):
            if 99 not in (at, start) and at != start and begun >= docked:
                moves[at, start] += 1
    found = {(r["from_station"], r["to_station"]): r["n_moves"] for r in bike_relocations(trips_frame(spark, rides)).collect()}
    assert found == dict(moves)


def test_stock_needs_of_a_busy_station(spark):
    rides = busy_rides()
    changes = collections.defaultdict(collections.Counter)
    for r in set(rides):
        for time, station, n in ((r[1], r[3], -1), (r[2], r[7], 1)):
            if number(station) is not None:
                changes[number(station), time[:10]][time] += n
    expected = []
    for key, moments in changes.items():
        balance = lowest = highest = 0
        for _, n in sorted(moments.items()):
            balance += n
            lowest, highest = min(lowest, balance), max(highest, balance)
        expected.append((*key, -lowest, highest))
    assert_same_rows(daily_stock_needs(trips_frame(spark, rides)).collect(), expected)


def test_stock_needs_tell_rows_apart_without_moving_them(spark):
    """Rows that differ in a missing, empty or shifted value are trips of their own; equal ones are not."""
    first = ride("2025-04-01 08:00:00", "2025-04-01 08:10:00", "1", "2")
    others = [first[:4] + names + first[6:] for names in [(None, "1"), ("", "1"), ("-", "1"), ("1", None), ("1:1", ""), ("1", "1:")]]
    needs = daily_stock_needs(trips_frame(spark, [first, first, *others, others[0]]))
    assert_same_rows(needs.collect(), [(1, "2025-04-01", 7, 0), (2, "2025-04-01", 0, 7)])
    grouped = [line for line in needs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouped and not any("station_name" in line for line in grouped)


def test_repair_looks_up_names_of_one_station_only(spark, scratch):
    stations = spark.createDataFrame(
        [(1, "Alder", None, None), (2, " Birch ", None, None), (2, "Birch Plaza", None, None), (3, "Dock", None, None), (4, "Dock", None, None)],
        "station_id int, station_name string, latitude string, longitude string",
    )
    rows = [
        ("1", " 7.0 ", "Alder", None, "Birch"), ("2", "x", " Birch", "", "Dock"), ("3", None, "alder", "NULL", None), ("3", None, "alder", "NULL", None),
    ]
    trips = trips_frame(spark, [(d, "t0", "t1", a, n, None, None, b, m, None, None, None, None) for d, a, n, b, m in rows])
    found = repair_station_ids(trips, stations)
    columns = ["duration_sec", "start_station_id", "end_station_id", "start_id_source", "end_id_source"]
    missing = ("3", None, None, "missing", "missing")
    assert_same_rows(found.select(columns).collect(), [("1", 7, 2, "given", "repaired"), ("2", 2, None, "repaired", "missing"), missing, missing])
    aside = os.path.join(scratch, "incomplete")
    set_incomplete_aside(trips, stations, aside)
    kept = spark.read.parquet(aside).select("duration_sec", "start_station_id", "end_station_id")
    assert_same_rows(kept.collect(), [("2", "x", ""), ("3", None, "NULL"), ("3", None, "NULL")])


def greedy_quality(routes):
    """Modularity reached by merging the best two groups again and again."""
    total = sum(routes.values())
    groups = {s: {s} for route in routes for s in route}

    def quality(division):
        of = {s: g for g, members in division.items() for s in members}
        within = sum(n for (a, b), n in routes.items() if of[a] == of[b])
        ends = collections.Counter()
        for (a, b), n in routes.items():
            ends[of[a]] += n
            ends[of[b]] += n
        return within / total - sum((e / 2 / total) ** 2 for e in ends.values())

    best = quality(groups)
    while len(groups) > 1:
        options = []
        for a in groups:
            for b in groups:
                if a < b:
                    merged = {k: v for k, v in groups.items() if k not in (a, b)} | {a: groups[a] | groups[b]}
                    options.append((quality(merged), -a, -b, merged))
        top = max(options, key=lambda o: o[:3])
        if top[0] <= best:
            break
        best, groups = top[0], top[3]
    return best


def test_communities_are_as_good_as_greedy_merging(spark):
    draw = random.Random(2)
    # Three neighbourhoods of six stations with most trips inside.
    routes = {(a, b): draw.randint(5, 20) if a % 3 == b % 3 else draw.randint(0, 4) for a in range(18) for b in range(18)}
    routes = {r: n for r, n in routes.items() if n}
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in routes.items()], "src int, dst int, n_trips long")
    found = station_communities(frame)
    assert {r["station_id"]: r["community"] for r in found.collect()} == {s: s % 3 for s in range(18)}
    assert modularity(frame, found) >= greedy_quality(routes) - 1e-9
    assert station_communities(frame.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_forecast_is_no_worse_than_the_mean_and_sees_no_held_out_day(spark, table):
    trips = trip_rows(spark, table_set(table))
    rows = station_demand_forecast(trips).collect()
    days = sorted({r["day"] for r in rows})
    stations = {r["station_id"] for r in rows}
    assert len(days) == 7 and len(rows) == len(stations) * 7 * 24 and min(r["forecast"] for r in rows) >= 0

    begun = [(number(r[0]), r[1][:10], int(r[1][11:13])) for r in trips.select("start_station_id", "start_time").collect() if number(r[0]) is not None]
    past = {d for _, d, _ in begun if d < days[0]}
    means = collections.Counter((s, h) for s, d, h in begun if d in past)
    actual = collections.Counter(begun)
    assert all(r["actual"] == actual[r["station_id"], r["day"], r["hour"]] for r in rows)
    plain = sum((means[r["station_id"], r["hour"]] / len(past) - r["actual"]) ** 2 for r in rows)
    assert sum((r["forecast"] - r["actual"]) ** 2 for r in rows) <= 1.05 * plain

    later = trips.where(trips.start_time >= days[0])
    one_each = trips.where(trips.start_time < days[0]).union(later.dropDuplicates(["start_time"]))
    before = {(r["station_id"], r["day"], r["hour"]): round(r["forecast"], 9) for r in rows}
    changed = station_demand_forecast(one_each).collect()
    assert {(r["station_id"], r["day"], r["hour"]): round(r["forecast"], 9) for r in changed} == before
