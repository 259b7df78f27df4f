from conftest import BAD_ID_TRIPS, EIGHT_TRIPS, assert_same_rows, trips_frame
from tripnet.operators import fleet


def test_bike_count_counts_null_as_one(spark, eight_trips):
    assert fleet.bike_count(eight_trips).first().n_bikes == 4
    assert fleet.bike_count(trips_frame(spark, [])).first().n_bikes == 0


def test_trips_per_bike_null_group_has_zero(spark, eight_trips):
    assert_same_rows(fleet.trips_per_bike(eight_trips).collect(), [("10", 3), ("11", 2), ("12", 2), (None, 0)])


def test_trips_per_bike_counts_rows_with_bad_ids(spark):
    rows = EIGHT_TRIPS + BAD_ID_TRIPS
    total = sum(r.n_trips for r in fleet.trips_per_bike(trips_frame(spark, rows)).collect())
    assert total == sum(1 for r in rows if r[11] is not None)


def test_top_bikes_order_and_ties(spark, eight_trips):
    top = fleet.top_bikes(eight_trips, k=3).collect()
    assert [(r.position, r.bike_id, r.n_trips) for r in top] == [(1, "10", 3), (2, "11", 2), (3, "12", 2)]
    everything = fleet.top_bikes(eight_trips, k=None).collect()
    assert [r.bike_id for r in everything] == ["10", "11", "12", None]
    assert [r.position for r in everything] == [1, 2, 3, 4]


def test_maintenance_candidates_carry_the_fleet_size(spark, eight_trips):
    rows = fleet.maintenance_candidates(eight_trips).collect()
    assert [r.n_bikes for r in rows] == [4, 4, 4, 4]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_approx_bike_count_within_five_percent(spark):
    rows = [tuple(["1"] + list(EIGHT_TRIPS[0][1:11]) + [str(i % 5000), "x"]) for i in range(20000)]
    trips = trips_frame(spark, rows + [tuple(list(EIGHT_TRIPS[0][:11]) + [None, "x"])])
    estimate = fleet.approx_bike_count(trips).first().n_bikes_est
    assert abs(estimate - 5000) <= 0.05 * 5000
    doubled = fleet.approx_bike_count(trips.unionByName(trips)).first().n_bikes_est
    assert doubled == estimate
