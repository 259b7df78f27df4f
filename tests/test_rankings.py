import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value
from tripnet.operators.rankings import number_rows, ranking_order, top_k


def test_full_ranking_is_numbered_consecutively_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), f"s{i}", rng.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "metric int, name string, extra string").repartition(9)
    order = [F.col("metric").desc(), F.col("name").asc_nulls_last()]
    got = [(r.position, r.metric, r.name) for r in number_rows(df, order).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [p for p, _, _ in got] == list(range(1, 3001))
    assert [(m, n) for _, m, n in got] == [(m, n) for m, n, _ in expected]


def test_top_k_and_full_ranking_agree(spark):
    rows = [(i % 7, i, "x") for i in range(100)]
    df = spark.createDataFrame(rows, "in_degree int, station_id int, station_name string")
    df = df.withColumns({"latitude": F.lit(None).cast("string"), "longitude": F.lit(None).cast("string")})
    order = ranking_order("in_degree")
    head = top_k(df, order, 10).orderBy("position").collect()
    full = top_k(df, order, None).where("position <= 10").orderBy("position").collect()
    assert [tuple(r) for r in head] == [tuple(r) for r in full]
    assert top_k(df, order, 0).count() == 0


def python_station_id(text):
    """The id rule in plain Python: trimmed integer or all-zero fraction, 32-bit."""
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", text.strip(" "))
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value <= 2**31 - 1 else None


ID_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.0{0,3}|\.[0-9]{1,2})? ?\Z"),
    st.text(alphabet=" 0123456789.-+eNUL", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(ID_TEXT, min_size=1, max_size=40))
def test_station_id_value_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(station_id_value("t").alias("v")).collect()]
    assert got == [python_station_id(t) for t in texts]


def test_groups_are_numbered_from_one_in_one_pass(spark):
    rng = random.Random(5)
    rows = [(kind, rng.randrange(30), f"s{i}") for i in range(2000) for kind in ("in", "out") if rng.random() < 0.7]
    df = spark.createDataFrame(rows, "kind string, metric int, name string").repartition(6)
    order = [F.col("metric").desc(), F.col("name").asc()]
    got = number_rows(df, order, partition_by=("kind",)).collect()
    for kind in ("in", "out"):
        mine = sorted((r.position, r.metric, r.name) for r in got if r.kind == kind)
        expected = sorted((r for r in rows if r[0] == kind), key=lambda r: (-r[1], r[2]))
        assert [p for p, _, _ in mine] == list(range(1, len(expected) + 1))
        assert [(m, n) for _, m, n in mine] == [(m, n) for _, m, n in expected]
