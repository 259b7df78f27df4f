"""Row-level operators on trip tables: id validation, sampling, reshaping,
station records and routes.

All of them are narrow projections, filters or distinct aggregations, so
Catalyst prunes the scan to the columns they touch and every ``distinct`` is a
two-phase aggregate (map-side combine, then one shuffle of the partial
results).  A hot origin station or a repeated row therefore costs one partial
row per map task, not one row per trip, on the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.functions.station_ids import station_id_value
from tripnet.schema import END_FIELDS, EVENT_COLUMNS, RECORD_COLUMNS, START_FIELDS

BAD_ID_POLICIES = ("error", "drop")


def _bad_id_message(start_text: Column, end_text: Column, start_ok: Column) -> Column:
    bad = F.when(start_ok, end_text).otherwise(start_text)
    return F.concat(F.lit("unreadable station id: "), F.coalesce(bad, F.lit("null")))


def cast_station_ids(trips: DataFrame, on_bad_id: str = "error") -> DataFrame:
    """Both station ids of every trip as ints, all other columns unchanged.

    ``on_bad_id="error"`` makes the job fail, naming the offending text, as
    soon as a row with an unreadable id is evaluated; ``"drop"`` removes such
    rows.  Repeated rows are kept either way.
    """
    if on_bad_id not in BAD_ID_POLICIES:
        raise ValueError(f"on_bad_id must be one of {BAD_ID_POLICIES}, not {on_bad_id!r}")
    texts = trips.withColumns({"_start_text": F.col("start_station_id"), "_end_text": F.col("end_station_id")})
    parsed = texts.withColumns({
        "start_station_id": station_id_value("_start_text"),
        "end_station_id": station_id_value("_end_text"),
    })
    both = F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    if on_bad_id == "drop":
        kept = parsed.where(both)
    else:
        message = _bad_id_message(F.col("_start_text"), F.col("_end_text"), F.col("start_station_id").isNotNull())
        kept = parsed.where(F.when(both, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return kept.drop("_start_text", "_end_text")


def require_readable_ids(trips: DataFrame) -> DataFrame:
    """``trips`` unchanged, ids still text, failing on the first unreadable id."""
    start = station_id_value("start_station_id")
    end = station_id_value("end_station_id")
    message = _bad_id_message(F.col("start_station_id"), F.col("end_station_id"), start.isNotNull())
    ok = start.isNotNull() & end.isNotNull()
    return trips.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def good_trips(trips: DataFrame, on_bad_id: str = "drop") -> DataFrame:
    """Trips whose two station ids read, with int ids: the graph's input."""
    return cast_station_ids(trips, on_bad_id)


def bad_station_id_side(trips: DataFrame) -> Column:
    """``start``, ``end`` or ``both`` for a row with an unreadable id, else null."""
    start_bad = station_id_value("start_station_id").isNull()
    end_bad = station_id_value("end_station_id").isNull()
    return (
        F.when(start_bad & end_bad, F.lit("both"))
        .when(start_bad, F.lit("start"))
        .when(end_bad, F.lit("end"))
    )


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """Rows with at least one unreadable station id, verbatim, plus ``bad_side``.

    Together with ``cast_station_ids(trips, "drop")`` these account for every
    input row exactly once.
    """
    side = bad_station_id_side(trips)
    return trips.withColumn("bad_side", side).where(F.col("bad_side").isNotNull())


def quarantine_bad_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write the trips with an unreadable station id to a table; return the rest, ids as ints.

    The Parquet table at ``path`` holds the rows of ``quarantined_trips``.  An
    existing path is an error.
    """
    quarantined_trips(trips).write.mode("errorifexists").parquet(path)
    return cast_station_ids(trips, "drop")


def sample_trips(
    trips: DataFrame, fraction: float = 0.1, seed: int | None = None, key: str | None = None
) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``.

    Done per partition with no shuffle.  With a seed and the same input layout
    a rerun keeps the same rows.  With ``key``, a row is kept when the hash of
    (seed, key value) falls in the first ``fraction`` of the hash range, so
    the sample depends on the data only, not on how it is partitioned.
    """
    if key is None:
        return trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    buckets = 1 << 30
    position = F.pmod(F.xxhash64(F.lit(seed or 0), F.col(key)), F.lit(buckets))
    return trips.where(position < F.lit(int(fraction * buckets)))


def trip_count(trips: DataFrame) -> DataFrame:
    """One row, ``n_trips``: every input row, repeats and bad ids included."""
    return trips.agg(F.count(F.lit(1)).alias("n_trips"))


def station_events(trips: DataFrame) -> DataFrame:
    """A ``start`` event at the origin and an ``end`` event at the destination
    of every trip, values copied verbatim.

    One ``inline`` over a two-element array: a narrow generator in the scan's
    stage, so no shuffle and one pass over the input.
    """
    def event(time: str, fields: tuple[str, ...], status: str) -> Column:
        values = [F.col(time)] + [F.col(f) for f in fields] + [F.col("bike_id"), F.lit(status)]
        return F.struct(*[v.cast("string").alias(n) for v, n in zip(values, EVENT_COLUMNS)])

    pair = F.array(event("start_time", START_FIELDS, "start"), event("end_time", END_FIELDS, "end"))
    return trips.select(F.inline(pair))


def _record(fields: tuple[str, ...], coordinates: bool) -> list[Column]:
    width = 4 if coordinates else 2
    return [F.col(f).alias(n) for f, n in zip(fields[:width], RECORD_COLUMNS[:width])]


def origin_records(good: DataFrame, coordinates: bool = True) -> DataFrame:
    """Distinct (id, name, latitude, longitude) of trip origins, text verbatim.

    Without coordinates a record is (id, name).
    """
    return good.select(*_record(START_FIELDS, coordinates)).distinct()


def destination_records(good: DataFrame, coordinates: bool = True) -> DataFrame:
    """Distinct (id, name, latitude, longitude) of trip destinations."""
    return good.select(*_record(END_FIELDS, coordinates)).distinct()


def station_records(good: DataFrame, coordinates: bool = True) -> DataFrame:
    """Distinct station records seen at either end of a trip.

    Both ends come out of one scan through ``inline`` and are deduplicated
    once, on the whole record: a renamed or moved station keeps one row per
    version.  Without coordinates a record is (id, name).
    """
    width = 4 if coordinates else 2
    names = RECORD_COLUMNS[:width]

    def end(fields: tuple[str, ...]) -> Column:
        return F.struct(*[F.col(f).alias(n) for f, n in zip(fields[:width], names)])

    return good.select(F.inline(F.array(end(START_FIELDS), end(END_FIELDS)))).distinct()


def routes(good: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) id pairs, self-loops kept, weight 1 each."""
    pairs = good.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
    return pairs.distinct().withColumn("weight", F.lit(1).cast("bigint"))


def graph_facts(trips: DataFrame, coordinates: bool = True) -> DataFrame:
    """The station graph of ``trips`` as distinct facts, from one scan.

    ``trips`` holds ids as text.  Every row contributes a ``row`` fact; rows
    whose ids read also contribute two ``record`` facts (id, name, latitude,
    longitude; or id and name without coordinates), two ``vertex`` facts and
    one ``edge`` fact (src, dst).  Trips are first counted by their pair of
    records, and only those few pairs are turned into facts; rows with a bad
    id all count for one pair.  Both aggregations combine map-side, so no hot
    key travels more than once per map task; ``c`` counts the rows behind
    each fact.

    Columns: kind, a (station id or src), b (dst), name, lat, lon, c.
    """
    parsed = trips.select(
        station_id_value("start_station_id").alias("_s"),
        station_id_value("end_station_id").alias("_e"),
        *START_FIELDS[1:], *END_FIELDS[1:],
    )
    s_id, e_id = F.col("_s"), F.col("_e")
    good = s_id.isNotNull() & e_id.isNotNull()
    width = 4 if coordinates else 2
    keys = ["_s", "_e", *START_FIELDS[1:width], *END_FIELDS[1:width]]
    pairs = parsed.select(*[F.when(good, F.col(k)).alias(k) for k in keys]).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")

    def fact(kind, a=null_int, b=null_int, name=null_str, lat=null_str, lon=null_str):
        return F.struct(
            F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"),
            name.alias("name"), lat.alias("lat"), lon.alias("lon"),
        )

    def record(sid, fields):
        if coordinates:
            return fact("record", sid, null_int, F.col(fields[1]), F.col(fields[2]), F.col(fields[3]))
        return fact("record", sid, null_int, F.col(fields[1]))

    per_good_row = [
        record(s_id, START_FIELDS), record(e_id, END_FIELDS),
        fact("vertex", s_id), fact("vertex", e_id), fact("edge", s_id, e_id),
    ]
    all_facts = F.array(fact("row"), *[F.when(good, f) for f in per_good_row])
    keyed = pairs.select("_n", F.inline(all_facts)).where(F.col("kind").isNotNull())
    return keyed.groupBy("kind", "a", "b", "name", "lat", "lon").agg(F.sum("_n").alias("c"))


def counts_of_facts(facts: DataFrame) -> DataFrame:
    """One row: n_rows, n_station_records, n_vertices, n_edges of a fact frame."""
    return facts.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "row", F.col("c"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("kind") == "record", 1)).alias("n_station_records"),
        F.count(F.when(F.col("kind") == "vertex", 1)).alias("n_vertices"),
        F.count(F.when(F.col("kind") == "edge", 1)).alias("n_edges"),
    )


def routes_of_facts(facts: DataFrame) -> DataFrame:
    """The routes (src, dst, weight) held in a fact frame."""
    edges = facts.where(F.col("kind") == "edge")
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).cast("bigint").alias("weight"))


def records_of_facts(facts: DataFrame) -> DataFrame:
    """The station records held in a fact frame built with coordinates."""
    records = facts.where(F.col("kind") == "record")
    return records.select(
        F.col("a").alias("station_id"), F.col("name").alias("station_name"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
    )


def graph_counts(trips: DataFrame, coordinates: bool = True) -> DataFrame:
    """Graph size in one scan: ``n_rows`` (every row), ``n_station_records``,
    ``n_vertices`` and ``n_edges`` (rows whose ids read)."""
    return counts_of_facts(graph_facts(trips, coordinates))
