"""Reference SQL (DuckDB dialect) stating what each table job returns.

Each constant is a query over views named after the tables (``trip_rows``,
``station_records``) and returns the same rows as the job of the same name
in ``tripnet.plans.jobs``.  The tests run both and compare them, so the SQL
is a second, independent statement of every rule: which ids read, how
records are deduplicated, how ties are broken and how numbers print.
"""

from __future__ import annotations


def java_double_text(x: str) -> str:
    """SQL for the JVM's text of a double ``x``: plain between 0.001 and 10^7
    (``1.0``), otherwise one digit and an exponent (``6.6E-4``).

    DuckDB's own cast gives the shortest round-trip digits, in either a plain
    or an ``e`` form; the digits and the decimal exponent are taken from it
    and laid out again.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    ip, fp = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    raw_digits = (
        f"(CASE WHEN contains({s}, 'e') THEN replace(split_part({s}, 'e', 1), '.', '') "
        f"WHEN {ip} = '0' THEN ltrim({fp}, '0') ELSE {ip} || {fp} END)"
    )
    exp10 = (
        f"(CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) "
        f"WHEN {ip} = '0' THEN -(length({fp}) - length(ltrim({fp}, '0')) + 1) "
        f"ELSE length({ip}) - 1 END)"
    )
    digits = f"coalesce(nullif(rtrim({raw_digits}, '0'), ''), '0')"
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    sci = (
        f"{sign} || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') "
        f"|| 'E' || CAST({exp10} AS VARCHAR)"
    )
    padded = f"rpad({digits}, CAST(greatest({exp10} + 1, length({digits})) AS INTEGER), '0')"
    plain_large = (
        f"{sign} || left({padded}, {exp10} + 1) || '.' "
        f"|| coalesce(nullif(substr({padded}, {exp10} + 2), ''), '0')"
    )
    plain_small = f"{sign} || '0.' || repeat('0', CAST(-{exp10} - 1 AS INTEGER)) || {digits}"
    return (
        f"(CASE WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN "
        f"(CASE WHEN {exp10} >= 0 THEN {plain_large} ELSE {plain_small} END) "
        f"ELSE {sci} END)"
    )


def _id_value(column: str) -> str:
    whole = f"regexp_extract(trim({column}), '^[+-]?[0-9]+')"
    return (
        f"(CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+([.]0*)?') "
        f"AND TRY_CAST({whole} AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({whole} AS INTEGER) END)"
    )


def _label(prefix: str = "") -> str:
    return (
        f"coalesce({prefix}station_name, 'null') || ',' || coalesce({prefix}latitude, 'null') "
        f"|| ',' || coalesce({prefix}longitude, 'null')"
    )


# Trips with both ids read as integers (s_id, e_id), and the graph over them.
GRAPH_BASE_SQL = f"""
WITH parsed AS (
  SELECT *, {_id_value('start_station_id')} AS s_id, {_id_value('end_station_id')} AS e_id
  FROM trip_rows
), good AS (
  SELECT * FROM parsed WHERE s_id IS NOT NULL AND e_id IS NOT NULL
), edges AS (
  SELECT DISTINCT s_id AS src, e_id AS dst FROM good
), records AS (
  SELECT s_id AS station_id, start_station_name AS station_name,
         start_station_latitude AS latitude, start_station_longitude AS longitude FROM good
  UNION
  SELECT e_id, end_station_name, end_station_latitude, end_station_longitude FROM good
), indeg AS (
  SELECT dst AS station_id, count(*) AS in_degree FROM edges GROUP BY dst
), outdeg AS (
  SELECT src AS station_id, count(*) AS out_degree FROM edges GROUP BY src
), pairs AS (
  SELECT station_id, in_degree, out_degree FROM indeg JOIN outdeg USING (station_id)
), ratios AS (
  SELECT station_id, in_degree::DOUBLE / out_degree AS in_out_ratio,
         out_degree::DOUBLE / in_degree AS out_in_ratio FROM pairs
)"""

# Thresholded PageRank as a recursive sum of deltas (tolerance 1e-4, reset 0.15).
PAGERANK_BASE_SQL = GRAPH_BASE_SQL + """, shares AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM edges
), ranks AS (
  WITH RECURSIVE d(id, delta) AS (
    SELECT id, 0.15::DOUBLE FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
    UNION ALL
    SELECT shares.dst, 0.85::DOUBLE * sum(d.delta * shares.share)
    FROM d JOIN shares ON shares.src = d.id WHERE d.delta > 0.0001 GROUP BY shares.dst
  )
  SELECT id AS station_id, sum(delta) AS rank FROM d GROUP BY id
)"""

_TIES = "station_id ASC NULLS LAST, station_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST"


def _top_records(metric_cte: str, metric: str, k: int, extra: str = "", key: str | None = None) -> str:
    key = key or metric
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {key} DESC, {_TIES}) AS INTEGER) AS position,
       station_id, station_name, latitude, longitude, {metric}{extra}
FROM (SELECT * FROM {metric_cte} JOIN records USING (station_id)
      ORDER BY {key} DESC, {_TIES} LIMIT {k})"""


TRIP_COUNT_SQL = "SELECT count(*) AS n_trips FROM trip_rows"

CAST_STATION_IDS_SQL = GRAPH_BASE_SQL + """
SELECT duration_sec, start_time, end_time, s_id AS start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, e_id AS end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bike_id, user_type
FROM good"""

QUARANTINE_BAD_STATION_IDS_SQL = GRAPH_BASE_SQL + """
SELECT duration_sec, start_time, end_time, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bike_id, user_type,
       CASE WHEN s_id IS NULL AND e_id IS NULL THEN 'both' WHEN s_id IS NULL THEN 'start' ELSE 'end' END AS bad_side
FROM parsed WHERE s_id IS NULL OR e_id IS NULL"""

STATION_EVENTS_SQL = """
SELECT start_time AS time, start_station_id AS station_id, start_station_name AS station_name,
       start_station_latitude AS latitude, start_station_longitude AS longitude, bike_id, 'start' AS status
FROM trip_rows
UNION ALL
SELECT end_time, end_station_id, end_station_name, end_station_latitude, end_station_longitude, bike_id, 'end'
FROM trip_rows"""

ORIGIN_RECORDS_SQL = GRAPH_BASE_SQL + """
SELECT DISTINCT s_id AS station_id, start_station_name AS station_name,
       start_station_latitude AS latitude, start_station_longitude AS longitude FROM good"""

DESTINATION_RECORDS_SQL = GRAPH_BASE_SQL + """
SELECT DISTINCT e_id AS station_id, end_station_name AS station_name,
       end_station_latitude AS latitude, end_station_longitude AS longitude FROM good"""

STATION_RECORDS_UNION_SQL = GRAPH_BASE_SQL + "\nSELECT * FROM records"

ROUTES_SQL = GRAPH_BASE_SQL + "\nSELECT src, dst, CAST(1 AS BIGINT) AS weight FROM edges"

STATION_VERTICES_SQL = GRAPH_BASE_SQL + f""", labels AS (
  SELECT station_id, {_label()} AS label,
         row_number() OVER (PARTITION BY station_id ORDER BY station_name ASC NULLS LAST,
                            latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS pick
  FROM station_records
), ids AS (
  SELECT src AS station_id FROM edges UNION SELECT dst FROM edges UNION SELECT station_id FROM station_records
)
SELECT CAST(ids.station_id AS BIGINT) AS station_id, coalesce(labels.label, 'Missing Station') AS label
FROM ids LEFT JOIN labels ON labels.station_id = ids.station_id AND labels.pick = 1"""

GRAPH_SUMMARY_SQL = GRAPH_BASE_SQL + """
SELECT (SELECT count(*) FROM records) AS n_station_records,
       (SELECT count(*) FROM (SELECT station_id FROM records UNION SELECT src FROM edges
                              UNION SELECT dst FROM edges)) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM edges) AS n_routes"""

IN_DEGREES_SQL = GRAPH_BASE_SQL + "\nSELECT station_id, in_degree FROM indeg"

OUT_DEGREES_SQL = GRAPH_BASE_SQL + "\nSELECT station_id, out_degree FROM outdeg"

DEGREE_PAIRS_SQL = GRAPH_BASE_SQL + "\nSELECT station_id, in_degree, out_degree FROM pairs"

DEGREE_RATIOS_SQL = GRAPH_BASE_SQL + "\nSELECT station_id, in_out_ratio, out_in_ratio FROM ratios"

ONE_WAY_STATIONS_SQL = GRAPH_BASE_SQL + """
SELECT station_id,
       CASE WHEN out_degree IS NULL THEN 'sink_only' ELSE 'source_only' END AS kind,
       coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
FROM indeg FULL OUTER JOIN outdeg USING (station_id)
WHERE in_degree IS NULL OR out_degree IS NULL"""

STATION_ID_CONFLICTS_SQL = GRAPH_BASE_SQL + """
SELECT station_id, count(*) AS n_records, count(DISTINCT station_name) AS n_names
FROM records GROUP BY station_id HAVING count(*) >= 2"""

STATION_PAGERANK_SQL = PAGERANK_BASE_SQL + "\nSELECT station_id, rank FROM ranks"

STATION_PAGERANK_NORMALIZED_SQL = PAGERANK_BASE_SQL + """
SELECT station_id, rank * ((SELECT count(*) FROM ranks) / (SELECT sum(rank) FROM ranks)) AS rank FROM ranks"""

TOP_INBOUND_SQL = GRAPH_BASE_SQL + _top_records("indeg", "in_degree", 10)

TOP_OUTBOUND_SQL = GRAPH_BASE_SQL + _top_records("outdeg", "out_degree", 10)

TOP_SINKS_SQL = GRAPH_BASE_SQL + _top_records("(SELECT station_id, in_out_ratio FROM ratios)", "in_out_ratio", 10)

TOP_SOURCES_SQL = GRAPH_BASE_SQL + _top_records("(SELECT station_id, out_in_ratio FROM ratios)", "out_in_ratio", 10)

# Ranks equal to 12 decimal places are ties, broken by the station record.
TOP_PAGERANK_SQL = PAGERANK_BASE_SQL + _top_records(
    "ranks", "rank", 10, extra=", CAST(trunc(rank * 100) AS INTEGER) AS score", key="round(rank, 12)"
)

BIKE_COUNT_SQL = "SELECT count(*) AS n_bikes FROM (SELECT DISTINCT bike_id FROM trip_rows)"

TRIPS_PER_BIKE_SQL = "SELECT bike_id, count(bike_id) AS n_trips FROM trip_rows GROUP BY bike_id"

TOP_BIKES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, bike_id ASC NULLS LAST) AS INTEGER) AS position,
       bike_id, n_trips
FROM (SELECT bike_id, count(bike_id) AS n_trips FROM trip_rows GROUP BY bike_id
      ORDER BY n_trips DESC, bike_id ASC NULLS LAST LIMIT 30)"""


ROUTE_TRIP_COUNTS_SQL = GRAPH_BASE_SQL + """
SELECT s_id AS src, e_id AS dst, count(*) AS n_trips FROM good GROUP BY s_id, e_id"""

STATION_DAILY_FLOWS_SQL = GRAPH_BASE_SQL + """, ends AS (
  SELECT s_id AS station_id, left(start_time, 10) AS day, 1 AS d, 0 AS a FROM good
  UNION ALL
  SELECT e_id, left(end_time, 10), 0, 1 FROM good
)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net_arrivals
FROM ends GROUP BY station_id, day"""


def _export_part(kind: str, metric_cte: str, metric: str, value_text: str) -> str:
    return f"""
SELECT '{kind}' AS kind,
       CAST(row_number() OVER (ORDER BY {metric} DESC, {_TIES}) AS INTEGER) AS position,
       {_label()} || ',' || {value_text} AS line
FROM {metric_cte} JOIN records USING (station_id)"""


EXPORT_DEGREES_SQL = (
    GRAPH_BASE_SQL
    + _export_part("in", "indeg", "in_degree", "CAST(in_degree AS VARCHAR)")
    + "\nUNION ALL"
    + _export_part("out", "outdeg", "out_degree", "CAST(out_degree AS VARCHAR)")
)

EXPORT_CUBED_RATIOS_SQL = (
    GRAPH_BASE_SQL
    + _export_part(
        "sink", "(SELECT station_id, in_out_ratio FROM ratios)", "in_out_ratio",
        java_double_text("(in_out_ratio * in_out_ratio * in_out_ratio)"),
    )
    + "\nUNION ALL"
    + _export_part(
        "source", "(SELECT station_id, out_in_ratio FROM ratios)", "out_in_ratio",
        java_double_text("(out_in_ratio * out_in_ratio * out_in_ratio)"),
    )
)

_UNIQUE_NAMES = """
SELECT trim(station_name) AS name, min(station_id) AS id FROM station_records
WHERE station_name IS NOT NULL GROUP BY trim(station_name) HAVING count(DISTINCT station_id) = 1"""


def _id_source(end: str) -> str:
    return (
        f"CASE WHEN {_id_value(f'{end}_station_id')} IS NOT NULL THEN 'given' "
        f"WHEN {end}_names.id IS NOT NULL THEN 'repaired' ELSE 'missing' END AS {end}_id_source"
    )


REPAIR_STATION_IDS_SQL = f"""
SELECT t.* REPLACE (coalesce({_id_value('start_station_id')}, start_names.id) AS start_station_id,
                    coalesce({_id_value('end_station_id')}, end_names.id) AS end_station_id),
       {_id_source('start')}, {_id_source('end')}
FROM trip_rows t
LEFT JOIN ({_UNIQUE_NAMES}) start_names ON start_names.name = trim(start_station_name)
LEFT JOIN ({_UNIQUE_NAMES}) end_names ON end_names.name = trim(end_station_name)"""

DAILY_STOCK_NEEDS_SQL = f"""
WITH trips AS (SELECT DISTINCT * FROM trip_rows), changes AS (
  SELECT {_id_value('start_station_id')} AS station_id, start_time AS time, -1 AS n FROM trips
  UNION ALL
  SELECT {_id_value('end_station_id')}, end_time, 1 FROM trips
), balances AS (
  -- RANGE takes simultaneous changes together.
  SELECT station_id, substr(time, 1, 10) AS day,
         sum(n) OVER (PARTITION BY station_id, substr(time, 1, 10) ORDER BY time RANGE UNBOUNDED PRECEDING) AS balance
  FROM changes WHERE station_id IS NOT NULL AND time IS NOT NULL
)
SELECT station_id, day, CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed,
       CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed
FROM balances GROUP BY station_id, day"""

BIKE_RELOCATIONS_SQL = f"""
WITH rides AS (
  SELECT DISTINCT bike_id, start_time, end_time, {_id_value('start_station_id')} AS src, {_id_value('end_station_id')} AS dst
  FROM trip_rows WHERE bike_id IS NOT NULL
), pairs AS (
  SELECT src, start_time, lag(dst) OVER own AS from_station, lag(end_time) OVER own AS docked
  FROM rides WINDOW own AS (PARTITION BY bike_id ORDER BY start_time, end_time, src NULLS LAST, dst NULLS LAST)
)
SELECT from_station, src AS to_station, count(*) AS n_moves
FROM pairs WHERE from_station != src AND start_time >= docked GROUP BY from_station, src"""

# Job name -> reference SQL, for the jobs of ``tripnet.plans.jobs``.
REFERENCE_SQL = {
    "trip_count": TRIP_COUNT_SQL,
    "readable_trips": CAST_STATION_IDS_SQL,
    "quarantine_bad_station_ids": QUARANTINE_BAD_STATION_IDS_SQL,
    "station_events": STATION_EVENTS_SQL,
    "origin_records": ORIGIN_RECORDS_SQL,
    "destination_records": DESTINATION_RECORDS_SQL,
    "station_records_union": STATION_RECORDS_UNION_SQL,
    "routes": ROUTES_SQL,
    "station_vertices": STATION_VERTICES_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "in_degrees": IN_DEGREES_SQL,
    "out_degrees": OUT_DEGREES_SQL,
    "degree_pairs": DEGREE_PAIRS_SQL,
    "degree_ratios": DEGREE_RATIOS_SQL,
    "one_way_stations": ONE_WAY_STATIONS_SQL,
    "station_id_conflicts": STATION_ID_CONFLICTS_SQL,
    "station_pagerank": STATION_PAGERANK_SQL,
    "station_pagerank_normalized": STATION_PAGERANK_NORMALIZED_SQL,
    "top_inbound": TOP_INBOUND_SQL,
    "top_outbound": TOP_OUTBOUND_SQL,
    "top_sinks": TOP_SINKS_SQL,
    "top_sources": TOP_SOURCES_SQL,
    "top_pagerank": TOP_PAGERANK_SQL,
    "bike_count": BIKE_COUNT_SQL,
    "trips_per_bike": TRIPS_PER_BIKE_SQL,
    "top_bikes": TOP_BIKES_SQL,
    "export_degrees": EXPORT_DEGREES_SQL,
    "export_cubed_ratios": EXPORT_CUBED_RATIOS_SQL,
    "route_trip_counts": ROUTE_TRIP_COUNTS_SQL,
    "station_daily_flows": STATION_DAILY_FLOWS_SQL,
    "repair_station_ids": REPAIR_STATION_IDS_SQL,
    "daily_stock_needs": DAILY_STOCK_NEEDS_SQL,
    "bike_relocations": BIKE_RELOCATIONS_SQL,
}
