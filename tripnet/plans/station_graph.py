"""The station graph of a trip table and every ranking and report over it.

``StationGraph`` wraps a trip DataFrame whose station ids are text.  Its
frames are lazy: ``routes`` and ``records`` are distinct aggregations over the
good trips (ids readable), and each ranking is a plan over them, so Catalyst
prunes the scan to the columns that a result needs.  When several results
are taken from one graph, ``cache_inputs()`` reads the trips once into a
checkpointed frame of graph facts from which routes, records and the graph
size all come.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.functions.formatting import (
    INBOUND_SENTENCE,
    OUTBOUND_SENTENCE,
    PAGERANK_SENTENCE,
    SINK_SENTENCE,
    SOURCE_SENTENCE,
    double_text,
    export_line,
    rank_score,
    sentence,
    station_label,
)
from tripnet.operators import graph as G
from tripnet.operators import trips as T
from tripnet.operators.pagerank import normalize_ranks, pagerank
from tripnet.operators.rankings import RECORD_TIES, number_rows, ranking_order, top_records
from tripnet.sources.exports import write_kinds


# Ranks equal to this many decimal places rank as tied: the last bits of a
# rank depend on the order in which floating point deltas were added.
RANK_DECIMALS = 12


def _label() -> Column:
    return station_label("station_name", "latitude", "longitude")


# Report kind -> (sentence template, metric column, metric shown as text).
REPORT_KINDS = {
    "pagerank": (PAGERANK_SENTENCE, "score", False),
    "inbound": (INBOUND_SENTENCE, "in_degree", False),
    "outbound": (OUTBOUND_SENTENCE, "out_degree", False),
    "sink": (SINK_SENTENCE, "in_out_ratio", True),
    "source": (SOURCE_SENTENCE, "out_in_ratio", True),
}


def report_lines(ranked: DataFrame, kind: str) -> DataFrame:
    """``ranked`` (a ranking of station records) with its report ``line``.

    ``kind`` picks the sentence and the metric: ``pagerank`` (the integer
    score), ``inbound``, ``outbound``, ``sink`` or ``source`` (ratios in
    their shortest text form).
    """
    template, metric, as_double = REPORT_KINDS[kind]
    value = double_text(metric) if as_double else F.col(metric)
    return ranked.withColumn("line", sentence(template, _label(), value))


@dataclass
class StationGraph:
    """Routes and station records of the trips whose two ids read."""

    trips: DataFrame
    on_bad_id: str = "drop"
    tol: float = 1e-4
    reset_prob: float = 0.15
    _routes: DataFrame | None = field(default=None, repr=False)
    _records: DataFrame | None = field(default=None, repr=False)
    _ranks: DataFrame | None = field(default=None, repr=False)
    _facts: DataFrame | None = field(default=None, repr=False)

    @property
    def good(self) -> DataFrame:
        return T.good_trips(self.trips, self.on_bad_id)

    @property
    def routes(self) -> DataFrame:
        if self._routes is None:
            self._routes = T.routes(self.good)
        return self._routes

    @property
    def records(self) -> DataFrame:
        if self._records is None:
            self._records = T.station_records(self.good)
        return self._records

    def cache_inputs(self) -> "StationGraph":
        """Read the trips once for several results.

        One scan builds the graph's facts (rows, records, vertices, routes),
        which are checkpointed; routes, records and sizes all come from them.
        With ``on_bad_id="error"`` the scan fails on an unreadable id.
        """
        trips = T.require_readable_ids(self.trips) if self.on_bad_id == "error" else self.trips
        self._facts = cut_lineage(T.graph_facts(trips, coordinates=True))
        self._routes = T.routes_of_facts(self._facts)
        self._records = T.records_of_facts(self._facts)
        return self

    # Sizes -----------------------------------------------------------------

    def size(self) -> DataFrame:
        """One row: n_rows, n_station_records, n_vertices, n_edges, in one scan."""
        if self._facts is not None:
            return T.counts_of_facts(self._facts)
        return T.graph_counts(self.trips, coordinates=True)

    def summary(self) -> DataFrame:
        """n_station_records, n_vertices, n_edges and the routes fed in (n_routes).

        Routes are distinct id pairs, so the graph holds one edge per route
        and ``n_routes`` equals ``n_edges``.
        """
        counts = self.size()
        return counts.select(
            "n_station_records", "n_vertices", "n_edges", F.col("n_edges").alias("n_routes")
        )

    # Metrics ---------------------------------------------------------------

    def in_degrees(self) -> DataFrame:
        return G.in_degrees(self.routes)

    def out_degrees(self) -> DataFrame:
        return G.out_degrees(self.routes)

    def degree_pairs(self) -> DataFrame:
        return G.degree_pairs(self.routes)

    def degree_ratios(self) -> DataFrame:
        return G.degree_ratios(self.degree_pairs())

    def pagerank(self) -> DataFrame:
        """Raw ranks, computed once per graph and kept checkpointed."""
        if self._ranks is None:
            self._ranks = pagerank(self.routes, tol=self.tol, reset_prob=self.reset_prob)
        return self._ranks

    def pagerank_normalized(self) -> DataFrame:
        return normalize_ranks(self.pagerank())

    # Rankings of station records ------------------------------------------

    def top_inbound(self, k: int | None = 10) -> DataFrame:
        return top_records(self.in_degrees(), self.records, "in_degree", k)

    def top_outbound(self, k: int | None = 10) -> DataFrame:
        return top_records(self.out_degrees(), self.records, "out_degree", k)

    def top_sinks(self, k: int | None = 10) -> DataFrame:
        ratios = self.degree_ratios().select("station_id", "in_out_ratio")
        return top_records(ratios, self.records, "in_out_ratio", k)

    def top_sources(self, k: int | None = 10) -> DataFrame:
        ratios = self.degree_ratios().select("station_id", "out_in_ratio")
        return top_records(ratios, self.records, "out_in_ratio", k)

    def top_pagerank(self, k: int | None = 10) -> DataFrame:
        ranked = top_records(self.pagerank(), self.records, "rank", k, decimals=RANK_DECIMALS)
        return ranked.withColumn("score", rank_score("rank"))

    # Report sentences ------------------------------------------------------

    def degree_report(self, k: int | None = 10) -> DataFrame:
        """(kind, position, station_id, degree, line) for inbound and outbound."""
        def part(kind, ranked, metric):
            return report_lines(ranked, kind).select(
                F.lit(kind).alias("kind"), "position", "station_id", F.col(metric).alias("degree"), "line"
            )

        inbound = part("inbound", self.top_inbound(k), "in_degree")
        outbound = part("outbound", self.top_outbound(k), "out_degree")
        return inbound.unionByName(outbound)

    def ratio_report(self, k: int | None = 10) -> DataFrame:
        """(kind, position, station_id, ratio, line) for sinks and sources."""
        def part(kind, ranked, metric):
            return report_lines(ranked, kind).select(
                F.lit(kind).alias("kind"), "position", "station_id", F.col(metric).alias("ratio"), "line"
            )

        sinks = part("sink", self.top_sinks(k), "in_out_ratio")
        sources = part("source", self.top_sources(k), "out_in_ratio")
        return sinks.unionByName(sources)

    def pagerank_report(self, k: int | None = 10, ranking: DataFrame | None = None) -> DataFrame:
        """(position, station_id, rank, score, line) of the best ``k`` records.

        ``ranking`` is a full ``top_pagerank(None)`` already computed, to take
        the report from instead of ranking again.
        """
        if ranking is None:
            ranked = self.top_pagerank(k)
        else:
            ranked = ranking if k is None else ranking.where(F.col("position") <= k)
        return report_lines(ranked, "pagerank").select("position", "station_id", "rank", "score", "line")

    # Full rankings as export lines ----------------------------------------

    def pagerank_export_lines(self, ranking: DataFrame | None = None) -> DataFrame:
        """(position, line) of every record, ``name,lat,lon,score``, best first."""
        ranked = ranking if ranking is not None else self.top_pagerank(None)
        return ranked.select("position", export_line(_label(), F.col("score")).alias("line"))

    def _export_lines(self, parts) -> DataFrame:
        """(kind, position, line) of full rankings, all kinds numbered in one pass.

        Each part is (kind, per-station metric frame, metric column, text of
        the value from the metric column).  Every station record gets one
        line, ``name,latitude,longitude,value``, ordered by the metric within
        its kind, best first.
        """
        frames = []
        for kind, metric_frame, metric, text in parts:
            joined = metric_frame.select("station_id", metric).join(self.records, "station_id")
            frames.append(joined.select(
                F.lit(kind).alias("kind"), *RECORD_TIES,
                F.col(metric).cast("double").alias("_metric"),
                export_line(_label(), text(F.col(metric))).alias("line"),
            ))
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        numbered = number_rows(union, ranking_order("_metric"), partition_by=("kind",))
        return numbered.select("kind", "position", "line")

    def degree_export_lines(self) -> DataFrame:
        """(kind, position, line): full in- and out-degree rankings, ``name,lat,lon,degree``."""
        def as_text(c):
            return c.cast("string")

        return self._export_lines([
            ("in", self.in_degrees(), "in_degree", as_text),
            ("out", self.out_degrees(), "out_degree", as_text),
        ])

    def cubed_ratio_export_lines(self) -> DataFrame:
        """(kind, position, line): full sink and source rankings with the ratio cubed.

        Records are ordered by the ratio itself; only the printed value is cubed.
        """
        def cube_text(r):
            return double_text(r * r * r)

        ratios = self.degree_ratios()
        return self._export_lines([
            ("sink", ratios, "in_out_ratio", cube_text),
            ("source", ratios, "out_in_ratio", cube_text),
        ])

    # Exports --------------------------------------------------------------

    def export_degrees(self, out_dir: str) -> DataFrame:
        """Write ``out_dir/in`` and ``out_dir/out``; return ``(kind, position, line)``."""
        lines = cut_lineage(self.degree_export_lines())
        write_kinds(lines, out_dir)
        return lines

    def export_cubed_ratios(self, out_dir: str) -> DataFrame:
        """Write ``out_dir/sink`` and ``out_dir/source``; return ``(kind, position, line)``."""
        lines = cut_lineage(self.cubed_ratio_export_lines())
        write_kinds(lines, out_dir)
        return lines


__all__ = ["StationGraph", "RECORD_TIES", "report_lines"]
