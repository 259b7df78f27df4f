"""Run a tripnet report from the command line.

    python -m tripnet pagerank TRIPS EXPORT_DIR      top ten by PageRank, whole ranking exported
    python -m tripnet degrees TRIPS                  top ten inbound and outbound stations
    python -m tripnet ratios TRIPS                   top ten sink and source stations
    python -m tripnet graph-size TRIPS [--sample F]  rows, station records, stations, routes
    python -m tripnet bikes TRIPS                    fleet size and the thirty most-ridden bikes
    python -m tripnet events TRIPS OUT_DIR           departure and arrival events as CSV
    python -m tripnet ingest SPOOL LANDING CHECKPOINT  land dropped trip files exactly once

TRIPS is a folder of headered trip CSV files or one such file.  The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` options
(master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripnet.operators import trips as T
from tripnet.plans import reports
from tripnet.sources.trip_files import read_trips_csv
from tripnet.streaming.spool import FILES_PER_BATCH, ingest_spool, landed_lines


def _print_lines(rows) -> None:
    for row in rows:
        print(row.line)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripnet", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pagerank")
    p.add_argument("trips")
    p.add_argument("export_dir")
    p.add_argument("--fail-on-bad-ids", action="store_true")
    for name in ("degrees", "ratios"):
        p = sub.add_parser(name)
        p.add_argument("trips")
        p.add_argument("--fail-on-bad-ids", action="store_true")
    p = sub.add_parser("graph-size")
    p.add_argument("trips")
    p.add_argument("--sample", type=float, default=None, help="keep this fraction of the rows first")
    p = sub.add_parser("bikes")
    p.add_argument("trips")
    p = sub.add_parser("events")
    p.add_argument("trips")
    p.add_argument("out_dir")
    p = sub.add_parser("ingest")
    p.add_argument("spool")
    p.add_argument("landing")
    p.add_argument("checkpoint")
    p.add_argument("--max-files-per-trigger", type=int, default=FILES_PER_BATCH)
    p.add_argument("--archive", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripnet {args.command}").getOrCreate()
    policy = "error" if getattr(args, "fail_on_bad_ids", False) else "drop"
    if args.command == "pagerank":
        report = reports.station_pagerank_report(spark, args.trips, args.export_dir, on_bad_id=policy)
        print(f"Processing {report.counts['datapoints']} datapoints")
        _print_lines(report.rows.orderBy("position").collect())
    elif args.command in ("degrees", "ratios"):
        job = reports.station_degree_report if args.command == "degrees" else reports.station_ratio_report
        report = job(spark, args.trips, on_bad_id=policy)
        print(", ".join(f"{k}={v}" for k, v in report.counts.items()))
        _print_lines(report.rows.orderBy("kind", "position").collect())
    elif args.command == "graph-size":
        if args.sample is None:
            counts = reports.graph_size_report(spark, args.trips).counts
        else:
            sampled = T.sample_trips(read_trips_csv(spark, args.trips), args.sample)
            counts = T.graph_counts(sampled, coordinates=False).withColumnRenamed("n_rows", "n_sampled_rows")
            counts = counts.first().asDict()
        print(", ".join(f"{k}={v}" for k, v in counts.items()))
    elif args.command == "bikes":
        rows = reports.bike_maintenance_report(spark, args.trips).rows.orderBy("position").collect()
        if rows:
            print(f"Fleet size: {rows[0].n_bikes}")
        for row in rows:
            print(f"{row.position:>3} {row.bike_id} {row.n_trips}")
    elif args.command == "events":
        report = reports.station_events_export(spark, args.trips, args.out_dir)
        print(f"Wrote {report.rows.count()} events to {report.outputs['events']}")
    elif args.command == "ingest":
        ingest_spool(spark, args.spool, args.landing, args.checkpoint, args.max_files_per_trigger, args.archive)
        print(f"{landed_lines(spark, args.landing).count()} lines landed in {args.landing}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
