"""Writers of ranking exports and station event files.

A ranking export is one headerless text file per ranking, lines in ranking
order, unquoted.  Rankings hold one line per station record, so the single
file is bounded by the number of stations, not by the number of trips; the
lines are sorted within that one output partition by their position.  An
existing output path is an error: exports never overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripnet.schema import EVENT_COLUMNS, EVENT_FILE_HEADER

# CSV dialect of the station events file: minimal quoting with doubled
# quotes, empty fields for nulls, CRLF line ends, spaces kept as they are.
EVENT_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail at once if an output path exists, rather than after the work of a job."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"output path exists: {path}")


def write_ranking_lines(lines: DataFrame, path: str) -> None:
    """Write ``(position, line)`` rows as one text file, in position order."""
    ordered = lines.select("position", "line").repartition(1).sortWithinPartitions("position")
    ordered.select("line").write.mode("errorifexists").text(path)


def write_kinds(lines: DataFrame, out_dir: str) -> None:
    """Write each ``kind`` of ``(kind, position, line)`` rows as its own file.

    The kinds of an export are a fixed, short list (``in``/``out``,
    ``sink``/``source``); each gets the folder ``out_dir/<kind>``.
    """
    for row in lines.select("kind").distinct().collect():
        write_ranking_lines(lines.where(F.col("kind") == row.kind), f"{out_dir.rstrip('/')}/{row.kind}")


def write_station_events(events: DataFrame, path: str) -> None:
    """Write station events as CSV headed ``time,station_id,...,longtitude,bike_id,status``.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; nulls are empty fields; lines end with CRLF.  Many part files
    are written in parallel; together they form the data set.
    """
    renamed = events.select(*[F.col(c).alias(h) for c, h in zip(EVENT_COLUMNS, EVENT_FILE_HEADER)])
    renamed.write.mode("errorifexists").options(**EVENT_CSV_OPTIONS).csv(path)


def read_station_events(spark: SparkSession, path: str) -> DataFrame:
    """Station events as ``write_station_events`` wrote them, every field text."""
    read_options = {k: v for k, v in EVENT_CSV_OPTIONS.items() if k not in ("lineSep", "emptyValue")}
    schema = ", ".join(f"{name} string" for name in EVENT_FILE_HEADER)
    events = spark.read.options(**read_options).schema(schema).csv(path)
    return events.select(*[F.col(h).alias(c) for h, c in zip(EVENT_FILE_HEADER, EVENT_COLUMNS)])
