"""Reading trip files: headered CSV, positional CSV and landed text lines.

Trip files are comma-separated with one header line.  Fields holding a comma
or a double quote are quoted, inner quotes doubled; an empty field is null;
outer spaces belong to the value.  Every column is read as text: ids,
coordinates and times stay exactly as written, and parsing them is the job of
the operators that need it.

Reads are splittable (one task per block of a file) unless ``multi_line`` is
set for files whose quoted values hold line breaks, which makes each file one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.schema import TRIP_FIELDS, trip_schema_ddl

TRIP_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A single line of a trip file.
LINE_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"}


def read_trips_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A directory of headered trip CSV files, or one file of any suffix.

    Columns are named by the header and every one is a string.
    """
    return (
        spark.read.options(**TRIP_CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_trips_positional(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Trip files read by field position, whatever their headers say.

    The first line of every file is skipped as its header.  Fields 0 to 11
    become the twelve trip columns; later fields are ignored and a short line
    gives nulls for the fields it lacks.  A blank line between others is the
    shortest of all and gives a row of nulls, an empty last line none; with ``multi_line``, where lines
    are not rows, blank ones are skipped.
    """
    trips = (
        spark.read.options(**TRIP_CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("multiLine", str(multi_line).lower())
        .schema(trip_schema_ddl(TRIP_FIELDS))
        .csv(path)
    )
    if multi_line:
        return trips
    # The CSV reader passes over lines without anything to see.
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
    )
    last = lines.groupBy("file_path").agg(F.max("place").alias("last"))
    blank = lines.where(F.col("value").rlike(r"\A[\x00-\x20]*\z")).join(last, "file_path").where("value != '' or place != last")
    first = F.when(F.col("value") != "", F.col("value")).alias(TRIP_FIELDS[0])
    return trips.union(blank.select(first, *(F.lit(None).cast("string").alias(name) for name in TRIP_FIELDS[1:])))


def file_first_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``(file_name, line)``: the first line of every file under the paths, at any depth.

    The text source reads each file split in order, so within a split that
    starts at byte 0 the line with the smallest row id is the file's first.
    One aggregation keeps just that line per file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(list(paths)).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return (
        lines.where(F.col("block_start") == 0)
        .groupBy("file_path", "file_name")
        .agg(F.min_by("value", "row_id").alias("line"))
        .select("file_name", "line")
    )


def parse_trip_lines(
    lines: DataFrame, header_lines: DataFrame, value_column: str = "value", most_broadcast: int = 32 << 20
) -> DataFrame:
    """Trip rows from CSV text lines, as the twelve positional text fields.

    Lines equal to any of ``header_lines.line`` and empty lines are dropped;
    the rest parse as CSV (quoted fields, doubled quotes), short lines padded
    with nulls, later fields ignored, empty fields null.

    The distinct header texts are found at once.  Up to ``most_broadcast``
    characters of them are broadcast, so that lines stay where they are;
    beyond that, lines and headers are joined by a shuffle.
    """
    headers = cut_lineage(header_lines.select(F.col("line").alias("_header")).distinct())
    if (headers.agg(F.sum(F.length("_header"))).first()[0] or 0) <= most_broadcast:
        headers = F.broadcast(headers)
    text = lines.select(F.col(value_column).alias("_line"))
    data = text.where(F.col("_line") != "").join(headers, F.col("_line") == F.col("_header"), "left_anti")
    parsed = data.select(F.from_csv(F.col("_line"), trip_schema_ddl(TRIP_FIELDS), LINE_OPTIONS).alias("_t"))
    return parsed.select(*[F.col(f"_t.{name}").alias(name) for name in TRIP_FIELDS])
