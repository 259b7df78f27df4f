"""Parquet tables of a trip data set, one folder holding one file per table.

``trip_rows`` is the trip export as a headered CSV reader returns it (every
column text), ``spool_lines`` the lines of files dropped into the ingest
folder, and ``station_records`` the operator's published station list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    """Path of one table's parquet data inside a table folder."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One table of the folder; scans prune to the columns a plan uses."""
    return spark.read.parquet(table_path(table_dir, name))


def trip_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trip export: one row per ride, every column text."""
    return read_table(spark, table_dir, "trip_rows")


def spool_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of the files dropped into the ingest folder, with their drop times."""
    return read_table(spark, table_dir, "spool_lines")


def published_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The operator's station list: (station_id, station_name, latitude, longitude)."""
    return read_table(spark, table_dir, "station_records")
