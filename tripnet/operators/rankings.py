"""Rankings of station records and bikes, with an explicit total order.

A per-station metric is joined to every record of its station, so a renamed
or moved station can take several places.  Ties are broken by the record
itself (id, name, latitude, longitude, ascending, nulls last), which makes the
order total and the top ``k`` deterministic.

A top ``k`` is an ``orderBy().limit(k)``, planned as a single
``TakeOrderedAndProject``: each task keeps its best ``k`` rows and only those
reach the final merge.  A full ranking (``k=None``) is numbered without
gathering it in one task: it is range-partitioned and sorted, every partition
numbers its own rows, and a per-partition offset (one row per partition) makes
the positions consecutive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage

RECORD_TIES = ("station_id", "station_name", "latitude", "longitude")


def with_station_records(metric: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join of a per-station metric to every record of the station."""
    return metric.join(records, "station_id", "inner")


def ranking_order(metric: str, ties=RECORD_TIES) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in ties]


def number_rows(
    df: DataFrame, order: list[Column], name: str = "position", partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with consecutive 1-based positions in ``order`` (a total order).

    With ``partition_by`` (a few non-null group columns, such as a ranking's
    kind) every group is numbered from 1 in the same pass.  No step holds
    more than one range partition of the data: rows are range-partitioned
    by (group, order), each partition numbers its own rows, and a table of
    offsets with one row per (partition, group) present, at most partitions
    plus groups, makes the positions consecutive.
    """
    groups = list(partition_by)
    full_order = [F.col(g).asc() for g in groups] + list(order)
    ranked = df.repartitionByRange(*full_order).sortWithinPartitions(*full_order)
    ranked = cut_lineage(ranked.withColumn("_part", F.spark_partition_id()))
    sizes = ranked.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not groups:
        offsets = F.broadcast(offsets)
    local = F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order))
    return (
        ranked.join(offsets, ["_part", *groups])
        .withColumn(name, (F.col("_offset") + local).cast("int"))
        .drop("_part", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int | None, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their position; all when ``k`` is None."""
    if k is None:
        return number_rows(df, order, name)
    if k < 0:
        raise ValueError("k must be non-negative")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_records(
    metric: DataFrame, records: DataFrame, metric_column: str, k: int | None, decimals: int | None = None
) -> DataFrame:
    """Station records ranked by a per-station metric, best first.

    With ``decimals``, metric values equal when rounded to that many places
    count as tied, so sums whose last bits depend on the order of floating
    point additions still rank the same way on every run.
    """
    joined = with_station_records(metric, records)
    if decimals is None:
        ranked = top_k(joined, ranking_order(metric_column), k)
    else:
        keyed = joined.withColumn("_key", F.round(metric_column, decimals))
        ranked = top_k(keyed, ranking_order("_key"), k)
    return ranked.select("position", *RECORD_TIES, metric_column)
