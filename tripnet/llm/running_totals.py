"""Running totals that no single task has to add up.

A window over one hot group would put all its rows in one task.  Here rows
are first cut into buckets along their order, the few bucket sums are added
up, and each bucket then runs its own short window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame, value: str, bucket: str, order: Sequence[str], groups: Sequence[str] = (), name: str = "running_total"
) -> DataFrame:
    """Adds the sum of ``value`` over a row and all rows before it in its group.

    ``bucket`` is an integer column that never decreases along ``order``
    within a group.  One window runs over the bucket sums (of a group, or of
    all rows without groups), so the number of buckets should be a small
    part of the number of rows, and rows should spread evenly over them.
    Group columns may be null; a null is a group of its own.
    """
    keys = [*groups, bucket]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_bucket_sum"))
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        *(F.col(k).alias(f"_before_{k}") for k in keys),
        F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = [df[k].eqNullSafe(before[f"_before_{k}"]) for k in keys]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_within", F.sum(value).over(within))
        .join(before, same, "left")
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_within", "_before", *(f"_before_{k}" for k in keys))
    )
