"""Mixes documents of many sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, up to ``max_repeats``
times over.  A document's virtual finish time is the number of words its
source has queued up to and with it, divided by the source's target.  Sources
thus advance in step, and taking documents in order of finish time until the
budget is spent gives each source its share at every point of the mix.

A source with a third of all documents is no bottleneck: running totals are
added up bucket by bucket (see ``running_totals``), and finish times spread
evenly over the budget by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.llm.running_totals import with_running_total
from tripnet.llm.words import word_count
from tripnet.operators.rankings import number_rows


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the sum of all sizes in proportion.  No target exceeds
    ``max_repeats`` times its source's size; what is cut off is shared out
    again until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights) + 1)
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    placed = cut_lineage(placed.select("source", "source_size", turn.alias("weight"), limit.alias("limit")))
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each round fills at least one more source, or ends
        above = F.col("limit") <= F.lit(level) * F.col("weight")
        row = placed.agg(
            F.count(F.when(above, 1)).alias("full"), F.sum(F.when(above, F.col("limit")).otherwise(0.0)).alias("spent"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], (total - row["spent"]) / row["weight"]
    return placed.select("source", "source_size", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17, rows_per_bucket: int = 20_000
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)``, one row per document.

    ``size`` is the text's number of words (0 for a null or empty text),
    ``copies`` how often the mix takes the document and ``taken`` the words
    this makes.  The budget is the sum of all sizes.  The order is a hash of
    ``doc_id`` and ``seed``, so reruns agree.  Documents without words are
    never taken, having nothing to add.  Repeated rows queue one by one.
    """
    sizes = cut_lineage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    )
    buckets = max(1, sizes.count() // rows_per_bucket)
    targets = source_targets(sizes, weights, max_repeats)
    # The draw's upper 32 bits, from 0 up, cut into equal ranges.
    bucket = F.floor((F.shiftright("draw", 32) + F.lit(2**31)) * buckets / F.lit(2.0**32))
    queued = with_running_total(sizes.withColumn("bucket", bucket), "size", "bucket", ["draw", "doc_id"], ["source"], "queued")
    own = targets.withColumnRenamed("source", "_source")
    queued = queued.drop("bucket").join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    budget = queued.where("size > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    finish = (F.col("repeat") * F.col("source_size") + F.col("queued")) / F.col("target")
    budget = budget.withColumn("finish", finish).withColumn("step", F.floor(F.col("finish") * buckets))
    budget = cut_lineage(budget.select("doc_id", "draw", "source", "size", "repeat", "finish", "step"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    spent = with_running_total(budget, "size", "step", ["finish", "draw", "doc_id", "repeat"], name="spent")
    last = spent.where(F.col("spent") <= total).agg(F.max("finish")).first()[0]
    first_finish = F.col("queued") / F.col("target")
    laps = F.floor((F.lit(last) - first_finish) * F.col("target") / F.col("source_size") + F.lit(1e-9)) + 1
    copies = F.when((F.col("size") > 0) & (first_finish <= F.lit(last)), F.least(laps, F.lit(max_repeats))).otherwise(0).cast("long")
    return queued.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_rows(documents: DataFrame, copies: Column) -> DataFrame:
    """Each row as often as ``copies`` says; none for 0."""
    turns = F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))
    return documents.withColumn("_copy", F.explode(turns)).drop("_copy")
