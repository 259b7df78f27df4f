"""Thresholded ("delta") PageRank over the route graph, without normalisation.

Every vertex starts with a delta of ``reset_prob``.  In each round a vertex
whose delta exceeds ``tol`` sends ``delta / out_degree`` along each of its
routes; a vertex's next delta is ``(1 - reset_prob)`` times what it receives.
A vertex's rank is the sum of all its deltas, and the rounds stop when no
vertex sends anything::

    d_0(v)     = reset_prob
    d_t+1(v)   = (1 - reset_prob) * sum of d_t(u) / outdeg(u) over routes u -> v
                 with d_t(u) > tol
    rank(v)    = sum over t of d_t(v)

A vertex without in-routes therefore ranks ``reset_prob``, and one without
out-routes passes nothing on, so ranks sum to less than the vertex count.
``normalize=True`` rescales the ranks to sum to the vertex count.

With a ``weight`` column a vertex sends along each route in proportion to the
route's weight instead of ``delta / out_degree``.

Each round joins the vertices that send (delta above ``tol``) with the edge
shares and sums what each destination receives.  That aggregation combines
map-side, so a hub station sends one partial sum per task.  The edge shares
are hash-partitioned by source and checkpointed once; rounds read them where
they are and move only deltas, at most one row per vertex.  Rounds of a graph
in one partition run in blocks of ``rounds_per_checkpoint``, those of larger
graphs one by one: each round's deltas are persisted so the next
round reads them instead of recomputing the chain, and at the end of a block
its deltas are checkpointed together into the shared checkpoint folder.
That keeps every plan as small as one block and bounds what a lost executor
can cost to one block.  The deltas are folded into running ranks every few
blocks.  The driver sees two numbers per block (how many deltas the last
round produced and the largest), taken with an ``Observation`` on the
checkpoint's own job.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage


class PageRankDidNotConverge(RuntimeError):
    """Raised when the rounds exceed ``max_rounds`` with deltas still above ``tol``."""


def edge_shares(routes: DataFrame, weight: str | None = None) -> DataFrame:
    """(src, dst, share): each route's part of what leaves its source, by ``weight`` or in equal parts."""
    edges = routes.select("src", "dst", (F.lit(1.0) if weight is None else F.col(weight).cast("double")).alias("weight"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    return edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))


@contextmanager
def _session_setting(spark, key: str, value: str):
    """Set a SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame, computing it once: persisted, written, unpersisted."""
    kept = df.persist()
    try:
        return cut_lineage(kept)
    finally:
        kept.unpersist()


def _parts(summed: DataFrame, partitions: int) -> DataFrame:
    """An aggregate in the graph's number of partitions.

    Its shuffle has that number already.  Merging more, smaller partitions
    afterwards would have one task hold a hash table for each of them.  A
    graph of one partition needs no shuffle at all once its frames say so.
    """
    return summed.coalesce(1) if partitions == 1 else summed


def _next_delta(delta: DataFrame, shares: DataFrame, tol: float, damping: float, partitions: int) -> DataFrame:
    senders = delta.where(F.col("delta") > F.lit(tol))
    received = (
        senders.join(shares, senders["id"] == shares["src"])
        .groupBy(F.col("dst").alias("id"))
        .agg((F.lit(damping) * F.sum(F.col("delta") * F.col("share"))).alias("delta"))
    )
    return _parts(received, partitions)


def _sum_deltas(frames: list[DataFrame], partitions: int) -> DataFrame:
    union = reduce(DataFrame.unionByName, frames)
    return _materialize(_parts(union.groupBy("id").agg(F.sum("delta").alias("delta")), partitions))


def pagerank(
    routes: DataFrame,
    tol: float = 1e-4,
    reset_prob: float = 0.15,
    normalize: bool = False,
    max_rounds: int = 10_000,
    rounds_per_checkpoint: int = 8,
    fold_every: int = 4,
    edges_per_partition: int = 2_000_000,
    weight: str | None = None,
) -> DataFrame:
    """(station_id, rank) for every route endpoint.

    ``weight`` names a column of positive route weights, such as trip counts.

    The edge shares are spread over one partition per ``edges_per_partition``
    edges, and each round's aggregate is shuffled to the same count, so a
    round runs as many tasks as the graph needs: one for a city's few
    thousand routes, hundreds for a continental graph.  (Deltas have at most
    one row per vertex, never more rows than there are edges.)
    """
    counted = Observation()
    shares = cut_lineage(edge_shares(routes, weight).observe(counted, F.count(F.lit(1)).alias("n")))
    partitions = max(1, -(-counted.get["n"] // edges_per_partition))
    # Adaptive execution would forget how the written shares are partitioned,
    # so that every round shuffled them again, and would re-plan each of the
    # rounds' short stages.
    spark = routes.sparkSession
    with _session_setting(spark, "spark.sql.adaptive.enabled", "false"), _session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        return _partitioned_ranks(shares, partitions, tol, reset_prob, normalize, max_rounds, rounds_per_checkpoint, fold_every)


def _partitioned_ranks(
    shares: DataFrame,
    partitions: int,
    tol: float,
    reset_prob: float,
    normalize: bool,
    max_rounds: int,
    rounds_per_checkpoint: int,
    fold_every: int,
) -> DataFrame:
    shares = shares.repartition(partitions, "src")
    if partitions > 1:
        # Sorted once, the shares need no sorting in any round.  Spark doesn't
        # find a persisted round again in a plan that reads partitioned shares
        # more than once, and would compute every round anew for each later
        # one, so here each round is checkpointed.
        shares, rounds_per_checkpoint = shares.sortWithinPartitions("src"), 1
    shares = cut_lineage(shares)
    vertices = _parts(shares.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), partitions)
    delta = cut_lineage(vertices.select("id", F.lit(float(reset_prob)).alias("delta")))
    damping = 1.0 - reset_prob
    ranks = _run_rounds(delta, shares, tol, damping, partitions, max_rounds, rounds_per_checkpoint, fold_every)
    result = ranks.select(F.col("id").alias("station_id"), F.col("delta").alias("rank"))
    return normalize_ranks(result) if normalize else result


def _run_rounds(
    delta: DataFrame,
    shares: DataFrame,
    tol: float,
    damping: float,
    partitions: int,
    max_rounds: int,
    rounds_per_checkpoint: int,
    fold_every: int,
) -> DataFrame:
    """Blocks of rounds until nothing is sent; returns (id, delta) summed ranks."""
    last = rounds_per_checkpoint - 1

    ranks: DataFrame | None = None
    pending = [delta]
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise PageRankDidNotConverge(f"PageRank still sending after {rounds} rounds")
        cached, current = [], delta
        for _ in range(rounds_per_checkpoint):
            current = _next_delta(current, shares, tol, damping, partitions).persist()
            cached.append(current)
        tagged = [frame.withColumn("round", F.lit(i)) for i, frame in enumerate(cached)]
        stats = Observation()
        block = reduce(DataFrame.unionByName, tagged).observe(
            stats,
            F.count(F.when(F.col("round") == last, 1)).alias("n"),
            F.max(F.when(F.col("round") == last, F.col("delta"))).alias("largest"),
        )
        block = cut_lineage(block)
        for frame in cached:
            frame.unpersist()
        rounds += rounds_per_checkpoint
        pending.append(block.drop("round"))
        if len(pending) > fold_every:
            ranks, pending = _sum_deltas(([ranks] if ranks is not None else []) + pending, partitions), []
        seen = stats.get
        if seen["n"] == 0 or seen["largest"] is None or seen["largest"] <= tol:
            break
        delta = block.where(F.col("round") == last).drop("round")

    return _sum_deltas(([ranks] if ranks is not None else []) + pending, partitions)


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Ranks multiplied by N / (sum of ranks), N the number of vertices.

    The two totals are scalar subqueries over the (checkpointed) ranks, so
    they are computed inside the same plan without a join.
    """
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s"))
    scale = totals.select("n").scalar() / totals.select("s").scalar()
    return ranks.withColumn("rank", F.col("rank") * scale)
