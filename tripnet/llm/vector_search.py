"""Exact nearest vectors by inner product, with a pivot table to skip candidates.

Distances from every vector to a few pivots are computed once.  By the
triangle inequality, the largest difference between a query's and a
candidate's distances to one pivot bounds their own distance from below, and
with their norms it bounds their inner product from above.  Candidates are
evaluated in order of that bound until none left can reach the best found, so
results are exact whatever the pivots; how many candidates are skipped depends
on how clustered the vectors are.

Queries and candidates are dealt into blocks, and each task searches one
block of candidates for one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage

SAMPLE = 500
RUN = 512


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    width = max(width, max(map(len, vectors), default=0))
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows far from each other: each next one is farthest from those chosen."""
    chosen = sample[:1]
    while 0 < len(chosen) < min(pivots, len(sample)):
        near = np.min([((sample - p) ** 2).sum(axis=1) for p in chosen], axis=0)
        chosen = np.vstack([chosen, sample[near.argmax()]])
    return chosen


def best_matches(query: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors, ties to the smaller id, given upper bounds of the scores.

    Runs of ``RUN`` neighbouring rows are evaluated together, best bound
    first, until no run left can reach the k-th best score.
    """
    starts = np.arange(0, len(ids), RUN)
    reach = np.maximum.reduceat(bounds, starts)
    best, best_ids = np.empty(0), np.empty(0, dtype=ids.dtype)
    for run in np.argsort(-reach):
        lowest = best[-1] if len(best) == k else -np.inf
        if reach[run] < lowest:
            break
        own = slice(starts[run], starts[run] + RUN)
        scores = vectors[own] @ query
        hits = np.flatnonzero(scores >= lowest)
        if len(hits):
            best, best_ids = np.append(best, scores[hits]), np.append(best_ids, ids[own][hits])
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
    return best, best_ids


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64, pivots: int = 12, query_block: int = 1024, block: int = 16_384
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of every query.

    Components are turned into ``floor(scale * x)``, so scores are whole
    numbers, exact up to 2**53.  A query is compared with all rows of another
    ``vec_id``; ties go to the smaller one.  Vectors without an id, null, or
    with a null or non-finite component take no part.  Rows that repeat an id
    count once, with their first vector in array order.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    unfit = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(unfit, F.lit(True)))
    usable = usable.groupBy("vec_id").agg(F.first(is_query).alias("asks"), F.min(x).alias("vector"))
    usable = cut_lineage(usable)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    table = choose_pivots(_matrix(sample), pivots)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"], table.shape[1])
            far = [np.sqrt((rows[:, table.shape[1] :] ** 2).sum(axis=1) + ((rows[:, : table.shape[1]] - p) ** 2).sum(axis=1)) for p in table]
            yield batch.assign(distances=list(np.array(far).T))

    measured = cut_lineage(usable.mapInPandas(measure, "vec_id long, asks boolean, vector array<double>, distances array<double>"))
    sizes = measured.agg(F.count("*").alias("all"), F.count(F.when(F.col("asks"), 1)).alias("asking")).first()
    blocks, query_blocks = -(-sizes["all"] // block) or 1, -(-sizes["asking"] // query_block) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    queries = dealt(measured.where("asks"), "query_block", query_blocks, "block", blocks)
    candidates = dealt(measured, "block", blocks, "query_block", query_blocks)

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            width = max(max(map(len, asked["vector"])), max(map(len, there["vector"])))
            # Candidates near the same pivot lie side by side, so runs of them share their bounds.
            far = _matrix(there["distances"])
            near = np.lexsort((far.min(axis=1), far.argmin(axis=1)))
            vectors, ids, far = _matrix(there["vector"], width)[near], there["vec_id"].to_numpy()[near], far[near].T.copy()
            norms = (vectors**2).sum(axis=1)
            asking = zip(asked["vec_id"], _matrix(asked["vector"], width), _matrix(asked["distances"]), strict=True)
            for query_id, query, distances in asking:
                apart = np.abs(far[0] - distances[0])
                for own, distance in zip(far[1:], distances[1:], strict=True):
                    np.maximum(apart, np.abs(own - distance), out=apart)
                # Half a unit covers rounding: scores are whole numbers.
                bounds = (norms + query @ query - apart**2) / 2 + 0.5
                scores, matches = best_matches(query, vectors, bounds, ids, k + 1)
                others = np.flatnonzero(matches != query_id)[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": matches[others], "score": scores[others].astype("i8")}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="i8")

    cells = queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block"))
    best = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
