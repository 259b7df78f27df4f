"""Groups documents whose sets of word shingles overlap by a given share.

Candidates come from circulant MinHash.  One permutation scatters the
shingles and a second one, shifted by one place for each coordinate, yields
the whole signature.  Bands of the signature are buckets; documents sharing a
bucket may be alike.  Every link is confirmed on the full shingle sets.

Groups of copies can hold a large part of all documents, so pairs within a
bucket are never listed:

1. Documents with equal sets become one, the smallest id standing for all.
2. In each bucket, every document is compared with one only: the most
   central, which shares the most bucket places.  In a group of edited copies
   that is the original or close to it.
3. Buckets whose documents are now connected are finished.  Documents in the
   others can still be linked across components, and the prefix principle
   finds these links exactly: two sets that overlap enough share one of their
   rarest shingles, whatever the order of rarity.  Shingles found in one
   component only count as rarest, so a document leaves the search unless
   most of its shingles occur in other components too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.llm.components import connected_components
from tripnet.llm.set_overlap import confirmed, enough, rarest_first, to_centre
from tripnet.llm.shingles import BASE, scatter, shingle_column, shingle_sets, text_runs

BANDS, ROWS = 24, 4


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets, one row per set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = (scatter(np.concatenate(sets)) >> np.uint64(32)).astype("u4")
    rows = np.empty((coordinates, len(sets)), dtype="u4")
    for shift in range(coordinates):
        x = (places + np.uint32(shift)) * np.uint32(0x85EBCA6B)
        x = (x ^ (x >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        rows[shift] = np.minimum.reduceat((x ^ (x >> np.uint32(13))) * np.uint32(0x9E3779B1), starts)
    return rows.T


def _sketch(texts: list[str], width: int) -> pd.DataFrame:
    """Set size, a 128-bit key of the whole set, and its buckets."""
    sets = shingle_sets(texts, width)
    full = [i for i, s in enumerate(sets) if len(s)]
    keys, buckets = np.zeros((2, len(sets)), dtype="u8"), [np.empty(0, "i8")] * len(sets)
    if full:
        own = [sets[i] for i in full]
        starts, together = np.cumsum([0] + [len(s) for s in own[:-1]]), np.concatenate(own)
        for k, factor in enumerate((3, 5)):
            keys[k, full] = np.add.reduceat(scatter(together * np.uint64(factor)), starts)
        rows = signatures(own, BANDS * ROWS).reshape(len(own), BANDS, ROWS).astype("u8")
        places = np.broadcast_to(np.arange(1, BANDS + 1, dtype="u8"), (len(own), BANDS))
        for k in range(ROWS):
            places = scatter(places * np.uint64(BASE) + rows[:, :, k])
        for i, row in zip(full, places.view("i8"), strict=True):
            buckets[i] = row
    return pd.DataFrame({"n_shingles": [len(s) for s in sets], "key1": keys[0].view("i8"), "key2": keys[1].view("i8"), "buckets": buckets})


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, key1, key2, buckets)`` of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, done = batch["doc_id"].astype("Int64").reset_index(drop=True), 0
            for texts in text_runs(batch["text"].fillna("").tolist()):
                out = _sketch(texts, width)
                out.insert(0, "doc_id", ids[done : done + len(texts)].to_numpy())
                done += len(texts)
                yield out

    return documents.select("doc_id", "text").mapInPandas(sketch, "doc_id long, n_shingles long, key1 long, key2 long, buckets array<long>")


def _across(open_documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents ``(doc_id, component)`` in different components that can overlap enough, by the prefix principle."""
    rarest = cut_lineage(rarest_first(open_documents, sets, percent))
    smaller = rarest.where("indexed").select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n", "left")))
    can_match = enough(F.least("left", "left_b"), F.col("n"), F.col("n_b"), percent)
    return (
        rarest.join(smaller, "shingle")
        .where((F.col("component") != F.col("component_b")) & (F.col("n_b") <= F.col("n")) & can_match)
        .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` % of their union in common.  ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that
    has it.  Documents without words stand alone.  Rows without an id are
    linked with nothing and kept, their component being null.  Rows that
    repeat an id count as one document and are all returned.
    """
    found = cut_lineage(sketches(documents, width))
    able = found.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = cut_lineage(able.groupBy("key1", "key2").agg(F.min("doc_id").alias("first_id")))
    firsts = able.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    places = firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    crowds = places.groupBy("bucket").agg(F.count("*").alias("crowd"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    places = cut_lineage(places.join(crowds.where("low < high").select("bucket", "crowd"), "bucket").distinct())
    texts = documents.select("doc_id", "text").join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = cut_lineage(texts.select("doc_id", shingle_column(F.col("text"), width).alias("shingles")).dropDuplicates(["doc_id"]))

    links = cut_lineage(confirmed(to_centre(places, percent), sets, percent))
    parts = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    placed = places.join(parts, "doc_id", "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    still_open = cut_lineage(placed.join(mixed.select("bucket"), "bucket", "left_semi").select("doc_id", "component").distinct())
    more = confirmed(_across(still_open, sets, percent), sets, percent)
    parts = connected_components(links.union(more)).select(F.col("node").alias("first_id"), "component")

    classes = classes.join(parts, "first_id", "left").select("key1", "key2", F.coalesce("component", "first_id").alias("_component"))
    own = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), own)
    return found.join(classes, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
