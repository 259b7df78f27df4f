"""Bounded samples of labelled texts, from which text classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are kept for testing: CRC-32 of the id's text leaves 1 on division by 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, label, draw)`` of at most ``most`` labelled documents that aren't held out.

    Documents are drawn by the hash ``draw`` of their id, so every run draws
    the same.  Rows without an id or a label are never drawn.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id", "label")
        .limit(most)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label", "draw")
