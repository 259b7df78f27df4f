"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, documents, table_dir)`` and works on everything
the one before it kept.  All but the last return documents; the last returns
where each piece of text lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripnet.checkpoints import new_output_dir, store_round
from tripnet.llm.jobs import SEQUENCE_LENGTH, TOXIC_FROM, tokenizer_path
from tripnet.llm.near_duplicates import near_duplicates
from tripnet.llm.quality_votes import base_failed, good_probability, text_measures, votes
from tripnet.llm.sequence_packing import pack_pieces, token_pieces
from tripnet.llm.source_mixing import mix_sources, repeat_rows
from tripnet.llm.toxicity import fit_toxicity, with_toxicity
from tripnet.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; the scorer learns from the labelled ones among them."""
    model = fit_toxicity(documents, read_table(spark, table_dir, "labels"))
    rows = documents.select(F.struct("*").alias("row"), "text")
    return with_toxicity(rows, model).where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_poor(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents that voting rules find good; texts under 50 words always go, as do null ones."""
    measured = documents.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in text_measures(F.col("text")).items()))
    cast = store_round(measured.withColumn("votes", votes()), "voted-documents")
    return cast.where(~base_failed() & (good_probability(cast) >= 0.5)).select("row.*")


def drop_copies(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row for each id; rows without an id stay."""
    kept = near_duplicates(documents).where("kept and doc_id is not null").select("doc_id")
    firsts = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return firsts.select(documents.columns).union(documents.where("doc_id is null"))


def mix(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents as often as a balanced mix takes them; rows that share an id, or have none, are taken alike."""
    copies = mix_sources(documents).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("id"), "copies")
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return repeat_rows(rows, F.col("copies")).select("row.*")


def pack(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_pieces(token_pieces(documents, tokenizer_path(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet before the next reads it."""
    documents = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, documents, table_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
