"""Each operator as a job over a folder of tables: ``(spark, table_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.llm.labelled import held_out
from tripnet.llm.lexical_search import search
from tripnet.llm.merkle_manifest import folded_root, manifest, row_digest
from tripnet.llm.near_duplicates import near_duplicates
from tripnet.llm.page_text import extract_text
from tripnet.llm.quality_neighbours import neighbour_score
from tripnet.llm.quality_votes import base_failed, good_probability, text_measures, votes
from tripnet.llm.sequence_packing import pack_pieces, token_pieces
from tripnet.llm.source_mixing import mix_sources
from tripnet.llm.token_groups import overlap_components
from tripnet.llm.toxicity import fit_toxicity, with_toxicity
from tripnet.llm.url_reputation import Rule, judge_urls, path_of
from tripnet.llm.vector_search import nearest_vectors
from tripnet.sources.tables import read_table

URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
SEQUENCE_LENGTH = 2048
TOXIC_FROM = 0.7


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: every document with its group of near copies, by four-word shingles."""
    return near_duplicates(read_table(spark, table_dir, "documents"), width=4)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: quality of every document by its labelled neighbours."""
    documents, labels = (read_table(spark, table_dir, t) for t in ("documents", "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), neighbour_score(documents, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page."""
    texts = extract_text(read_table(spark, table_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: toxicity of every document by boosted trees."""
    documents, labels = (read_table(spark, table_dir, t) for t in ("documents", "labels"))
    scored = with_toxicity(documents.select("doc_id", "text"), fit_toxicity(documents, labels), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_rate_low)``: every page address by rule or host reputation.

    An address ends with the number of the document that its page shows; a
    page is bad if that document is labelled as poor or toxic.
    """
    pages, labels = (read_table(spark, table_dir, t) for t in ("pages", "labels"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:/|\.html)?$", 1)
    shown = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    return judge_urls(pages, URL_RULES, shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad"))


def voted_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, good)``.

    Every document judged by voting rules; ``good`` is the posterior
    probability of good quality.
    """
    documents = read_table(spark, table_dir, "documents")
    measured = cut_lineage(documents.select("doc_id", *(c.alias(n) for n, c in text_measures(F.col("text")).items())))
    cast = measured.withColumn("votes", votes())
    judged = cast.withColumn("good", good_probability(cast)).withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("good") >= 0.5)).alias("kept"), "good",
    )


def mixed_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source, copies)``: what a balanced mix takes of every document."""
    mix = mix_sources(read_table(spark, table_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: where every piece of every document lies."""
    pieces = token_pieces(read_table(spark, table_dir, "documents"), tokenizer_path(), SEQUENCE_LENGTH)
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def document_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: a Merkle manifest and a trial of its proofs.

    Half of the documents, drawn by the checksum of their id, are tried with
    a tampered text that has lost its line feeds.  The others are tried as
    they are.
    """
    documents = read_table(spark, table_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    tried = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, seen = (row_digest(*(F.col(c) for c in columns), text) for text in (F.col("text"), tried))
    proven = manifest(documents, F.col("source"), ["doc_id"], leaf, doc_id=F.col("doc_id"), seen=seen)
    beside = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    folded = proven.withColumn("folded_root", folded_root(F.col("seen"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the 20 documents that match each benchmark item best."""
    documents, benchmark = (read_table(spark, table_dir, t) for t in ("documents", "benchmark"))
    return search(documents, benchmark)


def overlap_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: every document with those that share nine tenths of its three-word shingles."""
    return overlap_components(read_table(spark, table_dir, "documents"), width=3, percent=90)
