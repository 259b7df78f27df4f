"""Ranked search: the best documents for each text of a query set, by their terms.

Terms are owned in stages, rare terms by the first stage and common ones by
the last.  A bundle holds the queries' accumulators for one block of
documents, a sparse list of documents and their scores so far.  Bundles pass
through the stages in turn; each stage meets them with the postings of its
own terms by ``cogroup`` and adds what these contribute.  All contributions
are integers, so their order doesn't matter.

Between stages, the least score that a query's best documents already have
is known.  Documents that cannot reach it with all the terms still to come
leave the bundle, and new ones enter only while the terms to come could lift
them that far.  Nothing is lost by this: the final lists are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage, new_output_dir

# Runs of ASCII letters, digits and all other characters above ASCII, as UTF-8 in lower case.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

# No term contributes more than its weight times this, however often it occurs.
CEILING = 1_000_000

IDS, LENGTHS = -2, -1
POSTINGS = "block long, term int, places array<int>, numbers array<long>"
BUNDLES = "block long, query int, places array<int>, scores array<long>"


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, A-Z in lower case and all other letters as they are."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def weights(df: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that ``df`` of all documents hold."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype("i8")


def gains(weight: int, counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of documents of these ``lengths`` that hold it ``counts`` times."""
    norm = 75 + 25 * lengths * documents // total
    return weight * (1_000_000_000 * counts // (1000 * counts + 12 * norm))


def postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each block of documents and each term in the vocabulary, the places that hold it and how often.

    Two more rows of a block have the documents' ids and numbers of terms.
    """

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], {}
            for place, text in enumerate(batch["text"]):
                words = terms(text)
                lengths.append(len(words))
                for word, count in Counter(filter(vocabulary.__contains__, words)).items():
                    places, counts = found.setdefault(vocabulary[word], ([], []))
                    places.append(place)
                    counts.append(count)
            found = {IDS: ([], batch["doc_id"].tolist()), LENGTHS: ([], lengths)} | found
            yield pd.DataFrame({
                "block": batch["row"].iloc[0], "term": list(found), "places": [p for p, _ in found.values()], "numbers": [n for _, n in found.values()],
            })

    rows = documents.where("doc_id is not null").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInPandas(invert, POSTINGS)


def _owner(
    queries: dict[int, Counter], later: dict[int, int], least: dict[int, int], weight: np.ndarray, documents: int, total: int
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The work of one owner of terms on the bundle of one block.

    ``queries`` has the owner's terms in each query, ``later`` the most that
    later owners can add to a document, and ``least`` the score that a
    query's documents must be able to reach.
    """

    def add(bundle: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        rows = {t: (p, n) for t, p, n in zip(own["term"], own["places"], own["numbers"], strict=True)}
        lengths = rows.pop(LENGTHS)[1]
        gain = {t: gains(int(weight[t]), n, lengths[p], documents, total) for t, (p, n) in rows.items()}
        before = {q: (p, s) for q, p, s in zip(bundle["query"], bundle["places"], bundle["scores"], strict=True)}
        out = []
        for query, wanted in queries.items():
            scores = np.zeros(len(lengths), dtype="i8")
            for term in wanted.keys() & rows.keys():
                scores[rows[term][0]] += wanted[term] * gain[term]
            places, held = before.get(query, (np.empty(0, "i4"), 0))
            needed = least.get(query, 1)
            if CEILING * sum(int(weight[t]) * n for t, n in wanted.items()) + later[query] < needed:
                # Documents without any earlier term can no longer get there.
                held = held + scores[places]
                scores[:] = 0
                scores[places] = held
            else:
                scores[places] += held
            places = np.flatnonzero((scores > 0) & (scores + later[query] >= needed))
            if len(places):
                out.append((own["block"].iloc[0], query, places, scores[places]))
        return pd.DataFrame(out, columns=["block", "query", "places", "scores"])

    return add


def _least_scores(bundles: DataFrame, k: int) -> dict[int, int]:
    """The ``k``-th best score so far of every query that has so many documents."""
    best = bundles.select("query", F.explode(F.slice(F.sort_array("scores", asc=False), 1, k)).alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return {r["query"]: r["score"] for r in best.withColumn("place", place).where(F.col("place") == k).collect()}


def _search_portion(documents: DataFrame, texts: list[str], k: int, owners: int) -> DataFrame:
    """``(query, rank, doc_id, score)``, ``query`` being the place of a text in the list."""
    spark = documents.sparkSession
    words = [Counter(terms(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    queries = {q: Counter({vocabulary[t]: n for t, n in wanted.items()}) for q, wanted in enumerate(words)}
    path = new_output_dir(spark, "postings")
    postings(documents, vocabulary).write.parquet(path)
    index = spark.read.parquet(path)

    lengths = index.where(F.col("term") == LENGTHS).select(F.explode("numbers").alias("n"))
    found = lengths.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("total")).first()
    df = np.zeros(len(vocabulary), dtype="i8")
    for row in index.where("term >= 0").groupBy("term").agg(F.sum(F.size("places")).alias("df")).collect():
        df[row["term"]] = row["df"]
    weight = weights(df, found["documents"])

    # Every owner has about the same number of postings, from the rarest term to the most common.
    order = np.argsort(df, kind="stable")
    owner = np.empty(len(df), dtype="i8")
    owner[order] = np.minimum(np.cumsum(df[order]) * owners // max(1, df.sum()), owners - 1)
    bundles, least = spark.createDataFrame([], BUNDLES), {}
    for stage in range(owners):
        own = {q: Counter({t: n for t, n in wanted.items() if owner[t] == stage}) for q, wanted in queries.items()}
        later = {q: CEILING * sum(int(weight[t]) * n for t, n in wanted.items() if owner[t] > stage) for q, wanted in queries.items()}
        owned = spark.createDataFrame([(t,) for t in [LENGTHS, *np.flatnonzero(owner == stage).tolist()]], "term int")
        met = index.join(owned, "term", "left_semi").select(index.columns).groupBy("block")
        add = _owner(own, later, least, weight, found["documents"], found["total"])
        bundles = cut_lineage(bundles.groupBy("block").cogroup(met).applyInPandas(add, BUNDLES))
        least = _least_scores(bundles, k)

    ids = index.where(F.col("term") == IDS).select("block", F.col("numbers").alias("ids"))
    reach = spark.createDataFrame([(q, least.get(q, 1)) for q in queries], "query int, least long")
    rows = bundles.join(ids, "block").select("query", "ids", F.inline(F.arrays_zip("places", "scores")))
    rows = rows.select("query", F.get("ids", "places").alias("doc_id"), F.col("scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = rows.join(reach, "query").where("score >= least").withColumn("rank", rank)
    return best.where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 20, owners: int = 4, portion: int = 4 << 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each row ``(item_id, text)`` of ``queries``.

    Only documents that share a term with a query are listed, equal scores by
    ascending ``doc_id``.  Null and empty texts share none.  Rows of
    ``documents`` without an id take no part; those that repeat an id count
    one by one.  Equal rows of ``queries`` are one query, and rows with the
    same id but different texts each have their own list.

    The terms of a portion of the queries, about ``portion`` bytes of text,
    must fit in memory.  Longer query sets are searched portion by portion.
    """
    spark = documents.sparkSession
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // portion + 1
    dealt = queries.withColumn("portion", F.pmod(F.xxhash64("text"), F.lit(portions)))
    lists = []
    for number in range(portions):
        rows = dealt.where(F.col("portion") == number).orderBy("item_id", "text").collect()
        names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], "query int, item_id long")
        found = _search_portion(documents, [r["text"] for r in rows], k, owners)
        lists.append(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, lists)
