"""Pairs of large sets that overlap by a given share, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripnet.checkpoints import store_round


def enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough.

    The pairs are written first, so that Spark knows their number and only
    moves sets that are in one.
    """
    found = store_round(pairs.select("a", "b"), "pairs")
    pairs = found
    for end in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"set_{end}"))
        pairs = pairs.join(own.join(found.select(end).distinct(), end, "left_semi"), end)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(enough(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def to_centre(places: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's most central document with the others, unless their sizes rule a link out."""
    weight = places.groupBy("doc_id").agg(F.sum("crowd").alias("weight"))
    weighed = places.join(weight, "doc_id")
    centre = F.max(F.struct("weight", -F.col("doc_id"), F.col("n_shingles").alias("n"))).alias("centre")
    pairs = weighed.join(weighed.groupBy("bucket").agg(centre), "bucket").select(
        (-F.col("centre")["col2"]).alias("a"), F.col("doc_id").alias("b"), F.col("centre")["n"].alias("n"), "n_shingles"
    )
    least, most = F.least("n", "n_shingles"), F.greatest("n", "n_shingles")
    return pairs.where((F.col("a") != F.col("b")) & enough(least, least, most, percent)).select("a", "b").distinct()


def missing(n: Column, percent: int) -> Column:
    """How many elements of a set of ``n`` its partner in a link may lack."""
    return F.floor(n * (100 - percent) / 100)


def rarest_first(documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest elements of each of ``documents (doc_id, component)``: ``(shingle, doc_id, component, n, left, indexed)``.

    All sets are put in one order: first the elements found in one component
    only, then the others from rare to common.  Two sets of different
    components that overlap enough share an element among the first few of
    both.  These few are returned, less those of one component.  For the
    smaller set of a pair even fewer will do; they are marked as ``indexed``.
    ``left`` is the number of elements from that one on, itself included.
    """
    spread = documents.join(sets, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = spread.groupBy("shingle").agg(F.count("*").alias("found"), F.min("component").alias("low"), F.max("component").alias("high"))
    found = spread.join(shared.where("low != high").select("shingle", "found"), "shingle")
    own = Window.partitionBy("doc_id")
    common = found.withColumn("common", F.count("*").over(own)).where(F.col("n") - F.col("common") <= missing(F.col("n"), percent))
    place = F.col("n") - F.col("common") + F.row_number().over(own.orderBy("found", "shingle"))
    placed = common.withColumn("place", place).where(F.col("place") <= missing(F.col("n"), percent) + 1)
    # A set no smaller than this one shares at least 2p / (100 + p) of this one's elements with it.
    indexed = F.col("place") <= F.floor(F.col("n") * (100 - percent) / (100 + percent)) + 1
    return placed.select("shingle", "doc_id", "component", "n", (F.col("n") - F.col("place") + 1).alias("left"), indexed.alias("indexed"))
