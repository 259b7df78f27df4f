"""Communities of stations that exchange more trips than their traffic alone would explain.

The measure is modularity: the share of trips within groups, less the share
to expect if trips joined stations at random, each by its traffic.  Every
station starts as a group of its own.  In each round, groups look for the
merger that raises modularity most, and all pairs that choose each other
merge at once.  Such pairs have no group in common, so their gains add up and
every round improves the division.  The graph is then contracted to the
groups, and the search ends when no merger helps any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import store_round


def _traffic(links: DataFrame) -> DataFrame:
    """``(id, ends)``: trip ends at each group; a trip within a group has two."""
    ends = F.array(F.struct(F.col("low").alias("id"), "n"), F.struct(F.col("high").alias("id"), "n"))
    return links.select(F.inline(ends)).groupBy("id").agg(F.sum("n").alias("ends"))


def _mergers(links: DataFrame, total: int) -> DataFrame:
    """``(high, low)``: pairs of groups that are each other's best merger."""
    traffic = _traffic(links)
    pairs = links.where("low != high")
    for end in ("low", "high"):
        pairs = pairs.join(traffic.select(F.col("id").alias(end), F.col("ends").alias(f"{end}_ends")), end)
    gain = F.col("n") / total - F.col("low_ends") / total * F.col("high_ends") / (2 * total)
    # Equal gains are told apart by the ids, so that the best pair of all is best for both its groups.
    choice = F.struct(gain.alias("gain"), (-F.col("low")).alias("low"), (-F.col("high")).alias("high"))
    choices = pairs.select("low", "high", choice.alias("choice")).where("choice.gain > 1e-15")
    best = choices.select("choice", F.explode(F.array("low", "high")).alias("id")).groupBy("id").agg(F.max("choice").alias("choice"))
    mutual = best.groupBy("choice").agg(F.count("*").alias("groups")).where("groups = 2")
    return mutual.select((-F.col("choice.high")).alias("old"), (-F.col("choice.low")).alias("new"))


def _moved(rows: DataFrame, column: str, mergers: DataFrame) -> DataFrame:
    """``rows`` with merged groups replaced in one column."""
    found = rows.join(mergers, F.col(column) == F.col("old"), "left")
    return found.withColumn(column, F.coalesce("new", column)).drop("old", "new")


def _contracted(links: DataFrame, mergers: DataFrame) -> DataFrame:
    """The links between groups after the mergers."""
    ends = F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    return _moved(_moved(links, "low", mergers), "high", mergers).groupBy(*ends).agg(F.sum("n").alias("n"))


def station_communities(routes: DataFrame) -> DataFrame:
    """``(station_id, community)`` from ``(src, dst, n_trips)``; a community is named after its smallest station.

    Directions don't matter, and round trips count towards their station's
    traffic.
    """
    ends = F.least("src", "dst").cast("long").alias("low"), F.greatest("src", "dst").cast("long").alias("high")
    links = store_round(routes.groupBy(*ends).agg(F.sum("n_trips").alias("n")), "communities")
    stations = _traffic(links).select(F.col("id").alias("station_id"))
    total = links.agg(F.sum("n")).first()[0]
    named = stations.select("station_id", F.col("station_id").alias("community")).limit(0)
    while total:
        # A round's table has the links after its mergers and, with a count of null, the mergers themselves.
        mergers = _mergers(links, total)
        both = store_round(_contracted(links, mergers).union(mergers.select("new", "old", F.lit(None).cast("long"))), "communities")
        merged = both.where("n is null").select(F.col("high").alias("station_id"), F.col("low").alias("community"))
        if merged.isEmpty():
            break
        named, links = named.union(merged), both.where("n is not null")
    # Every merger names the group that took a station in; follow these names to their end.
    named, before = store_round(named, "communities"), None
    while True:
        now = named.agg(F.sum("community")).first()[0]
        if now == before:
            break
        further = named.select(F.col("station_id").alias("old"), F.col("community").alias("new"))
        named, before = store_round(_moved(named, "community", further), "communities"), now
    community = F.coalesce("community", "station_id").cast("int").alias("community")
    return stations.join(named, "station_id", "left").select(F.col("station_id").cast("int"), community)


def modularity(routes: DataFrame, communities: DataFrame) -> float:
    """The quality of a division: 0 for one group of all stations, at most 1."""
    links = routes.select(F.col("src").alias("low"), F.col("dst").alias("high"), F.col("n_trips").alias("n"))
    named = communities.select(F.col("station_id").alias("old"), F.col("community").alias("new"))
    links = _moved(_moved(links, "low", named), "high", named)
    total = links.agg(F.sum("n")).first()[0]
    within = links.where("low = high").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    expected = _traffic(links).agg(F.sum(F.pow(F.col("ends") / (2 * total), F.lit(2)))).first()[0]
    return within / total - expected
