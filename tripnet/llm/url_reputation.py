"""Judges page addresses by rules and, where no rule fits, by host reputation.

A rule names a host and a path; it fits that host and its subdomains when the
address's path starts with the rule's, and the longest fitting rule decides.
Pages that no rule covers are judged by the company they keep: the share of a
host's labelled pages that turned out bad is shrunk by an empirical-Bayes
estimate towards the rate of its registered domain, which is in turn shrunk
towards its suffix and the whole collection.  Pages without a label say
nothing about their host.  A host is blocked
only when the lower bound of its estimated rate is high, so a host with few
outcomes is not condemned by one bad page.

Everything is DataFrame expressions: pages are only reduced to one row per
host, and a host holding a third of all pages is summed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a ``place`` such as ``example.com/de/``."""

    verdict: str
    place: str


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty without ``://`` or for a null address."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty without ``://`` or for a null address."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, else null.  The rules are written into the plan, so keep them few."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-outcomes a group's own prior is worth, by the moments of a beta-binomial.

    Groups that differ no more than chance make it large; groups that are
    either all good or all bad make it small.
    """
    rate = F.sum("bad") / F.sum("n")
    row = groups.where("n > 0").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        rate.alias("rate"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"),
    ).first()
    if not row["n"] or row["groups"] < 2 or row["rate"] in (0.0, 1.0):
        return 1.0
    chance = row["rate"] * (1 - row["rate"])
    between = row["spread"] - row["n"] * row["rate"] ** 2 - chance * (row["groups"] - 1)
    room = chance * (row["n"] - row["squares"] / row["n"] - (row["groups"] - 1))
    alike = min(max(between / room if room > 0 else 0.0, 1e-3), 0.9)
    return (1 - alike) / alike


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """``(host, bad_rate, bad_rate_low)`` from ``(host, bad)``, ``bad`` being 0 or 1 per page, or null if unknown.

    ``bad_rate`` is the posterior mean and ``bad_rate_low`` lies
    ``deviations`` posterior standard deviations below it.  The registered
    domain is the last two labels of the host, the suffix the last one.  A
    host without known outcomes has the rate of its domain.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = cut_lineage(
        hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    )
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def shrunk(level: DataFrame, prior) -> Column:
        strength = _prior_strength(level)
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", shrunk(suffixes, F.lit(overall)).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, F.col("suffix_rate")).alias("domain_rate"))
    strength = _prior_strength(hosts)
    a = F.col("bad") + strength * F.col("domain_rate")
    b = F.col("n") - F.col("bad") + strength * (1 - F.col("domain_rate"))
    deviation = F.sqrt(a * b / (a + b + 1)) / (a + b)
    return hosts.join(domains, "domain").select(
        "host", (a / (a + b)).alias("bad_rate"), (a / (a + b) - deviations * deviation).alias("bad_rate_low")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], outcomes: DataFrame, block_above: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_rate_low)``, one row per page.

    ``outcomes`` has a row ``(url, bad)`` for each labelled page, ``bad``
    being 1 for a bad page and 0 for a good one.
    ``verdict`` is the longest fitting rule's; without one it is ``block``
    when the host's ``bad_rate_low`` exceeds ``block_above``, else ``allow``.
    Null and malformed addresses share the empty host and are judged with
    it.  Repeated rows are judged one by one; other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = placed.withColumns(
        {"rule": longest_rule(F.col("host"), F.col("path"), rules, "place"), "ruled": longest_rule(F.col("host"), F.col("path"), rules, "verdict")}
    )
    known = outcomes.select(host.alias("host"), F.col("bad").cast("int").alias("bad"))
    unknown = placed.select("host", F.lit(None).cast("int").alias("bad"))
    reputation = host_reputation(known.union(unknown)).select("host", "bad_rate_low")
    by_host = F.when(F.col("bad_rate_low") > block_above, "block").otherwise("allow")
    return ruled.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "bad_rate_low"
    )
