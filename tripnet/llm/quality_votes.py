"""Judges the quality of texts by rules that vote, weighted by how reliable they prove.

Each rule looks at one measure of a text and votes "bad", votes "good" or
abstains.  Nobody tells how good the rules are: expectation-maximisation over
the vote patterns of the whole collection estimates how common bad texts are
and how often each rule finds them, and a text is kept when the posterior
probability that it is good reaches a half.  One weak rule therefore cannot
throw out a text, as it could if all rules had to pass.

Measuring is done by column expressions, each text in its own row.  Only the
counts of vote patterns reach the driver: three choices for each of seven
rules, so never more than 2,187 rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.llm.words import WHITE_SPACE, WORD, count_matches, let

WINDOW = 3

# measure: (good up to and with, bad from); between them the rule abstains.
RULES: dict[str, tuple[float, float]] = {
    "symbols_per_word": (0.1, 0.3),
    "repeated_share": (0.15, 0.4),
    "duplicate_line_share": (0.1, 0.3),
    "shouts_per_word": (0.1, 0.3),
    "capitals_per_char": (0.15, 0.4),
    "same_as_last_share": (0.05, 0.2),
    "chars_per_word": (12.0, 20.0),
}

BAD, GOOD, ABSTAIN = "b", "g", "-"

# How often a rule votes "bad" on a good text, and at least on a bad one.
FALSE_ALARMS = 0.002
LEAST_FOUND = 0.05


def repeated_word_count(words: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more, first occurrence included.

    Windows are compared by 64-bit hashes.  Texts without a repeated window
    (found by counting distinct ones) skip the sort that locates them.
    """

    def located(windows: Column) -> Column:
        hits = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            def beside(x: Column, i: Column) -> Column:
                return F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))

            repeated = F.filter(s, lambda x, i: beside(x, i - 1) | beside(x, i + 1))
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        def covered(starts: Column) -> Column:
            # A window covers three words, fewer where the next repeated one begins earlier.
            own = F.transform(starts, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0), lambda total, n: total + n)

        return let(let(hits, again), covered)

    windows = let(
        words,
        lambda w: F.when(
            F.size(w) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))),
        ),
    )
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), located(h)).otherwise(0))
    return F.coalesce(found, F.lit(0)).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    same_as_last = let(words, lambda w: F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))))
    return {
        "n_words": count_matches(text, WORD),
        "word_chars": F.length(text) - count_matches(text, WHITE_SPACE),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_word_count(words),
        "n_lines": F.size(lines).cast("long"),
        "n_shouts": count_matches(text, r"!"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_same_as_last": same_as_last.cast("long"),
    }


def votes() -> Column:
    """One character per rule, over the columns of ``text_measures``."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    measures = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "shouts_per_word": F.col("n_shouts") / words,
        "capitals_per_char": F.col("n_capitals") / chars,
        "same_as_last_share": F.col("n_same_as_last") / words,
        "chars_per_word": F.col("word_chars") / words,
    }
    cast = [
        F.when(measures[name] <= good, GOOD).when(measures[name] >= bad, BAD).otherwise(ABSTAIN)
        for name, (good, bad) in RULES.items()
    ]
    return F.concat(*cast)


def fit_votes(patterns: Mapping[str, int], rounds: int = 50) -> tuple[float, list[dict[str, float]]]:
    """Log-odds that a text is good: a base value, and what each rule's vote adds.

    ``patterns`` counts the texts for each string of votes.  The rounds
    estimate how many texts are bad and how each rule votes on good and on
    bad ones, starting from "any bad vote means bad".  Two anchors keep the
    meaning of the classes, which would else drift to whatever kinds of text
    are the most common: a bad vote falls on a good text as rarely as
    ``FALSE_ALARMS`` says, and on a bad text at least as often as
    ``LEAST_FOUND``.
    """
    good = {p: 0.1 if BAD in p else 0.9 for p in patterns}
    total, base, weights = sum(patterns.values()), 0.0, [{} for _ in RULES]

    def shares(of: Mapping[str, float], k: int, bad_votes: float | None) -> dict[str, float]:
        seen = {vote: 1 + sum(patterns[p] * x for p, x in of.items() if p[k] == vote) for vote in (BAD, GOOD, ABSTAIN)}
        bad = seen[BAD] / sum(seen.values()) if bad_votes is None else bad_votes
        bad, others = max(bad, LEAST_FOUND) if bad_votes is None else bad, seen[GOOD] + seen[ABSTAIN]
        return {BAD: bad, GOOD: (1 - bad) * seen[GOOD] / others, ABSTAIN: (1 - bad) * seen[ABSTAIN] / others}

    for _ in range(rounds):
        poor = {p: 1 - x for p, x in good.items()}
        n_bad = sum(patterns[p] * x for p, x in poor.items())
        base = math.log((total - n_bad + 1) / (n_bad + 1))
        for k in range(len(RULES)):
            on_good, on_bad = shares(good, k, FALSE_ALARMS), shares(poor, k, None)
            weights[k] = {vote: math.log(on_good[vote] / on_bad[vote]) for vote in on_good}
        for p in patterns:
            odds = base + sum(weight[vote] for weight, vote in zip(weights, p, strict=True))
            good[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return base, weights


def good_probability(cast: DataFrame, column: str = "votes") -> Column:
    """Posterior probability that a text is good, fitted to all rows of ``cast`` that the base rules let pass.

    Texts that fail these are bad in ways of their own, such as repeating
    themselves throughout.  Learnt from, they would make a few repeated lines
    in an otherwise sound text look damning.
    """
    patterns = {r[column]: r["count"] for r in cast.where(~base_failed()).groupBy(column).count().collect()}
    base, weights = fit_votes(patterns)
    odds = F.lit(base)
    for k, weight in enumerate(weights):
        vote = F.substring(column, k + 1, 1)
        odds = odds + F.when(vote == BAD, weight[BAD]).when(vote == GOOD, weight[GOOD]).otherwise(weight[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Too short to judge, or mostly repeated, whatever the rules say."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
