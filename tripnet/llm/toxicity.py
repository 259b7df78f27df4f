"""Scores the toxicity of texts with boosted trees over a few dense features.

Features are densities: of insults, from a short public list and from word
beginnings that labelled toxic texts use far more than others; of second
persons next to insults; of capitals, exclamation and question marks; and of
disguised words such as ``id1ot``.  Learnt word beginnings cover languages
that no list covers; they have any of several lengths, since what insults of a
language have in common may be a short stem or a long one.  They are learnt
out of fold: a training text is described by beginnings found in other texts,
as an unseen text will be.

Training uses a bounded labelled sample.  Scores are calibrated by isotonic
regression on texts the trees haven't seen.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.llm.labelled import labelled_sample

INSULTS = frozenset("clown disgusting dumb fool garbage idiot jerk loser moron pathetic scum stupid trash ugly worthless".split())
SECOND_PERSONS = frozenset("you your yours yourself u ur tu te ti toi ton vous votre du dich dir dein deine ihr euch vosotros usted ustedes".split())
DISGUISES = str.maketrans("013457@$", "oieastas")

SHORTEST, LONGEST = 4, 9  # letters of a learnt beginning
FOLDS = 3
MOST_BEGINNINGS = 10_000  # candidates that reach the driver, the most telling first

LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-Z]")
DISGUISED = re.compile(r"[^\W\d_][0134579@$*.\-_][^\W\d_][^\s]*")


def word_weight(word: str, beginnings: dict[str, float]) -> float:
    """The largest weight of a learnt beginning that the word has; 0 without one."""
    return max((beginnings.get(word[:n], 0.0) for n in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0.0)


def describe(text: str, beginnings: dict[str, float]) -> list[float]:
    """Features of one text; all 0 without words.

    ``beginnings`` maps the first letters of learnt words to their weight.
    """
    words = LETTERS.findall(text.lower())
    if not words:
        return [0.0] * 9
    weights = {w: word_weight(w, beginnings) for w in set(words)}
    listed = [i for i, w in enumerate(words) if w in INSULTS]
    learnt = [i for i, w in enumerate(words) if weights[w]]
    weight = sum(weights[words[i]] for i in learnt)
    hits = sorted({*listed, *learnt})
    aimed = sum(not SECOND_PERSONS.isdisjoint(words[max(0, i - 4) : i + 5]) for i in hits)
    crowded = max((bisect_left(hits, i + 40) - k for k, i in enumerate(hits)), default=0)
    disguised = DISGUISED.findall(text)
    plain = [re.sub(r"[\W_]", "", w.lower().translate(DISGUISES)) for w in disguised]
    return [
        len(listed) / len(words),
        weight / len(words),
        weight,
        float(len(listed) + sum(w in INSULTS or word_weight(w, beginnings) > 0 for w in plain)),
        float(crowded),
        aimed / len(words),
        len(CAPITALS.findall(text)) / len(text),
        (text.count("!") + text.count("?")) / len(words),
        len(disguised) / len(words),
    ]


class ToxicityModel(NamedTuple):
    """Without trees (no labels, or only one kind) every text gets ``plain_rate``."""

    beginnings: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    plain_rate: float


def _features(text: Column, beginnings: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: describe(t, beginnings))

    return array_to_vector(features(text))


def _telling(counts: list[Row], folds: list[int], sizes: dict[tuple[int, int], int]) -> dict[str, float]:
    """Weights of the beginnings that toxic texts of some folds use far more often than others.

    The weight is the smoothed log-ratio of the shares of texts using it.  A
    beginning must be in more toxic texts than chance explains by three
    standard deviations.
    """
    toxic, clean = (max(1, sum(sizes.get((f, label), 0) for f in folds)) for label in (1, 0))
    found = {}
    for row in counts:
        bad, good = (sum(row[f"n{label}{f}"] for f in folds) for label in (1, 0))
        expected = (bad + good) * toxic / (toxic + clean)
        ratio = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        if bad - expected > 3 * math.sqrt(expected + 0.25) and ratio > 2.5:
            found[row["beginning"]] = ratio
    return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = 20_000) -> ToxicityModel:
    """Learns from at most ``most_labelled`` documents; see ``labelled_sample`` for which."""
    sample = cut_lineage(labelled_sample(documents, labels, label, most_labelled).withColumn("fold", F.pmod(F.hash("draw"), F.lit(FOLDS))))
    sizes = {(r["fold"], r["label"]): r["count"] for r in sample.groupBy("fold", "label").count().collect()}
    toxic, total = sum(n for (_, label), n in sizes.items() if label == 1), sum(sizes.values())
    rate = toxic / total if total else 0.0
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{{SHORTEST},}}"), F.lit(0)))
    lengths = F.array(*map(F.lit, range(SHORTEST, LONGEST + 1)))
    starts = F.transform(words, lambda w: F.transform(F.filter(lengths, lambda n: n <= F.length(w)), lambda n: F.substring(w, F.lit(1), n)))
    used = F.array_distinct(F.flatten(starts))
    split = {f"n{x}{f}": F.count(F.when((F.col("label") == x) & (F.col("fold") == f), 1)) for x in (0, 1) for f in range(FOLDS)}
    counts = sample.select("label", "fold", F.explode(used).alias("beginning")).groupBy("beginning").agg(*(c.alias(n) for n, c in split.items()))
    in_toxic = sum((F.col(f"n1{f}") for f in range(FOLDS)), F.lit(0))
    in_clean = sum((F.col(f"n0{f}") for f in range(FOLDS)), F.lit(0))
    lead = in_toxic - in_clean * F.lit(toxic / max(1, total - toxic))
    counts = counts.where(in_toxic >= 2).orderBy(lead.desc(), "beginning").limit(MOST_BEGINNINGS).collect()
    everywhere = _telling(counts, list(range(FOLDS)), sizes)
    if toxic in (0, total):
        return ToxicityModel(everywhere, None, None, rate)
    parts = []
    for fold in range(FOLDS):
        others = _telling(counts, [f for f in range(FOLDS) if f != fold], sizes)
        parts.append(sample.where(F.col("fold") == fold).select("label", "draw", _features(F.col("text"), others).alias("features")))
    described = cut_lineage(reduce(DataFrame.union, parts))
    kept_back = F.pmod(F.xxhash64("draw"), F.lit(4)) == 0
    learner = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).setProbabilityCol("p")
    trees = learner.fit(described.where(~kept_back))
    judged = trees.transform(described.where(kept_back)).select(_second("p").alias("p"), F.col("label").cast("double").alias("label"))
    steps = None if judged.isEmpty() else IsotonicRegression(featuresCol="p", predictionCol="score").fit(judged)
    return ToxicityModel(everywhere, trees, steps, rate)


def _second(vector: str) -> Column:
    return F.get(vector_to_array(F.col(vector)), F.lit(1))


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Adds a score from 0 to 1, higher for likelier toxic texts; null texts count as empty.

    Trees and calibration run in the JVM; only the features come from Python.
    """
    if model.trees is None:
        return documents.withColumn(name, F.lit(model.plain_rate))
    own = model.trees
    names = {own.featuresCol: "_features", own.probabilityCol: "_odds", own.rawPredictionCol: "_sum", own.predictionCol: "_class"}
    scored = own.copy(names).transform(documents.withColumn("_features", _features(F.col("text"), model.beginnings)))
    scored = scored.withColumn("_odds", _second("_odds")).drop("_features", "_sum", "_class")
    if model.calibration is None:
        return scored.withColumn(name, F.col("_odds")).drop("_odds")
    steps = model.calibration.copy({model.calibration.featuresCol: "_odds", model.calibration.predictionCol: "_step"})
    return steps.transform(scored).withColumn(name, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_step"))).drop("_odds", "_step")
