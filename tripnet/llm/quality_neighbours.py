"""Scores the quality of texts by the labels of the most similar labelled texts.

A text is described by its form: how its words are built from capitals, small
letters, digits and signs, how often words and lines repeat, and how rich its
vocabulary is.  Latent semantic analysis of a bounded labelled sample turns
these terms into short vectors.  Every text is then compared with all
labelled vectors, block by block, and its nearest neighbours vote with their
cosine similarity as weight.

The labelled vectors (``most_labelled`` rows of ``dimensions`` numbers) are
the only thing sent to all executors, and they don't grow with the corpus.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.llm.labelled import labelled_sample

TERMS = 1024
BLOCK = 1024

# Capitals, small letters (with all of a non-ASCII letter's bytes) and digits become A, a and 0.
KINDS = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)


class Neighbours(NamedTuple):
    """Labelled vectors in latent space, and how to get there from term weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def word_forms(text: str) -> Counter[bytes]:
    """Words of a text by their form, runs of a kind being one: ``Hello,`` is ``Aa,`` and ``12%%`` is ``0%``."""
    kinds = np.frombuffer(text.encode("utf-8", "replace").translate(KINDS), dtype="u1")
    return Counter(kinds[np.append(True, kinds[1:] != kinds[:-1])].tobytes().split()) if len(kinds) else Counter()


def term_weights(text: str) -> np.ndarray:
    """A text's shares of word forms and repetitions, by hashed term; all 0 without words."""
    weights = np.zeros(TERMS, dtype="f4")
    words, lines = text.split(), [line for line in text.split("\n") if line]
    if words:
        for form, n in word_forms(text).items():
            weights[zlib.crc32(form) % TERMS] += n / len(words)
        weights[zlib.crc32(b"word as before") % TERMS] += sum(map(operator.eq, words, words[1:])) / len(words)
        weights[zlib.crc32(b"line again") % TERMS] += 1 - len(set(lines)) / len(lines)
        weights[zlib.crc32(b"vocabulary") % TERMS] += len(set(words)) / len(words) ** 0.8
    return np.sqrt(weights)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_neighbours(documents: DataFrame, labels: DataFrame, label: str, most_labelled: int, dimensions: int) -> Neighbours:
    """Latent vectors of a labelled sample; terms are weighted by how rare they are in it."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"weights": [term_weights(t).tobytes() for t in batch["text"]], "label": batch["label"], "draw": batch["draw"]})

    sample = labelled_sample(documents, labels, label, most_labelled)
    rows = sorted(sample.mapInPandas(weigh, "weights binary, label int, draw long").collect(), key=lambda r: (r["draw"], r["weights"]))
    if not rows:
        return Neighbours(np.zeros((TERMS, dimensions), "f4"), np.zeros((0, dimensions), "f4"), np.zeros(0, "f4"))
    weights = np.stack([np.frombuffer(r["weights"], dtype="f4") for r in rows])
    rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))) + 0.5
    _, _, axes = np.linalg.svd(weights * rarity, full_matrices=False)
    projection = (rarity[:, None] * axes[:dimensions].T).astype("f4")
    return Neighbours(projection, _unit(weights @ projection), np.array([r["label"] for r in rows], dtype="f4"))


def vote(weights: np.ndarray, known: Neighbours, neighbours: int) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled vectors of each row."""
    if not len(known.labels):
        return np.full(len(weights), 0.5)
    near = _unit(weights @ known.projection) @ known.vectors.T
    best = np.argpartition(-near, min(neighbours, near.shape[1]) - 1, axis=1)[:, :neighbours]
    # Texts without words are similar to nothing: a tiny floor leaves them the plain share.
    similar = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype("f8")
    return (similar * known.labels[best]).sum(axis=1) / similar.sum(axis=1)


def neighbour_score(
    documents: DataFrame, labels: DataFrame, label: str = "quality", most_labelled: int = 4000, dimensions: int = 24, neighbours: int = 15
) -> Column:
    """Column expression over ``text``: from 0 to 1, higher where label 1 is likelier.

    Learns from ``labels`` at once.  Null texts count as empty; without any
    labelled text every score is 0.5.
    """
    known = fit_neighbours(documents, labels, label, most_labelled, dimensions)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        blocks = [texts[a : a + BLOCK] for a in range(0, len(texts), BLOCK)]
        found = [vote(np.stack([term_weights(t) for t in block]), known, neighbours) for block in blocks]
        return pd.Series(np.concatenate(found) if found else [], dtype="f8")

    return score(F.col("text"))
