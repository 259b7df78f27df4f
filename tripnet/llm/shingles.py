"""Sets of word shingles, as 64-bit hashes, of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT = 1 << 19

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(0).integers(1, 2**63, 256, dtype="u8")


def scatter(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, n - 1), base, dtype="u8")))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in a byte string.

    A word's hash is a difference of running sums over its bytes, so all
    words of a segment are hashed at once.
    """
    codes = np.frombuffer(raw, dtype="u1")
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    change = np.diff(np.concatenate([[True], blank, [True]]).astype("i1"))
    starts, ends = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
    hashes, first = np.empty(len(starts), dtype="u8"), 0
    longest = min(len(codes), SEGMENT)
    up, down = _powers(BASE, longest), _powers(BASE_INVERSE, longest)
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT, side="right")))
        a, b = starts[first], ends[last - 1]
        if b - a > len(up):
            up, down = _powers(BASE, b - a), _powers(BASE_INVERSE, b - a)
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(BYTE_VALUES[codes[a:b]] * up[: b - a])])
        own = slice(first, last)
        hashes[own] = scatter((sums[ends[own] - a] - sums[starts[own] - a]) * down[starts[own] - a])
        first = last
    return hashes, starts


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z in lower case.

    A text with fewer than ``width`` words is one shingle; without words the
    set is empty.
    """
    raw = [t.encode("utf-8", "replace").lower() for t in texts]
    hashes, starts = word_hashes(b" ".join(raw))
    begin = np.cumsum([0] + [len(r) + 1 for r in raw])
    bounds = np.searchsorted(starts, begin)
    joined = hashes[: max(0, len(hashes) - width + 1)]
    for k in range(1, width):
        joined = joined * np.uint64(BASE) + hashes[k : len(joined) + k]
    joined = scatter(joined)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, dtype="u8")
            for k in range(a, b):
                whole = scatter(whole * np.uint64(BASE) + hashes[k : k + 1])
            sets.append(whole)
    return sets


def text_runs(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a segment together."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SEGMENT:
            yield run
            run, size = [], 0
    if run:
        yield run


def shingle_column(text: Column, width: int) -> Column:
    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        sets = [s.view("i8") for run in text_runs(texts.fillna("").tolist()) for s in shingle_sets(run, width)]
        return pd.Series(sets, dtype=object)

    return shingles(text)
