"""The Merkle manifest against plain Python, on small invented rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripnet.llm.merkle_manifest import folded_root, manifest, row_digest

SCHEMA = "doc_id long, source string, text string, tree string, digest string, size string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_sha(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def beside(found, place):
    proof = []
    for level in found[:-1]:
        first = place - place % 3
        proof.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        place //= 3
    return proof


def plain_manifest(rows):
    """``{(leaf, number among equal leaves): (subroot, root, proof)}``, every level kept."""
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = [(r[0] is not None, r[0] or 0, row_sha(*r[:3])) for r in rows if r[1] == name]
        trees.append(levels([leaf for *_, leaf in sorted(own)]))
    crown = levels([t[-1][0] for t in trees])
    return sorted(
        (leaf, t[-1][0], crown[-1][0], beside(t, i) + beside(crown, k)) for k, t in enumerate(trees) for i, leaf in enumerate(t[0])
    )


def made(spark, rows):
    frame = spark.createDataFrame([(*r, "mine", "mine", "mine") for r in rows], SCHEMA)
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    return manifest(frame, F.col("source"), ["doc_id"], row_digest(*columns), doc_id=F.col("doc_id"))


# Made up for the tests. One source has more than 3 ** 6 documents, so its tree has several stored levels;
# others have one or four, ids are repeated or missing, and texts are null, empty, long or not ASCII.
ODD = [(7, "b", None), (7, "b", ""), (7, "b", ""), (None, "b", "x"), (1, None, "é" * 100_000), (2, "", "a\nb"), (3, "é", "ü")]
ROWS = [(k * 3 % 2000, "large", f"text {k}") for k in range(2000)] + ODD


@pytest.mark.parametrize("rows", [ROWS, ODD, ODD[:1], [(k, "one", "x") for k in range(730)]])
def test_every_proof_is_that_of_the_whole_tree(spark, rows):
    found = made(spark, rows).collect()
    got = sorted((r["leaf"], r["subroot"], r["root"], [(p["before"], p["after"]) for p in r["proof"]]) for r in found)
    assert got == plain_manifest(rows)


def test_a_proof_holds_for_its_own_leaf_only(spark):
    proven = made(spark, ROWS)
    good = folded_root(F.col("leaf"), F.col("proof")) == F.col("root")
    forged = folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")
    assert proven.where(good).count() == len(ROWS)
    assert proven.where(forged).count() == 0


def test_no_documents_give_no_proofs(spark):
    assert made(spark, []).count() == 0
