"""A Merkle tree over all documents, with a proof for every one of them.

Each source has a tree of its own, and the sources' roots form one more tree.
Runs of three neighbouring nodes have a common parent, the SHA-256 of their
digests, until one node is left.  Whoever holds the root can check a single
document with the digests beside its path, its proof.

Storing every level would store half as many digests again, and reading a
proof would take a look-up for each level.  Here only every sixth level is
stored.  A stored node stands for an aligned subtree of at most 729 nodes of
the stored level below; one task takes such a subtree, computes the levels
between again, hands out their digests as proofs and forgets them.  A source
with a third of all documents is thus many small subtrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage
from tripnet.operators.rankings import number_rows

FAN = 3
STORED_EVERY = 6
SPAN = FAN**STORED_EVERY


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts one after the other, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, a null as a hyphen."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _parents(nodes: Column) -> Column:
    """The digests one level up; the last run may be shorter than the others."""
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN))
    return F.transform(firsts, lambda first: F.sha2(F.array_join(F.slice(nodes, first, FAN), ""), 256))


def _levels_up(size: Column) -> Column:
    """How many levels lie between a stored level with ``size`` nodes and the next stored one."""
    return sum(((size > FAN**k).cast("int") for k in range(1, STORED_EVERY)), F.lit(1))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from ``leaves`` up: ``(tree, place, size, digest)``.

    ``place`` counts a tree's nodes from 0 and ``size`` is their number.  A
    tree's highest stored level is the one where its size is 1: its root.
    """
    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        nodes = F.array_sort(F.collect_list(F.struct("place", "digest")))
        blocks = levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("place") / SPAN).alias("place"))
        blocks = blocks.agg(F.max("size").alias("size"), nodes.alias("nodes"))
        top = F.aggregate(F.sequence(F.lit(1), _levels_up(F.col("size"))), F.col("nodes.digest"), lambda below, _: _parents(below))
        size = F.ceil(F.col("size") / SPAN).alias("size")
        levels.append(cut_lineage(blocks.select("tree", "place", size, F.get(top, F.lit(0)).alias("digest"))))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree."""
    roots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.union(level.where("size = 1").select("tree", "digest"))
    return roots


def _beside(level: Column, place: Column) -> Column:
    """The digests before and after a node within its run."""
    first, own = place - place % FAN, place % FAN
    near = [F.get(level, first + k) for k in range(FAN)]
    return F.struct(
        F.concat_ws("", *(F.when(own > k, near[k]) for k in range(FAN - 1))).alias("before"),
        F.concat_ws("", *(F.when(own < k, near[k]) for k in range(1, FAN))).alias("after"),
    )


def with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of the lowest level with all their columns, ``subroot`` and ``proof``.

    A proof lists, from the leaf up, the digests ``before`` and ``after`` the
    path in each run.  ``above`` has ``(tree, subroot, proof)``, what follows
    each tree's root.
    """
    proven = None
    for level in reversed(levels):
        own = [c for c in level.columns if c != "tree"]
        ready = level.where("size = 1").join(above, "tree").select("tree", *own, "subroot", "proof")
        if proven is not None:
            parents = proven.select("tree", F.col("place").alias("block"), "subroot", F.col("proof").alias("upper"))
            members = F.array_sort(F.collect_list(F.struct(*own))).alias("members")
            blocks = level.where("size > 1").groupBy("tree", F.floor(F.col("place") / SPAN).alias("block")).agg(members)
            blocks = blocks.join(parents, ["tree", "block"])
            up = _levels_up(F.get("members", F.lit(0))["size"])
            # The levels of the subtree below its top, computed again from the stored nodes.
            between = F.aggregate(
                F.sequence(F.lit(1), up - 1, F.lit(1)), F.array(F.col("members.digest")),
                lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))),
            )
            between = F.when(up > 1, between).otherwise(F.array(F.col("members.digest")))

            def proofs(found: Column) -> Column:
                def proof(member: Column, at: Column) -> Column:
                    steps = F.transform(found, lambda nodes, k: _beside(nodes, F.floor(at / F.pow(F.lit(FAN), k)).cast("int")))
                    return F.struct(*(member[c].alias(c) for c in own), F.concat(steps, F.col("upper")).alias("proof"))

                return F.transform("members", proof)

            # ``get`` over a one-element array makes the levels once for all members.
            each = F.get(F.transform(F.array(between), proofs), F.lit(0))
            ready = ready.unionByName(blocks.select("tree", "subroot", F.inline(each)))
        proven = ready
    return proven


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def manifest(documents: DataFrame, tree: Column, order: list[str], leaf: Column, **carried: Column) -> DataFrame:
    """Every document with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``tree`` names a document's tree, such as its source; trees are ordered
    by that text, a null first.  Within a tree, leaves ascend by the columns
    ``order``, nulls first, and then by their digest, so repeated rows and
    repeated ids each have a leaf of their own.  ``carried`` columns come
    along.  Without documents there is no root and no row.
    """
    # A text no tree's name can equal stands for null and sorts before all others.
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    keys = {f"_order{k}": F.col(c) for k, c in enumerate(order)}
    rows = cut_lineage(documents.select(name.alias("tree"), leaf.alias("digest"), *(c.alias(n) for n, c in (keys | carried).items())))
    placed = number_rows(rows, [*(F.col(k).asc_nulls_first() for k in keys), F.col("digest")], "place", ("tree",))
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size"))
    leaves = placed.join(sizes, "tree").select("tree", (F.col("place") - 1).cast("long").alias("place"), "size", "digest", *carried)
    levels = stored_levels(cut_lineage(leaves))

    roots = cut_lineage(tree_roots(levels))
    trees = number_rows(roots.withColumnRenamed("tree", "name"), [F.col("name")], "place")
    trees = trees.select(F.lit("").alias("tree"), (F.col("place") - 1).cast("long").alias("place"), F.lit(roots.count()).alias("size"), "digest", "name")
    crown = stored_levels(cut_lineage(trees))
    root = tree_roots(crown).select(F.col("digest").alias("root"), F.col("tree"))
    top = root.select("tree", F.col("root").alias("subroot"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("proof"))
    above = with_proofs(crown, top).select(
        F.col("name").alias("tree"), F.struct(F.col("digest").alias("own"), F.col("subroot").alias("root")).alias("subroot"), "proof"
    )
    proven = with_proofs(levels, cut_lineage(above))
    return proven.select(*carried, F.col("digest").alias("leaf"), F.col("subroot.own").alias("subroot"), F.col("subroot.root").alias("root"), "proof")
