"""A Merkle tree over a table, with a proof for every row.

Each row's fields become a leaf digest. The leaves of a group, in key order, are
joined by threes until one node is left, and the groups' nodes likewise, up to
one root for the table. A row's proof lists the nodes that stand beside its path
to the root; with it, anyone who has the root can check the row alone.

Trees are worked on in superblocks of SUPERBLOCK neighbouring nodes. Going up,
each superblock becomes one node of the next table, so each table is far smaller
than the last. Going down, each superblock is cogrouped with the proof of its
own node, which is all it needs from outside.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import stored
from rowgate.operators.sequence import running_totals

FAN = 3
SUPERBLOCK = FAN**6
NODES = "tree long, size long, position long, digest string"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int, superblock: int) -> list[list[str]]:
    """All levels of one superblock of a tree with `size` nodes, up to the superblock's own node.

    If the tree has more superblocks, even a lone node goes up all levels, as its neighbours do.
    """
    levels, width = [nodes], min(size, superblock)
    while width > 1:
        below = levels[-1]
        levels.append([_joined("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        width = -(-width // FAN)
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """For each level below the top, the nodes on the left and on the right of a node's path."""
    found = []
    for nodes in levels[:-1]:
        begin = at - at % FAN
        found.append("".join(nodes[begin:at]) + "." + "".join(nodes[at + 1 : begin + FAN]))
        at //= FAN
    return found


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for level in proof.split():
        left, right = level.split(".")
        leaf = _joined(left + leaf + right)
    return leaf


def _reduced(block: pd.DataFrame, superblock: int) -> pd.DataFrame:
    """The node of the next table that a superblock becomes."""
    block, size = block.sort_values("position"), int(block["size"].iloc[0])
    node = block[["tree", "position"]].iloc[:1]
    top = _levels(block["digest"].tolist(), size, superblock)[-1][0]
    return node.assign(size=-(-size // superblock), position=node["position"] // superblock, digest=top)[["tree", "size", "position", "digest"]]


def _with_proofs(block: pd.DataFrame, outer: pd.DataFrame, superblock: int) -> pd.DataFrame:
    """Each node of a superblock with its proof: what stands beside it here, then the superblock's own."""
    block = block.sort_values("position", ignore_index=True)
    levels, above = _levels(block["digest"].tolist(), int(block["size"].iloc[0]), superblock), outer["proof"].tolist()[:1]
    return block.assign(proof=[" ".join(filter(None, [*_beside(levels, i), *above])) for i in range(len(block))])


def _number(superblock: int) -> Column:
    return F.floor(F.col("position") / superblock).alias("superblock")


def _up(nodes: DataFrame, superblock: int) -> list[DataFrame]:
    """Tables of nodes from the given one to the one with a single node for each tree."""
    tables, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        size = -(-size // superblock)
        blocks = tables[-1].select("tree", "size", "position", "digest").groupBy("tree", _number(superblock))
        tables.append(stored(blocks.applyInPandas(lambda block: _reduced(block, superblock), NODES), "tree-nodes"))
    return tables


def _down(tables: list[DataFrame], proofs: DataFrame, superblock: int) -> DataFrame:
    """(tree, position, proof) of the nodes of the lowest table, from the (tree, position, proof) of the highest."""
    for nodes in reversed(tables[:-1]):
        inside = nodes.select("tree", "size", "position", "digest").groupBy("tree", _number(superblock))
        outside = proofs.select("tree", F.col("position").alias("superblock"), "proof").groupBy("tree", "superblock")
        found = inside.cogroup(outside).applyInPandas(
            lambda block, outer: _with_proofs(block, outer, superblock), f"{NODES}, proof string"
        )
        proofs = stored(found, "tree-proofs")
    return proofs


def prove_rows(
    df: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    key: str = "doc_id",
    received: dict[str, str] | None = None,
    superblock: int = SUPERBLOCK,
) -> DataFrame:
    """One row for each row of `df`: (key, leaf, subroot, root, proof, folded_root, verified).

    `fields` make up the leaf. Leaves are ordered by `key` within `group`, and
    groups by name in UTF-8 order; null comes first, and rows that share a key
    are ordered by their leaves. `proof` has a word for each level: the digests
    on the left, a dot, and those on the right. `received` maps fields to columns
    that hold them as someone else got them. `folded_root` is what the proof gives
    for the received row, and `verified` says whether that is the root. Other
    columns are left out; an empty table gives an empty result. `superblock`, a
    power of three, is the number of nodes that a task works on together.
    """
    copy = {**{name: name for name in fields}, **(received or {})}
    leaves = df.select(
        df[key].alias("key"),
        df[group].cast("string").alias("group"),
        leaf_digest([df[name] for name in fields]).alias("digest"),
        leaf_digest([df[copy[name]] for name in fields]).alias("received"),
    )
    first = [F.col(c).asc_nulls_first() for c in ("group", "key")]
    numbered = stored(running_totals(leaves, [*first, F.col("digest")], {"number": F.lit(1)}), "numbered-leaves")
    # A group's tree is known by the number before its first leaf, which keeps the groups' order.
    trees = numbered.groupBy("group").agg((F.min("number") - 1).alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = stored(running_totals(trees, [F.col("tree")], {"rank": F.lit(1)}), "trees")
    named = trees.select(F.col("group").alias("_group"), "tree", "size")
    # As text, a key passes through pandas unchanged even if some are null.
    placed = stored(
        numbered.join(named, F.col("group").eqNullSafe(F.col("_group"))).select(
            F.col("key").cast("string").alias("key"), "tree", "size", (F.col("number") - F.col("tree") - 1).alias("position"), "digest", "received"
        ),
        "leaves",
    )
    tables = _up(placed, superblock)
    subroots = tables[-1].select("tree", F.col("digest").alias("subroot"))
    ranked = stored(
        trees.join(subroots, "tree").select(
            F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"),
            (F.col("rank") - 1).alias("position"), F.col("subroot").alias("digest"), F.col("tree").alias("own"),
        ),
        "subroots",
    )
    upper = _up(ranked, superblock)
    root = (upper[-1].select("digest").first() or [""])[0]
    above = _down(upper, upper[-1].select("tree", "position", F.lit("").alias("proof")), superblock)
    outer = ranked.select(F.col("own"), "position", F.col("digest").alias("subroot")).join(
        above.select("position", "proof"), "position"
    ).select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", "subroot")
    outer = stored(outer, "subroot-proofs")
    # The lowest superblocks get the proofs of their own nodes; trees of one superblock have those of their subroots.
    proofs = _down(tables[1:], outer.select("tree", "position", "proof"), superblock) if len(tables) > 1 else outer
    subroot = outer.select("tree", "subroot")

    def finished(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        proven = _with_proofs(block, outside, superblock)
        folded = [fold(leaf, proof) for leaf, proof in zip(proven["received"], proven["proof"])]
        return proven.assign(folded_root=folded)[["key", "tree", "digest", "proof", "folded_root"]]

    inside = placed.groupBy("tree", _number(superblock))
    outside = proofs.select("tree", F.col("position").alias("superblock"), "proof").groupBy("tree", "superblock")
    found = inside.cogroup(outside).applyInPandas(
        finished, "key string, tree long, digest string, proof string, folded_root string"
    )
    return found.join(subroot, "tree").select(
        F.col("key").cast(df.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof",
        "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
