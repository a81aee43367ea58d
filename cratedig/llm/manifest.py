"""A Merkle manifest of a dataset: one digest for all rows, and proofs that a single row belongs to it.

Rows are leaves of one tree for each value of a column. In a tree every eight neighbours become their SHA-256,
level by level, until one is left; the trees' roots then become one root in the same way. Digests are hashed
as lower-case hexadecimal text.

Each parent keeps a copy of the hash state before every child. Checking a row resumes the copy at its place
with the digest that the row has now and the siblings to the right, so nothing to the left is hashed again.

No task holds a whole tree. Leaves are sorted by range and numbered from counts per partition, and subtrees of
four levels are hashed each on their own; their roots are the leaves of the next step. On the way back each
subtree gets the siblings above it.

Odd input: null is a value of its own among the trees and comes first. Rows with equal order are sorted by
their digest, so repeated rows are neighbours. A tree of one leaf has that leaf as its root. An empty table
gives an empty result. Columns of other names are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.sources.tables import stored

FANOUT = 8
LEVELS = 4
SPAN = FANOUT ** LEVELS
HEX = 64

_NODE = "tree string, number long, size long, digest binary"
_PATH = "tree string, number long, left array<string>, right array<string>, subroot string, root string"
_PROOF = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row: for each column its length in bytes, a colon and its text, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """Up to four levels of hashing over neighbouring nodes, with the hash state before each node."""

    def __init__(self, nodes: list[bytes], levels: int):
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(nodes), FANOUT):
                state = hashlib.sha256()
                for node in nodes[first:first + FANOUT]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append((b"".join(nodes), states))
            nodes = parents
        self.root = nodes[0]

    def siblings(self, number: int) -> Iterator[tuple[bytes, bytes]]:
        """On each level, the texts of the siblings to the left and to the right."""
        for text, _ in self.levels:
            first = number - number % FANOUT
            yield text[first * HEX:number * HEX], text[(number + 1) * HEX:(first + FANOUT) * HEX]
            number //= FANOUT

    def folded(self, number: int, node: bytes) -> bytes:
        """The subtree's root if ``node`` stood at this place."""
        for text, states in self.levels:
            state = states[number].copy()
            state.update(node)
            state.update(text[(number + 1) * HEX:(number - number % FANOUT + FANOUT) * HEX])
            node, number = state.hexdigest().encode(), number // FANOUT
        return node


def _subtree(nodes: pa.Table) -> tuple[pa.Table, Subtree]:
    """The nodes in order, and the subtree over them."""
    nodes = nodes.sort_by("number")
    size, levels = nodes["size"][0].as_py(), 0
    while levels < LEVELS and FANOUT ** levels < size:
        levels += 1
    return nodes, Subtree([d.hex().encode() for d in nodes["digest"].to_pylist()], levels)


def _in_order(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """The nodes, written by tree and order, each with its number in its tree and the tree's size."""
    keys = ["tree", *order]
    nodes = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    nodes.write.parquet(path)
    nodes = nodes.sparkSession.read.schema(nodes.schema).parquet(path)
    # The high bits of a row's number are its partition. A tree lies in neighbouring ones.
    part, tree = F.shiftright("_row", 33), Window.partitionBy("_tree")
    runs = nodes.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    runs = runs.withColumns({"_before": F.sum("_count").over(tree.orderBy("_part")) - F.col("_count"), "size": F.sum("_count").over(tree)})
    found = nodes.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return found.withColumn("number", F.col("_row") - F.col("_first") + F.col("_before"))


def _roots(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The nodes, the roots of their subtrees, the roots of the subtrees over these, and so on to one for each tree."""
    def hashed(key: tuple, group: pa.Table) -> pa.Table:
        _, subtree = _subtree(group)
        size = -(-group["size"][0].as_py() // SPAN)
        return pa.table({
            "tree": pa.array([key[0].as_py()], pa.string()), "number": [key[1].as_py()], "size": [size], "digest": [bytes.fromhex(subtree.root.decode())]})

    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        groups = tables[-1].select("tree", "number", "size", "digest").groupBy("tree", _span().alias("span"))
        groups.applyInArrow(hashed, _NODE).write.parquet(f"{path}-{len(tables)}")
        tables.append(nodes.sparkSession.read.schema(_NODE).parquet(f"{path}-{len(tables)}"))
        largest = -(-largest // SPAN)
    return tables


def _span() -> Column:
    return F.expr(f"number div {SPAN}")


def _below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of each node on all levels up to the root, from those of the subtrees' roots."""
    def paths(group: pa.Table, top: pa.Table) -> pa.Table:
        group, subtree = _subtree(group)
        top = top.to_pylist()[0]
        sides = [list(zip(*subtree.siblings(n), strict=True)) or [(), ()] for n in range(len(group))]
        return pa.table({
            "tree": group["tree"], "number": group["number"],
            "left": pa.array([[s.decode() for s in left] + top["left"] for left, _ in sides], pa.list_(pa.string())),
            "right": pa.array([[s.decode() for s in right] + top["right"] for _, right in sides], pa.list_(pa.string())),
            "subroot": pa.array([top["subroot"]] * len(group), pa.string()), "root": pa.array([top["root"]] * len(group), pa.string()),
        })

    nodes = nodes.select("tree", "number", "size", "digest")
    return nodes.groupBy("tree", _span()).cogroup(above.groupBy("tree", "number")).applyInArrow(paths, _PATH)


def _proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    def proofs(group: pa.Table, top: pa.Table) -> pa.Table:
        group, subtree = _subtree(group)
        top = top.to_pylist()[0]
        upper = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(top["left"], top["right"], strict=True)]
        rest = "".join(left + right for left, right in zip(top["left"], top["right"], strict=True)).encode()
        proof, folded = [], []
        for n, claim in enumerate(group["claim"].to_pylist()):
            proof.append(hashlib.sha256(b"".join([s for sides in subtree.siblings(n) for s in sides] + [rest])).hexdigest())
            node = subtree.folded(n, claim.hex().encode())
            for before, right in upper:
                state = before.copy()
                state.update(node)
                state.update(right)
                node = state.hexdigest().encode()
            folded.append(node.decode())
        return pa.table({
            "id": group["id"], "leaf": [d.hex() for d in group["digest"].to_pylist()],
            "subroot": [top["subroot"]] * len(group), "root": [top["root"]] * len(group), "proof_sha256": proof, "folded_root": folded,
        })

    leaves = leaves.select("tree", "number", "size", "digest", "id", "claim")
    return leaves.groupBy("tree", _span()).cogroup(above.groupBy("tree", "number")).applyInArrow(proofs, _PROOF)


def write_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """Write the manifest of ``rows`` under ``folder`` and return a proof for each of them.

    A row has its ``tree``, the ``id`` that orders the leaves, its ``leaf`` as a digest, and a ``claim``: the
    digest that a copy of the row has, which is checked. The result has the row's leaf, the root of its tree, the
    root of all, the digest of all siblings from the leaf up, and the root that the claim leads to. It reads
    the folder, which must stay as long as it is used.
    """
    digests = rows.select("tree", "id", F.unhex("leaf").alias("digest"), F.unhex("claim").alias("claim"))
    with stored(digests.withColumn("_place", F.monotonically_increasing_id()), "leaves") as unsorted:
        leaves = _in_order(unsorted, ["id", "digest", "_place"], f"{folder}/leaves")
    trees = _roots(leaves, f"{folder}/nodes")
    subroots = _in_order(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{folder}/subroots")
    top = _roots(subroots, f"{folder}/top")

    none = F.array().cast("array<string>")
    above = top[-1].select("tree", "number", none.alias("left"), none.alias("right"), F.lit(None).cast("string").alias("subroot"), _hex("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        above = _below(nodes, above)
    names = subroots.select("number", "name", _hex("digest").alias("own"))
    above = above.join(names, "number").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("number"), "left", "right", F.col("own").alias("subroot"), "root")
    for nodes in reversed(trees[1:-1]):
        above = _below(nodes, above)
    return _proofs(leaves, above)


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest))
