"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf, the SHA-256 of its values.  The leaves of one language, in the order of
their ids, form a binary tree; two neighbours are hashed into one node, and a last node without
a neighbour is hashed alone.  The roots of the languages, nulls first, form the tree above them.

Only the leaves and every few levels above them are written.  A proof needs the siblings on all
levels, so the nodes between two written levels are made again, one aligned subtree at a time,
from the written nodes below them; each subtree hands out the siblings and is dropped.  A
subtree has 2**``every`` nodes at its foot, whatever the size of a language, and knows nothing of
the others but the proof of its own top.

Null values, ids included, have a hash of their own; null ids come first.  Rows that share an
id are ordered by their hash, so the manifest does not depend on how the input is dealt out.
An empty table has no leaves and no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.session import new_run_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
EVERY = 8
SIBLINGS = "array<struct<before: boolean, node: string>>"


def row_hash(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree_levels(nodes: list[str], steps: int) -> list[list[str]]:
    """The nodes and the ``steps`` levels above them."""
    levels = [nodes]
    for _ in range(steps):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _steps(size: int, every: int) -> int:
    """Levels from ``size`` nodes up to the next written level, or to the root if that comes first."""
    return min(every, (size - 1).bit_length())


def _fold_subtrees(nodes: DataFrame, every: int) -> DataFrame:
    """The next written level: (tree, size, pos, node), the top of each aligned subtree."""
    def fold(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        below = table.sort_by("pos")
        top = subtree_levels(below["node"].to_pylist(), _steps(size, every))[-1]
        return pa.table({"tree": below["tree"][:1], "size": pa.array([(size - 1 >> every) + 1]),
                         "pos": pa.array([below["pos"][0].as_py() >> every]), "node": pa.array(top)})

    return nodes.groupBy("tree", F.expr(f"shiftright(pos, {every})")).applyInArrow(
        fold, "tree string, size long, pos long, node string")


def _hand_down(nodes: DataFrame, above: DataFrame, every: int, keep: StructType) -> DataFrame:
    """``nodes`` with their siblings up to the root, from those of the written level ``above``."""
    names = [*keep.names, "tree", "pos", "node"]
    fields = {f.name: f.dataType.simpleString() for f in keep} | {"tree": "string", "pos": "long", "node": "string"}

    def spread(below: pa.Table, top: pa.Table) -> pa.Table:
        below = below.sort_by("pos")
        n = len(below)
        levels = subtree_levels(below["node"].to_pylist(), _steps(below["size"][0].as_py(), every))[:-1] if n else []
        rest = top["siblings"][0].as_py()
        height = len(levels) + len(rest)
        before, node = np.zeros((n, height), bool), np.full((n, height), None, object)
        place = np.arange(n)
        for i, level in enumerate(levels):
            other = place ^ 1
            has = other < len(level)
            before[:, i] = other < place
            node[has, i] = np.array(level, object)[other[has]]
            place = place >> 1
        for i, sibling in enumerate(rest, len(levels)):
            before[:, i], node[:, i] = sibling["before"], sibling["node"]
        flat = pa.StructArray.from_arrays([pa.array(before.ravel()), pa.array(node.ravel(), pa.string())], ["before", "node"])
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * height)
        return below.select(names).append_column("siblings", pa.ListArray.from_arrays(offsets, flat))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in fields.items()) + f", siblings {SIBLINGS}"
    return nodes.groupBy("tree", F.expr(f"shiftright(pos, {every})")).cogroup(above.groupBy("tree", "pos")) \
        .applyInArrow(spread, schema)


@dataclass(frozen=True)
class Manifest:
    """The written levels of a dataset's trees, leaves first; ``roots`` holds one row per language."""

    levels: list[DataFrame]
    roots: DataFrame
    every: int
    keep: StructType

    def proofs(self) -> DataFrame:
        """Every leaf with its kept columns, ``leaf``, ``subroot``, ``root`` and ``siblings``.

        ``siblings`` lists, from the leaf up, the other node that is hashed with it and whether
        that comes before; its node is null where a node is hashed alone.
        """
        paths = self.roots.select("tree", F.lit(0).cast("long").alias("pos"), "siblings")
        for i in range(max(len(self.levels) - 2, 0), -1, -1):
            keep = self.keep if i == 0 else StructType()
            paths = _hand_down(self.levels[i], paths, self.every, keep)
        tops = self.roots.select("tree", "subroot", "root")
        return paths.withColumnRenamed("node", "leaf").join(tops, "tree").select(
            *self.keep.names, "leaf", "subroot", "root", "siblings")


def _number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``size`` and ``pos``, a leaf's place in its tree from 0.

    ``leaves`` are stored in sorted ranges, numbered by ``at``; a place is its distance to
    the range's first leaf of that tree, shifted by the leaves of the ranges before.
    """
    ranges = leaves.groupBy("tree", F.expr("shiftright(at, 33)").alias("range")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select("tree", "range", "first", F.sum("n").over(tree).alias("size"), (F.sum("n").over(
        tree.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("earlier"))
    placed = leaves.withColumn("range", F.expr("shiftright(at, 33)")).join(ranges, ["tree", "range"])
    return placed.withColumn("pos", F.col("at") - F.col("first") + F.col("earlier")).drop("at", "range", "first", "earlier")


def write_manifest(docs: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", leaf: Column | None = None,
                   keep: Sequence[str] = ("doc_id",), every: int = EVERY) -> Manifest:
    """Hash every row of ``docs`` and write the trees' levels to the session's shared folder.

    ``leaf`` is a row's hash, by default that of :data:`LEAF_COLUMNS`.  The columns in ``keep``
    are stored beside the leaves and come back with their proofs.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "manifest")
    kept = StructType([docs.schema[c] for c in keep])
    # Trees are named by "=" and the language, or "" for null: names that sort alike and join.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree_col)), F.lit(""))
    leaves = docs.select(*[F.col(c) for c in keep], name.alias("tree"), F.col(id_col).alias("_id"),
                         (row_hash(LEAF_COLUMNS) if leaf is None else leaf).alias("node"))
    order = ["tree", "_id", "node"]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("_id") \
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/leaves")
    levels = [_number_leaves(spark.read.parquet(f"{path}/leaves"))]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        _fold_subtrees(levels[-1], every).write.parquet(f"{path}/level-{len(levels) * every}")
        levels.append(spark.read.parquet(f"{path}/level-{len(levels) * every}"))
        largest = (largest - 1 >> every) + 1
    return Manifest(levels, _join_trees(levels[-1].select("tree", "node"), every), every, kept)


def _join_trees(tops: DataFrame, every: int) -> DataFrame:
    """(tree, subroot, root, siblings) of each language: the tree above theirs, one row per language."""
    order = Window.orderBy("tree")
    nodes = tops.select(F.col("tree").alias("name"), "node", F.lit("").alias("tree"),
                        (F.row_number().over(order) - 1).cast("long").alias("pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("size")).checkpoint()
    levels, largest = [nodes], nodes.count()
    while largest > 1:
        levels.append(_fold_subtrees(levels[-1].select("tree", "size", "pos", "node"), every).checkpoint())
        largest = (largest - 1 >> every) + 1
    root = levels[-1].select("tree", F.col("node").alias("root"))
    paths = root.select("tree", F.lit(0).cast("long").alias("pos"), F.expr(f"CAST(array() AS {SIBLINGS})").alias("siblings"))
    for i in range(max(len(levels) - 2, 0), -1, -1):
        paths = _hand_down(levels[i], paths, every, StructType([nodes.schema["name"]] if i == 0 else []))
    return paths.join(root, "tree").select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "siblings") \
        .checkpoint()


def fold_proof(leaf: str | Column, siblings: str | Column = "siblings") -> Column:
    """The root that a row's hash leads to along its siblings."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, s: F.sha2(
        F.when(s["node"].isNull(), node).when(s["before"], F.concat(s["node"], node)).otherwise(F.concat(node, s["node"])), 256))


def check_copies(proofs: DataFrame, copy_leaf: str, id_col: str = "doc_id") -> DataFrame:
    """Whether the rows of a copy, given by their hashes, are those that the manifest was made of.

    ``proof_sha256`` digests the siblings from the leaf to the root.
    """
    siblings = F.transform("siblings", lambda s: s["node"])
    folded = proofs.select(id_col, "leaf", "subroot", "root", F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
                           fold_proof(copy_leaf).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
