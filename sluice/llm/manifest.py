"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each tree stand in a fixed order; every FANOUT neighbouring nodes
are hashed to one, until one is left. The roots of all trees are the leaves of
a last tree, whose root stands for the dataset.

Rows are dealt to blocks of FANOUT ** BLOCK_LEVELS neighbours, and each block
hashes its own subtree. The levels above are a butterfly exchange: in every
round a block swaps the root of the subtree it belongs to with blocks at the
same place in the subtrees beside it. All of them hash the common parent, so
after the last round each block knows its whole way up, and nothing has to be
sent back down.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.workspace import staged

FANOUT = 8
#: Levels hashed within one block, which so has at most 4096 leaves.
BLOCK_LEVELS = 4

_STEPS = "array<struct<place:int,others:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of a row's values: each with its length in
    UTF-8 bytes before it, a NULL as a dash, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(
        F.substring(step["others"], F.lit(1), step["place"] * 64), node,
        F.substring(step["others"], step["place"] * 64 + 1, F.length(step["others"]))), 256))


def _levels(leaves: list[str], part: bool) -> list[list[str]]:
    """Nodes from the leaves up. A part of a larger tree always has BLOCK_LEVELS levels above its leaves."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS if part else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[at:at + FANOUT]).encode()).hexdigest() for at in range(0, len(below), FANOUT)])
    return levels


def _others(nodes: list[str]) -> list[str]:
    """For every node the digests of the others in its run, left to right."""
    runs = ["".join(nodes[at:at + FANOUT]) for at in range(0, len(nodes), FANOUT)]
    return [runs[k // FANOUT][:64 * (k % FANOUT)] + runs[k // FANOUT][64 * (k % FANOUT + 1):] for k in range(len(nodes))]


def _ordered(table: pa.Table) -> tuple[pa.Table, list[str], bool]:
    table = table.sort_by("place")
    return table, table.column("leaf").to_pylist(), table.column("leaves")[0].as_py() > FANOUT ** BLOCK_LEVELS


def _block_root(table: pa.Table) -> pa.Table:
    first, leaves, part = _ordered(table)
    first = first.slice(0, 1)
    blocks = -(-first.column("leaves")[0].as_py() // FANOUT ** BLOCK_LEVELS)
    return pa.table([first.column("tree"), first.column("block"), pa.array([blocks]), pa.array([_levels(leaves, part)[-1][0]])],
                    ["tree", "block", "blocks", "digest"])


def _block_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, leaves, part = _ordered(rows)
    up = above.column("steps")[0].as_py()
    levels = _levels(leaves, part)[:-1]
    at = np.arange(len(leaves))
    places, others = np.empty((len(at), len(levels) + len(up)), np.int32), np.empty((len(at), len(levels) + len(up)), object)
    for k, nodes in enumerate(levels):
        node = at // FANOUT ** k
        places[:, k], others[:, k] = node % FANOUT, np.array(_others(nodes), object)[node]
    for k, step in enumerate(up, len(levels)):
        places[:, k], others[:, k] = step["place"], step["others"]
    steps = pa.StructArray.from_arrays([pa.array(places.ravel()), pa.array(others.ravel(), pa.string())], ["place", "others"])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * places.shape[1]), steps)
    subroot, root = (pa.array([above.column(c)[0].as_py()] * len(at), pa.string()) for c in ("digest", "root"))
    return pa.table([rows.column("row"), subroot, root, proof], ["row", "subroot", "root", "proof"])


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each row's place in its tree and the number of leaves there.

    Rows are sorted over all tasks; only the number of rows that each task has
    of a tree is added up, so no task sees a whole tree.
    """
    ordered = rows.repartitionByRange("tree", "order", "leaf").sortWithinPartitions("tree", "order", "leaf")
    ordered = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest_order").withColumn(
        "task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    return ordered.join(runs, ["tree", "task"]).select(
        "tree", "leaf", "row", (F.col("at") + F.col("shift")).alias("place"), "leaves").withColumn(
        "block", F.expr(f"place div {FANOUT ** BLOCK_LEVELS}"))


def _swap(blocks: DataFrame, span: int) -> DataFrame:
    """One round of the exchange between subtrees of ``span`` blocks.

    Blocks with the same seat in up to FANOUT neighbouring subtrees meet. In a
    last subtree with fewer blocks, each also takes empty seats. Trees that
    already have one root stay as they are.
    """
    nodes = blocks.withColumns({
        "subtree": F.expr(f"block div {span}"), "seat": F.col("block") % span, "open": F.col("blocks") > span})
    nodes = nodes.withColumn("size", F.least(F.lit(span), F.col("blocks") - F.col("subtree") * span)).withColumn(
        "alone", (F.col("subtree") % FANOUT == 0) & ((F.col("subtree") + 1) * span >= F.col("blocks")))
    seats = F.when(F.col("alone"), F.array("seat")).otherwise(F.sequence("seat", F.lit(span - 1).cast("long"), "size"))
    place = (F.col("subtree") % FANOUT).cast("int").alias("place")
    sent = nodes.select("tree", F.expr(f"subtree div {FANOUT}").alias("run"), F.struct(place, "digest").alias("node"),
                        F.struct("block", "blocks", "open", place, "seat", "steps").alias("member"), F.explode(seats).alias("seat"))
    met = sent.groupBy("tree", "run", "seat").agg(
        F.sort_array(F.collect_list("node")).alias("nodes"),
        F.collect_list(F.when(F.col("member.seat") == F.col("seat"), F.col("member"))).alias("members"))
    met = met.select("tree", "nodes", F.explode("members").alias("m"))
    others = F.array_join(F.filter("nodes", lambda x: x["place"] != F.col("m.place"))["digest"], "")
    step = F.array(F.struct(F.col("m.place").alias("place"), others.alias("others")))
    return met.select(
        "tree", "m.block", "m.blocks",
        F.when(F.col("m.open"), F.sha2(F.array_join("nodes.digest", ""), 256)).otherwise(F.col("nodes")[0]["digest"]).alias("digest"),
        F.when(F.col("m.open"), F.concat("m.steps", step)).otherwise(F.col("m.steps")).alias("steps"))


def _hashed(rows: DataFrame, joined: bool) -> DataFrame:
    """(row, subroot, root, proof) for rows (tree, order, leaf, row); with ``joined``, roots of trees are leaves of one more tree."""
    placed = _numbered(rows)
    blocks = staged(placed.groupBy("tree", "block").applyInArrow(
        _block_root, "tree string, block long, blocks long, digest string"), "manifest_blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    ways = blocks.withColumn("steps", F.array().cast(_STEPS))
    span = 1
    while span < most:
        ways, span = _swap(ways, span), span * FANOUT
    ways = ways.select("tree", "block", "digest", F.col("digest").alias("root"), "steps")
    if joined:
        ways = staged(ways, "manifest_ways")
        roots = ways.where("block = 0").select(
            F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("digest").alias("leaf"), F.struct("tree").alias("row"))
        top = staged(_hashed(roots, False), "manifest_top").select("row.tree", F.col("root").alias("top"), "proof")
        ways = ways.join(top, "tree").select("tree", "block", "digest", F.col("top").alias("root"), F.concat("steps", "proof").alias("steps"))
    return placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(
        _block_proofs, StructType([rows.schema["row"], *StructType.fromDDL(f"subroot string, root string, proof {_STEPS}")]))


def with_proofs(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Add subroot (of the row's tree), root and proof to rows that have a column ``leaf`` with their digest.

    Rows with the same value of ``tree`` (NULL is a value) form one tree, in
    ascending order of ``order`` (NULL first), then of leaf; repeated rows are
    leaves of their own. Trees are ordered by name, NULL first. The proof lists
    the steps to the root: the digests of the other nodes of a run, left to
    right, and the place of the own node among them. An empty table gives no
    rows. All columns are carried along, so leave long texts out.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    return _hashed(rows.select(name.alias("tree"), F.col(order).alias("order"), "leaf", F.struct(*rows.columns).alias("row")), True).select(
        "row.*", "subroot", "root", "proof")
