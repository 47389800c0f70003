"""Builds the trie of conversation prefixes with totals for every subtree.

Each distinct sequence of first turns is a node.  Nodes show how much a training run or a
cache saves by reading shared beginnings once.

Subtree totals are summed in bands of ``BAND`` depths.  A node's values go to its ancestors
within its band only.  The topmost nodes of the bands form a trie of their own, a sixteenth as
deep, whose totals are found in the same way; a finished band then adds its total to
the ancestors in the band above.  So a node becomes at most ``BAND`` rows and the rounds
grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuspide.llm.frames import wide_hash, written

BAND = 16
NODE = ["depth", "k1", "k2"]
VALUES = ["n_leaves", "saved_bytes"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's position in its conversation (conv_id, position from 1), two hashes of its role and text, and its text's bytes.

    Turns are ordered by their number, null first, and those with equal numbers by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    one, other = wide_hash(F.struct("role", "text"))
    return rows.select(
        "conv_id", F.row_number().over(order).alias("position"), one.alias("h1"), other.alias("h2"), F.octet_length("text").alias("bytes")
    )


def _ancestors(paths: DataFrame) -> DataFrame:
    """``paths`` (conv_id, depth, k1, k2), complete from depth 1, with ``up``: the nodes from the band's top to this one.

    The top of a band sees the band above it.  Depth 0 is the root.
    """
    last = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, 0)
    key = F.struct("k1", "k2")
    root = F.array(F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2")))
    up = F.collect_list(key).over(last)
    up = F.when(F.col("depth") <= BAND, F.concat(root, up)).otherwise(up)
    size = (F.col("depth") - 1) % BAND + 2
    return paths.withColumn("up", F.slice(up, -size, size))


def _spread(rows: DataFrame, first: Column, count: Column) -> DataFrame:
    """Each row's values for ``count`` of its ancestors from index ``first`` of ``up``."""
    shown = F.posexplode(F.slice("up", first + 1, count)).alias("k", "node")
    rows = rows.withColumn("top", F.col("depth") - F.size("up") + 1 + first).select("top", *VALUES, shown)
    return rows.select((F.col("top") + F.col("k")).alias("depth"), "node.k1", "node.k2", *VALUES)


def _subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Rows whose sums by node are the subtree totals of ``nodes`` (NODE, up, VALUES)."""
    is_top = F.col("depth") % BAND == 0
    top = F.when(is_top, F.struct("k1", "k2")).otherwise(F.col("up")[0])
    bands = nodes.groupBy(F.floor(F.col("depth") / BAND).cast("int").alias("depth"), top.alias("top"))
    bands = bands.agg(*(F.sum(v).alias(v) for v in VALUES)).select("depth", "top.k1", "top.k2", *VALUES)
    if deepest < BAND:
        finished = bands
    else:
        tops = paths.where(is_top).withColumn("depth", (F.col("depth") / BAND).cast("int"))
        above = _ancestors(tops).groupBy(*NODE).agg(F.any_value("up").alias("up"))
        bands = written(bands.join(above, NODE, "left"), "bands")
        finished = _subtree_totals(bands, tops, deepest // BAND).groupBy(*NODE).agg(*(F.sum(v).alias(v) for v in VALUES))
        finished = written(finished.join(bands.select(*NODE, "up"), NODE), "bands")
    totals = finished.select((F.col("depth") * BAND).alias("depth"), "k1", "k2", *VALUES)
    # Within the band, then from each finished band to the band above, whose top is finished already.
    totals = totals.unionByName(_spread(nodes.where(~is_top), F.lit(1), F.size("up") - 1))
    if deepest >= BAND:
        bottoms = nodes.where(is_top & (F.col("depth") > 0)).drop(*VALUES).join(
            finished.select((F.col("depth") * BAND).alias("depth"), "k1", "k2", *VALUES), NODE
        )
        totals = totals.unionByName(_spread(bottoms, F.lit(1), F.size("up") - 2))
    return totals


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ascending, comma-joined ids of the conversations that end there."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    sha.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(b"%d" % conv_id)
            yield from _rows(done)
        if node is not None:
            yield from _rows([(*node, sha.hexdigest())])

    def _rows(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])

    ends = ends.select(F.col("depth").cast("long"), "k1", "k2", "conv_id")
    sorted_ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return sorted_ends.mapInArrow(digest, "depth long, k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns``, which ``ordered_turns`` returned, or rows made from them.

    ``conversations`` (conv_id) also names those that have no turns; they end at the root.
    One row per node: conv_id (its smallest member), depth, parent_conv_id (null at the root),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (in
    its subtree, the bytes of text that members after the first repeat) and ends_sha256 (of
    the ids of the conversations that end there).  Without conversations there are no
    nodes.  Ids are whole numbers and positions are unique in a conversation; gaps between
    them don't matter.  A long conversation is ordered in one task, which holds no more than
    a band of it in memory and spills the rest.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("conv_id", "position", "bytes", "h1", "h2", F.row_number().over(order).alias("depth"))
    # A sequence's key combines the hashes of its turns, each taken with its depth.
    paths = numbered.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "h1", "h2")).over(so_far).alias("k1"),
        F.bit_xor(F.xxhash64("h2", "h1", "depth")).over(so_far).alias("k2"),
        "bytes",
        F.lead("depth").over(order).isNull().alias("ends"),
    )
    paths = written(paths, "paths")
    ids = paths.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(True).alias("ends")))
    zero = F.lit(0).cast("long")
    roots = ids.groupBy("conv_id").agg(F.min("ends").alias("ends")).select(
        "conv_id", F.lit(0).alias("depth"), zero.alias("k1"), zero.alias("k2"), F.lit(0).alias("bytes"), "ends",
        F.array(F.struct(zero.alias("k1"), zero.alias("k2"))).alias("up"),
    )
    members = _ancestors(paths).unionByName(roots)
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.any_value("bytes").alias("bytes"), F.any_value("up").alias("up"),
    )
    nodes = written(nodes.select(
        *NODE, "conv_id", "n_convs", "up",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    ), "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes.select(*NODE, "up", *VALUES), paths.select("conv_id", *NODE), deepest)

    # A node's own columns, totals, children and ends come together in one aggregate.
    parent = F.col("up")[F.size("up") - 2]
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), parent.k1.alias("k1"), parent.k2.alias("k2"))
    ends = paths.where("ends").select(*NODE, "conv_id").unionByName(roots.where("ends").select(*NODE, "conv_id"))
    parts = nodes.select(*NODE, "conv_id", "n_convs", F.when(F.col("depth") > 0, parent).alias("parent"))
    for part in (totals, children.withColumn("n_children", F.lit(1)), _digests_of_ids(ends)):
        parts = parts.unionByName(part, allowMissingColumns=True)
    full = parts.groupBy(*NODE).agg(
        F.max("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"), F.max("parent").alias("parent"),
        F.coalesce(F.sum("n_children"), zero).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_bytes").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    owner = nodes.select((F.col("depth") + 1).alias("depth"), F.struct("k1", "k2").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return full.join(owner, ["depth", "parent"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id",
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
