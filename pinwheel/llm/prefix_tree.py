"""The tree of conversation openings: which conversations begin with the same turns, and what sharing them would save.

Every distinct sequence of first turns is a node; the root has none. Conversations are compared a block of turns at a
time: a block's digest together with those of the blocks before it tells which conversations are still alike. Only where
alike conversations go on with different blocks are the turns inside these blocks compared; elsewhere the whole block is
one unbranched path. A group of equal conversations is one row from the first step on, whatever its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinwheel.llm.tables import settled
from pinwheel.operators.keys import salted_lookup

BLOCK_TURNS = 4


def _digest(*columns: Column | str) -> Column:
    """128 bits in two halves, which name a node."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def turn_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of each ``conversation`` in blocks of ``block_turns``: ``block`` (from 0), ``turns``, and the nodes that the
    conversation reaches ``before`` and ``after`` the block; ``last`` marks its last block.

    ``turns`` has the columns ``conversation``, ``place``, ``role`` and ``text``. A block keeps only digests and lengths.
    """
    text = F.coalesce("text", F.lit(""))
    digests = turns.filter("place is not null").select(
        "conversation",
        "place",
        _digest(F.coalesce("role", F.lit("")), text).alias("digest"),
        F.length(text).cast("long").alias("chars"),
    )
    in_order = Window.partitionBy("conversation").orderBy("place", "digest")
    numbered = digests.withColumn("number", F.row_number().over(in_order) - 1)
    blocks = numbered.groupBy("conversation", F.floor(F.col("number") / block_turns).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("number", "digest", "chars"))).alias("turns")
    )
    blocks = blocks.withColumn("digest", _digest("block", F.col("turns.digest")))

    def reached(first: int, last: int) -> Column:
        so_far = Window.partitionBy("conversation").orderBy("block").rowsBetween(first, last)
        return F.struct(*[F.coalesce(F.bit_xor("digest." + half).over(so_far), F.lit(0)).alias(half) for half in "ab"])

    whole = Window.partitionBy("conversation")
    return blocks.select(
        "conversation",
        "block",
        "turns",
        reached(Window.unboundedPreceding, -1).alias("before"),
        reached(Window.unboundedPreceding, 0).alias("after"),
        (F.col("block") == F.max("block").over(whole)).alias("last"),
    )


def _steps(block_turns: int) -> Column:
    """The nodes inside a block in order: ``depth``, ``node``, its ``parent``, and the ``chars`` of its last turn."""
    start = F.array(F.struct(F.col("before.a").alias("a"), F.col("before.b").alias("b")))

    def reach(nodes: Column, turn: Column) -> Column:
        at = F.element_at(nodes, -1)
        return F.concat(nodes, F.array(_digest(at["a"], at["b"], turn["digest"])))

    inside = F.aggregate("turns", start, reach)
    # A full block ends where the next one begins.
    nodes = F.when(
        F.size("turns") == block_turns, F.concat(F.slice(inside, 1, block_turns), F.array("after"))
    ).otherwise(inside)
    return F.transform(
        F.arrays_zip("turns", F.slice(nodes, 2, block_turns).alias("node"), F.slice(nodes, 1, F.size("turns")).alias("parent")),
        lambda step: F.struct(
            (step["turns"]["number"] + 1).cast("long").alias("depth"),
            step["node"].alias("node"),
            step["parent"].alias("parent"),
            step["turns"]["chars"].alias("chars"),
        ),
    )


def _opening_nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    """``node``, ``parent``, ``depth``, ``chars``, ``first`` (smallest conversation) and ``n`` (conversations) below the root."""
    alike = blocks.groupBy("before", "after").agg(
        F.min("conversation").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("turns").alias("turns")
    )
    alike = settled(alike, "alike-blocks")
    # Where all go on alike, one block follows. Each of these blocks is one row, so no join meets a hot key.
    ways = alike.groupBy("before").agg(F.count(F.lit(1)).alias("ways"), F.any_value("after").alias("after"))
    unbranched = ways.filter("ways = 1").select("after")
    columns = ["step.node", "step.parent", "step.depth", "step.chars", "first", "n"]

    def stepped(some: DataFrame) -> DataFrame:
        return some.select("first", "n", F.explode(_steps(block_turns)).alias("step")).select(*columns)

    paths = stepped(alike.join(unbranched, "after", "left_semi"))
    refined = stepped(alike.join(unbranched, "after", "left_anti"))
    parted = refined.groupBy("node", "parent", "depth", "chars").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    return paths.unionByName(parted)


def opening_tree(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversation openings, and for each conversation the ``node`` at which it ends.

    ``turns`` has the columns ``conversation``, ``place`` (its order; equal places are ordered by content), ``role`` and
    ``text``; null roles and texts count as empty. A row without a place only says that its conversation exists, so that one
    without turns ends at the root. Rows without a conversation are left out. An empty table has no nodes.

    A node has ``depth``, ``parent`` (null at the root), ``first`` (its smallest conversation), ``parent_first``, ``n``
    (conversations that begin with it), ``children``, and over itself and all below: ``leaves`` (nodes without children) and
    ``saved`` (code points of each node's last text, once for every conversation but one that shares it).
    """
    turns = turns.filter("conversation is not null")
    blocks = settled(turn_blocks(turns, block_turns), "turn-blocks")
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    everyone = turns.select("conversation").distinct()
    root = everyone.agg(F.min("conversation").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    root = root.select(
        top.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), "first", "n",
    )
    nodes = settled(_opening_nodes(blocks, block_turns).unionByName(root), "openings")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("children")
    )
    nodes = settled(
        nodes.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), "openings"
    )

    # One conversation of each leaf, with all nodes on its way from the root. A node's leaves are the ways that pass it.
    leaves = nodes.filter("children = 0").select(F.col("first").alias("conversation"))
    ways = (
        blocks.join(leaves, "conversation", "left_semi")
        .select("conversation", F.explode(_steps(block_turns)).alias("step"))
        .select("conversation", "step.depth", "step.node")
        .unionByName(leaves.select("conversation", F.lit(0).cast("long").alias("depth"), top.alias("node")))
    )
    ways = settled(ways, "ways")
    passed = ways.groupBy("node").agg(F.count(F.lit(1)).alias("leaves"), F.min("conversation").alias("conversation"))
    nodes = settled(nodes.join(passed, "node"), "openings")

    # Each node's saving is noted on one of the ways through it. What is noted from a node on, over all its ways, is the
    # saving of everything below it.
    noted = nodes.select("conversation", "depth", ((F.col("n") - 1) * F.col("chars")).alias("saving"))
    onwards = Window.partitionBy("conversation").orderBy(F.desc("depth"))
    below = ways.join(noted, ["conversation", "depth"], "left").select("node", F.sum("saving").over(onwards).alias("saving"))
    saved = below.groupBy("node").agg(F.coalesce(F.sum("saving"), F.lit(0)).alias("saved"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    found = salted_lookup(nodes.drop("chars", "conversation").join(saved, "node"), parents, "parent")
    ends = (
        blocks.filter("last")
        .select("conversation", F.element_at(_steps(block_turns), -1)["node"].alias("node"))
        .join(everyone, "conversation", "right")
        .select("conversation", F.coalesce("node", top).alias("node"))
    )
    return found, ends


def id_digests(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of its conversations' numbers, ascending and parted by commas.

    A node's numbers pass one task in order, a batch at a time, as the digest needs; none holds them all.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            pairs = batch[["a", "b"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))) if len(batch) else []
            done = []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                node = tuple(pairs[start].tolist())
                numbers = ",".join(map(str, batch["conversation"].iloc[start:end].tolist()))
                if node == current:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(numbers.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    rows = ends.select("node.a", "node.b", F.col("conversation").cast("long").alias("conversation"))
    sorted_rows = rows.repartition("a", "b").sortWithinPartitions("a", "b", "conversation")
    found = sorted_rows.mapInPandas(digests, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def opening_report(turns: DataFrame) -> DataFrame:
    """The nodes of ``opening_tree`` by their smallest conversation, with a digest of the conversations that end there."""
    nodes, ends = opening_tree(turns)
    return nodes.join(id_digests(ends), "node", "left").select(
        F.col("first").alias("conv_id"),
        "depth",
        F.col("parent_first").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
