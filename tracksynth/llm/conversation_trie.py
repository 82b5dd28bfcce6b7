"""The trie of conversation prefixes: what conversations have in common from their start.

A node is a sequence of first turns. Training or serving that handles shared
prefixes once saves the tokens of each node for all but one of its conversations.

What a subtree holds comes from an Euler tour. The tour enters and leaves every
node once; its arcs form a linked list, which is ranked by all workers together.
In tour order a subtree is one stretch, so its sums are differences of running sums.
No conversation, node or family of nodes is ever brought together in one task,
however large it is; only the digest of a node's conversations reads their ids as
one stream, in constant memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksynth.llm import scans, tables

NODE = ["depth", "high", "low"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the prefix that ends with it, by a 128-bit digest, and the prefix before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("high"),
        F.xxhash64(F.lit("low"), role, text).alias("low"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = scans.running(tables.stored(said, "turns"), "conv_id", ["turn", "high", "low"]).withColumnRenamed("place", "depth")
    # A turn's code depends on its depth, so the order of turns matters to the exclusive-or.
    coded = placed.select("conv_id", "depth", "words", *(F.xxhash64("depth", c).alias(c) for c in NODE[1:]))
    coded = coded.select("*", *(F.col(c).alias(f"own_{c}") for c in NODE[1:]))
    chained = scans.running(tables.stored(coded, "coded-turns"), "conv_id", ["depth"], xors=NODE[1:])
    before = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in NODE[1:]]
    return tables.stored(chained.select("conv_id", "words", *NODE, *before), "prefixes")


def _ends(ended: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, comma = None, None, b""
        for batch in batches:
            out = []
            for key, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0, 1, 2)):
                if key != node:
                    if node is not None:
                        out.append((*node, state.hexdigest()))
                    node, state, comma = key, hashlib.sha256(), b""
                state.update(comma + ",".join(str(r[3]) for r in rows).encode())
                comma = b","
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), r)) for r in out], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, state.hexdigest())))], schema)

    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])
    streams = ended.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return streams.mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs in tour order: 2 * id enters a node, 2 * id + 1 leaves it.

    ``nodes`` are numbered so that siblings follow each other; each knows its ``first`` and ``last`` child.
    """
    enter, leave = 2 * F.col("id"), 2 * F.col("id") + 1
    down = nodes.select(enter.alias("arc"), F.coalesce(2 * F.col("first"), leave).alias("next"))
    parents = nodes.where("last is not null").select(F.col("last").alias("id"), leave.alias("up"))
    onwards = F.when(F.col("depth") > 0, F.coalesce("up", enter + 2))
    return scans.positions(down.union(nodes.join(parents, "id", "left").select(leave, onwards)))


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns of a
    conversation are ordered by ``turn``, null first, and equal ones by a digest of
    what they say; a null role or text is empty. ``conversations`` may name all
    ``conv_id``, those without turns included. Rows without ``conv_id`` are left
    out, repeated rows are turns of their own, and without any conversation there
    is no node. Turns are told apart by 128-bit digests.

    Returns ``conv_id`` (the smallest of the node's conversations, which with
    ``depth`` names the node), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` of the subtree (words of each node's last text,
    once for every conversation but the first), and ``ends_sha256``, the digest of
    the ids, ascending and comma-joined, of conversations that end at the node.
    """
    prefixes = _prefixes(turns)
    everyone = turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    everyone = everyone.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    none = [F.lit(0).cast("long").alias(c) for c in NODE]
    last = prefixes.select("conv_id", *NODE).union(everyone.distinct().select("conv_id", *none))
    last = tables.stored(last.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"), "conversation-ends")

    parent = [f"parent_{c}" for c in NODE[1:]]
    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    shared = prefixes.groupBy(*NODE).agg(*counts, *(F.max(c).alias(c) for c in ("words", *parent)))
    root = last.agg(*counts).where("n_convs > 0").select(*none, "conv_id", "n_convs", *(F.lit(0).cast("long").alias(c) for c in ("words", *parent)))
    nodes = scans.running(tables.stored(shared.union(root), "nodes"), None, ["depth", *parent, "conv_id"]).withColumnRenamed("place", "id")
    nodes = tables.stored(nodes, "numbered-nodes")

    families = (
        nodes.where("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), *(F.col(f"parent_{c}").alias(c) for c in NODE[1:]))
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n_children"))
    )
    nodes = tables.stored(nodes.join(families, NODE, "left"), "nodes-with-children")

    own = nodes.select(
        (2 * F.col("id")).alias("arc"),
        F.when(F.col("first").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    tour = _tour(nodes).join(own, "arc", "left").fillna(0).select("*", F.col("leaf").alias("own_leaf"), F.col("saved").alias("own_saved"))
    summed = scans.running(tables.stored(tour, "tour"), None, ["position"], adds=["leaf", "saved"])
    leaves = F.col("arc") % 2 == 1

    def within(c: str) -> F.Column:
        """What was added from entering a node until leaving it."""
        return F.sum(F.when(leaves, F.col(c)).otherwise(F.col(f"own_{c}") - F.col(c)))

    subtrees = summed.groupBy(F.floor(F.col("arc") / 2).alias("id")).agg(within("leaf").alias("n_leaves"), within("saved").alias("saved_tokens"))

    # Many nodes may have the same parent; both sides are shuffled, so adaptive execution can split such a key.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"parent_{c}") for c in NODE[1:]), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", *parent], "left")
        .join(subtrees, "id")
        .join(_ends(last), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
