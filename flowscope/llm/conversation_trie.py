"""A trie of conversations: which beginnings they share, and what that saves.

A node stands for the conversations that begin with the same turns. Comparing
all conversations turn by turn would move every turn once for each place, so
they are first grouped by blocks of several turns. Where all conversations of a
block go on alike, the block's nodes follow from one of them. Only where they
diverge are the distinct blocks, each with its number of conversations, grouped
again turn by turn.

A beginning is named by a sum of hashes, one for each turn with its place. Sums
can be built up in parts, so a single endless conversation is no task of its own.
Every node belongs to its smallest conversation, and what a conversation owns is
one chain of nodes. Totals over a subtree are therefore sums over conversations,
less what stands above the node in its own chain; no level waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.ordinal import running_sums
from flowscope.session import cut_lineage

#: Two sums of 48-bit hashes name a beginning.
KEY = ["k1", "k2"]


def numbered_turns(turns: DataFrame, ties: list[Column]) -> DataFrame:
    """``turns`` with ``place``, the position in its conversation from 1 on.

    Turns stand by ``turn``, null first, then by ``ties``. A long conversation is
    numbered in several parts.
    """
    ranged = cut_lineage(turns.repartitionByRange("conv_id", "turn").withColumn("part", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("conv_id", "part").count().select("conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), *ties))
    return ranged.withColumn("place", within).join(before, ["conv_id", "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def turn_blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row per conversation and ``size`` turns: conv_id, block, the keys of the
    beginning before it (k1, k2), and its turns as (depth, k1, k2, p1, p2, bytes) with
    the keys of the beginnings behind and before each."""
    text, said = F.coalesce("text", F.lit("")), F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    words = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("bytes"), *(F.xxhash64(F.lit(k), said).alias(k) for k in KEY)
    )
    placed = numbered_turns(words, [F.col(k) for k in KEY])
    hashes = [F.shiftright(F.xxhash64("place", k), 16).alias(k) for k in KEY]
    block = F.floor((F.col("place") - 1) / size).alias("block")
    blocks = placed.select("conv_id", block, F.struct("place", *hashes, "bytes").alias("t")).groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    upto = lambda k, i: F.aggregate(F.slice("turns", 1, i + 1), F.lit(0).cast("long"), lambda a, t: a + t[k])
    sums = running_sums(blocks, ["conv_id"], "block", {k: upto(k, F.size("turns") - 1) for k in KEY})
    before = [(F.col(k) - upto(k, F.size("turns") - 1)).alias(k) for k in KEY]
    keys = lambda t, i: [(F.col(f"before.{k}") + upto(k, i) - less).alias(name) for k, name, less in (("k1", "k1", 0), ("k2", "k2", 0), ("k1", "p1", t["k1"]), ("k2", "p2", t["k2"]))]
    behind = F.transform("turns", lambda t, i: F.struct(t["place"].alias("depth"), *keys(t, i), t["bytes"].alias("bytes")))
    return sums.select("conv_id", "block", "turns", F.struct(*before).alias("before")).select("conv_id", "block", "before.*", behind.alias("turns"))


def trie_nodes(blocks: DataFrame, sums: list[str]) -> DataFrame:
    """One row per distinct beginning: k1, k2, depth, the keys of its parent (p1,
    p2), bytes of its last turn, n_convs, conv_id (the smallest) and totals of
    the columns ``sums`` over its conversations."""
    totals = [F.sum(c).alias(c) for c in ["n_convs", *sums]] + [F.min("conv_id").alias("conv_id")]
    last = F.element_at("turns", -1)
    ways = blocks.withColumn("n_convs", F.lit(1).cast("long")).groupBy("block", *KEY, last["k1"].alias("to1"), last["k2"].alias("to2"))
    ways = cut_lineage(ways.agg(*totals, F.any_value("turns").alias("turns")), "blocks")
    # One way on means that the conversations stay together up to the block's end.
    forks = ways.groupBy("block", *KEY).agg((F.count("*") > 1).alias("fork"))
    opened = ways.join(forks, ["block", *KEY]).select("fork", "n_convs", *sums, "conv_id", F.explode("turns").alias("t"))
    opened = opened.select("t.depth", "t.k1", "t.k2", "t.p1", "t.p2", "t.bytes", "n_convs", *sums, "conv_id", "fork")
    names = ["depth", *KEY, "p1", "p2", "bytes"]
    return opened.where("NOT fork").drop("fork").union(opened.where("fork").groupBy(*names).agg(*totals))


def member_digests(ends: DataFrame) -> DataFrame:
    """k1, k2 and the SHA-256 of the conv_ids that end there, ascending and joined
    by commas. They are read one by one, so their number is not bounded."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, sha256(), []
        for batch in batches:
            for *now, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = now, sha256()
                state.update(str(conv_id).encode())
            if len(done) >= 10_000:
                yield _digest_rows(done)
                done = []
        if key:
            yield _digest_rows([*done, (*key, state.hexdigest())])

    return ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(digests, "k1 long, k2 long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 8) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a distinct sequence of first turns, by role and text; the root has
    none. ``conversations`` (conv_id) names conversations that may lack turns.

    - conv_id, depth: the smallest conversation that begins so, and how many turns
    - parent_conv_id: the parent's conv_id, null for the root
    - n_convs, n_children, n_leaves: conversations, next nodes, and childless nodes at or below it
    - saved_tokens: bytes of text that need no second reading if each node at or below it is read once
    - ends_sha256: digest of the conversations that end here, see ``member_digests``

    Turns stand by ``turn``, null first; those with equal numbers in a fixed
    order. A null role or text is an empty one, repeated rows are turns of their
    own, and rows without conv_id take no part. Without conversations there are
    no nodes. ``block_turns`` does not change the result.
    """
    blocks = cut_lineage(turn_blocks(turns, block_turns), "conversations")
    named = blocks.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    every = cut_lineage(named.distinct(), "names")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")

    def with_root(nodes: DataFrame, members: DataFrame, sums: list[str]) -> DataFrame:
        root = members.agg(F.count("*").alias("n_convs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
        return nodes.union(root.select(zero, zero, zero, none, none, zero, "n_convs", *sums, "conv_id"))

    # First what each node saves and whether it is a leaf, summed over the chain that a conversation owns.
    worth = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = cut_lineage(with_root(trie_nodes(blocks, []), every, []), "nodes")
    children = nodes.where("p1 IS NOT NULL").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    own = [worth.alias("own_saved"), F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("own_leaf")]
    nodes = cut_lineage(nodes.join(children, KEY, "left").select(*KEY, "depth", "conv_id", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), *own), "owned")
    owned = nodes.groupBy("conv_id").agg(F.sum("own_saved").alias("saved"), F.sum("own_leaf").alias("leaves"))
    sums = ["saved", "leaves"]
    held = cut_lineage(every.join(owned, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums)), "sums")

    totals = with_root(trie_nodes(blocks.join(held, "conv_id"), sums), held, sums)
    above = running_sums(nodes, ["conv_id"], "depth", {"above_saved": "own_saved", "above_leaves": "own_leaf"})
    above = above.select(*KEY, "n_children", (F.col("above_saved") - F.col("own_saved")).alias("above_saved"), (F.col("above_leaves") - F.col("own_leaf")).alias("above_leaves"))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    last = blocks.select("conv_id", F.element_at("turns", -1).alias("t")).groupBy("conv_id").agg(F.max("t").alias("t")).select("conv_id", "t.k1", "t.k2")
    ends = every.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(k, zero).alias(k) for k in KEY))
    joined = totals.join(above, KEY).join(member_digests(ends), KEY, "left").join(parents, ["p1", "p2"], "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") - F.col("above_leaves")).alias("n_leaves"),
        (F.col("saved") - F.col("above_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

