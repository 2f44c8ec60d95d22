"""Prefix trie of conversations: what they share, and what storing shared openings once would save.

Conversations that start with the same turns share nodes. A turn is reduced to
two 64-bit hashes that also hold its position; all of them up to a turn, joined
by exclusive or, name its node. A node is also known by its smallest
conversation and its depth.

Subtree sums come from an Euler tour: an arc enters and an arc leaves each node,
children in the order of their smallest conversation. What an arc has before it
on the tour is found by list ranking: tasks join the arcs that follow each other
in a bounded chunk into one, until a single one is left, then hand the sums
down again. Sorted by conversation, most arcs meet their successor at once; in
later rounds a coin sends arcs to their successor, so a quarter of any tour goes.
The difference between a node's two arcs is its subtree's sum, however deep or
wide the tree.

Turns without a number come first; a null role or text is empty; turns with the
same number keep a fixed order of their own, so repeated turns stay in. Turns without a
conversation are left out. Long conversations are numbered in blocks. An empty
table has no nodes. Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kneelab.functions import series
from kneelab.session import materialize

CHUNK = 200_000  # arcs joined at once in a task
BLOCK = 12  # turns of a conversation are handled in blocks of 2 ** BLOCK
KEY = ["depth", "p", "q"]
JOINED = ("a long, b long, head_a long, head_b long, leaves long, saved long, last boolean, next_a long, next_b long, "
          "all_leaves long, all_saved long")


def numbered(turns: DataFrame, ties: list[str], out: str) -> DataFrame:
    """Position of each turn in its conversation, from 1; turns without a number first."""
    block = F.coalesce(F.shiftright("turn", BLOCK), F.lit(-(1 << 62)))
    return series.positions(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), *ties], block, out)


def prefixes(turns: DataFrame) -> DataFrame:
    """Node (depth, p, q), its parent's p and q and its own words, for every turn of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    d = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.xxhash64(F.lit(i), role, text).alias(c) for i, c in enumerate("pq")],
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    d = numbered(d, ["p", "q"], "depth").withColumns({c: F.xxhash64("depth", c) for c in "pq"}).withColumn(
        "block", F.shiftright("depth", BLOCK))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = d.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in "pq"]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "pq"])
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"{c}_sum": F.bit_xor(c).over(within) for c in "pq"}).join(blocks, ["conv_id", "block"])
    here = {c: F.col(f"{c}_sum").bitwiseXOR(F.col(f"{c}_before")) for c in "pq"}
    return d.select("conv_id", "depth", "words", *[x.alias(c) for c, x in here.items()],
                    *[x.bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c, x in here.items()])


def links(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes with their number of children, first child and next sibling.

    The children of one node are put in order in blocks of ``width`` conversation ids.
    """
    block = F.floor(F.col("conv_id") / width)
    family = ["parent_conv_id", "depth"]
    blocks = nodes.where("depth > 0").groupBy(*family, block.alias("block")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n"))
    after = blocks.withColumn("following", F.lead("first").over(Window.partitionBy(*family).orderBy("block"))).drop("first", "n")
    children = blocks.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    sibling = F.lead("conv_id").over(Window.partitionBy(*family, "block").orderBy("conv_id"))
    return nodes.withColumn("block", block).withColumn("sibling", sibling).join(after, [*family, "block"], "left").join(
        children, ["conv_id", "depth"], "left").withColumn("sibling", F.coalesce("sibling", "following")).drop("block", "following")


def tour(linked: DataFrame) -> DataFrame:
    """Arcs (a: conversation, b: twice the depth, plus 1 when leaving) with the next arc and what they add to the sums."""
    down, out = F.col("depth") * 2, F.col("depth") * 2 + 1
    enter = F.struct(F.col("conv_id").alias("a"), down.alias("b"), F.coalesce("first_child", "conv_id").alias("next_a"),
                     F.when(F.col("first_child").isNull(), out).otherwise(down + 2).alias("next_b"),
                     F.col("first_child").isNull().cast("long").alias("leaves"), F.col("saved").alias("saved"))
    leave = F.struct(F.col("conv_id").alias("a"), out.alias("b"), F.coalesce("sibling", "parent_conv_id", F.lit(0)).alias("next_a"),
                     F.when(F.col("sibling").isNull(), out - 2).otherwise(down).alias("next_b"),  # -1 ends the tour at the root
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return linked.select(F.inline(F.array(enter, leave)))


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for b in batches:
        held.append(b)
        if sum(map(len, held)) >= CHUNK:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def join_arcs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Head of each arc's run within its chunk and the sums before it there; the last arc also holds those of the run."""
    for d in chunks(batches):
        here = pd.MultiIndex.from_arrays([d["a"], d["b"]])
        after = here.get_indexer(pd.MultiIndex.from_arrays([d["next_a"], d["next_b"]]))
        head = np.arange(len(d))
        head[after[after >= 0]] = np.flatnonzero(after >= 0)
        own = d[["leaves", "saved"]].to_numpy()
        before = np.where((head == np.arange(len(d)))[:, None], 0, own[head])
        while (head != head[head]).any():
            before, head = before + before[head], head[head]
        total = before + own
        yield pd.DataFrame({
            "a": d["a"], "b": d["b"], "head_a": d["a"].to_numpy()[head], "head_b": d["b"].to_numpy()[head], "leaves": before[:, 0],
            "saved": before[:, 1], "last": after < 0, "next_a": d["next_a"], "next_b": d["next_b"], "all_leaves": total[:, 0],
            "all_saved": total[:, 1]})


def ranked(spark: SparkSession, arcs: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over all arcs before each arc (a, b) of one tour."""
    levels, arcs = [], arcs.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    while True:
        levels.append(materialize(spark, arcs.mapInPandas(join_arcs, JOINED), "trie_tour"))
        runs = levels[-1].where("last").select(F.col("head_a").alias("a"), F.col("head_b").alias("b"), "next_a", "next_b",
                                               F.col("all_leaves").alias("leaves"), F.col("all_saved").alias("saved"))
        left = runs.count()
        if left <= 1:
            break
        coin = F.xxhash64("a", "b", F.lit(len(levels))) % 2 == 0
        meet = [F.when(coin, F.col(f"next_{c}")).otherwise(F.col(c)) for c in "ab"]
        parts = -(-left // CHUNK)
        arcs = (runs.repartition(parts, *meet) if parts > 1 else runs.repartition(1)).sortWithinPartitions(*meet)
    sums = None
    for level in reversed(levels):
        d = level.select("a", "b", "head_a", "head_b", "leaves", "saved")
        if sums is not None:
            d = d.join(sums.toDF("head_a", "head_b", "more_leaves", "more_saved"), ["head_a", "head_b"]).withColumns(
                {c: F.col(c) + F.col(f"more_{c}") for c in ("leaves", "saved")})
        sums = d.select("a", "b", "leaves", "saved")
    return sums


def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ``ids`` of each node, whose rows follow each other."""
    node, digest = None, hashlib.sha256()
    for b in batches:
        out = []
        for *key, ids in b[[*KEY, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=[*KEY, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def ends(members: DataFrame, width: int) -> DataFrame:
    """Digest of the ids of the conversations that end at each node."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    d = members.groupBy(*KEY, F.floor(F.col("conv_id") / width).alias("block")).agg(ids.alias("ids"))
    return d.repartition(*KEY).sortWithinPartitions(*KEY, "block").mapInPandas(
        hashed, "depth long, p long, q long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names all conversations, where some have no
    turn. Each node has the smallest conversation through it, its depth, its
    parent's smallest conversation, the numbers of conversations, children and
    leaves below it, the words saved in its subtree by storing it once, and a digest of
    the conversations that end there.
    """
    steps = materialize(spark, prefixes(turns), "trie_steps")
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        last = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left").fillna(0, KEY)
    last = materialize(spark, last, "trie_ends")
    size = last.agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.max("conv_id").alias("most")).first()
    width = max(1, (size.most - size.least + 1) * CHUNK // (2 * size.n)) if size.n else 1  # about half a chunk of ids in each block
    nodes = steps.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                    F.min("parent_p").alias("parent_p"), F.min("parent_q").alias("parent_q"))
    zero = F.lit(0).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in KEY], "conv_id", "n_convs", *[zero.alias(c) for c in ("words", "parent_p", "parent_q")])
    nodes = materialize(spark, nodes.union(root), "trie_nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p").alias("parent_p"), F.col("q").alias("parent_q"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent_p", "parent_q"], "left").select(
        *KEY, "conv_id", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    linked = materialize(spark, links(nodes, width), "trie_links")
    # what a subtree adds lies between entering and leaving its top
    side = F.when(F.col("b") % 2 == 1, 1).otherwise(-1)
    below = ranked(spark, tour(linked)).groupBy(F.col("a").alias("conv_id"), F.shiftright("b", 1).alias("depth")).agg(
        F.sum(side * F.col("leaves")).alias("n_leaves"), F.sum(side * F.col("saved")).alias("saved_tokens"))
    return linked.join(below, ["conv_id", "depth"]).join(ends(last, width), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
