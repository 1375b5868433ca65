"""Find what conversations share from their start, and sum it up over all continuations.

Every distinct sequence of first turns is a node of a trie. Sums over subtrees
come from a centroid decomposition: a component of the forest is split at the
node that halves it, the total below that node is added to all nodes on the
path from it to the component's top, and the parts are split again.

Spark first cuts the trie into components of bounded size. Let L be the square
root of the number of turns and ``below(v)`` the number of turns that follow in
the conversations through v. Neighbours stay together if ``below`` divided by L
has the same whole part. Components with part 0 have at most L nodes. All
others are chains, since two children of one node cannot both have as much, and
are as short. There are fewer than L (1 + ln L) chains, so that a task can hold
the tree in which each of them is one node.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailnet import storage

#: Turns of a conversation that are put in order together.
BAND = 1_000
#: Nodes that a task decomposes at once, if they are in different components.
BATCH_NODES = 500_000
_SUMMED = ("n_leaves", "saved")
_KEY = ["k1", "k2"]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per node; ``ends``: the conversations that end at each node (``k1, k2, conv_id``).

    A node has a 128-bit key ``k1, k2``, its smallest conversation ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, and for its
    subtree ``n_leaves`` and ``saved``: the characters that are stored once
    instead of once per conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and those with the same number
    in an arbitrary but fixed order. Null roles and texts are empty. Rows
    without a ``conv_id`` and other columns are ignored. ``conversations``
    (``conv_id``) may list conversations that count even without turns. Without
    any conversation there are no nodes, otherwise the root has depth 0.
    """
    spark = turns.sparkSession
    members = _members(turns, conversations)
    nodes = members.groupBy(_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.sum("after").alias("below"),
    )
    nodes = storage.write_table(nodes, storage.fresh_dir(spark, "trie-nodes"))
    limit = math.isqrt(members.count()) + 1
    part = F.floor(F.col("below") / limit)
    chains = nodes.where(part > 0).select(*_KEY, part.alias("part"))
    tops = members.join(chains, _KEY, "left").fillna(0, ["part"]).groupBy("conv_id", "part").agg(F.min_by("k1", "depth").alias("top"))

    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.withColumn("part", part).join(tops, ["conv_id", "part"]).join(parents, ["p1", "p2"], "left").join(children, _KEY, "left")
    nodes = nodes.fillna(0, ["n_children"]).select(
        *_KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("p1").alias("parent"), "part", "top",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    nodes = storage.write_table(nodes, storage.fresh_dir(spark, "trie-components"))
    return PrefixTrie(_with_subtree_sums(nodes).drop("parent", "part", "top"), members.where("after = 0").select(*_KEY, "conv_id"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``k1, k2, ends_sha256``: SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    Ids are joined in short runs first; a node's runs are then hashed one after
    another, so that no node's ids are ever held together.
    """
    runs = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / 256).alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select(*_KEY, "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return runs.repartition(*_KEY).sortWithinPartitions(*_KEY, "run").mapInArrow(_digests, "k1 bigint, k2 bigint, ends_sha256 string")


def _members(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and node on its way, the root included: keys of node and parent, and turns ``after`` it.

    A node's key combines the hashes of its turns, each hashed with its depth.
    Long conversations are numbered in bands, so that no task holds a whole one.
    """
    text = F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BAND), F.lit(-(1 << 62))).alias("band"), F.char_length(text).cast("long").alias("chars"),
        *(F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), text).alias(f"x{seed}") for seed in (1, 2)),
    )
    band, earlier = ["conv_id", "band"], Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy(*band).orderBy(F.col("turn").asc_nulls_first(), "x1", "x2")
    sizes = turns.groupBy(band).agg(F.count(F.lit(1)).alias("n")).select(
        *band, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"))
    turns = turns.withColumn("at", F.row_number().over(order)).join(sizes, band).withColumn("depth", F.col("before") + F.col("at"))
    turns = turns.select("conv_id", "band", "depth", "chars", "n_turns", *(F.xxhash64(f"x{k}", "depth").alias(f"x{k}") for k in (1, 2)))
    starts = turns.groupBy(band).agg(*(F.bit_xor(f"x{k}").alias(f"x{k}") for k in (1, 2)))
    starts = starts.select(*band, *(F.coalesce(F.bit_xor(f"x{k}").over(earlier), F.lit(0)).alias(f"s{k}") for k in (1, 2)))
    so_far = Window.partitionBy(*band).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    key = lambda k: F.bit_xor(f"x{k}").over(so_far).bitwiseXOR(F.col(f"s{k}"))
    walked = turns.join(starts, band).select("*", key(1).alias("k1"), key(2).alias("k2")).select(
        "conv_id", "depth", "chars", (F.col("n_turns") - F.col("depth")).alias("after"), *_KEY,
        F.col("k1").bitwiseXOR(F.col("x1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("x2")).alias("p2"),
    )
    lengths = sizes.select("conv_id", "n_turns")
    if conversations is not None:
        lengths = lengths.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("n_turns")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = lengths.groupBy("conv_id").agg(F.max("n_turns").alias("after")).select(
        "conv_id", zero.alias("depth"), zero.alias("chars"), "after", zero.alias("k1"), zero.alias("k2"), none.alias("p1"), none.alias("p2"))
    return storage.write_table(walked.unionByName(roots), storage.fresh_dir(turns.sparkSession, "trie-members"))


def _with_subtree_sums(nodes: DataFrame) -> DataFrame:
    """Replace the values of every node by the sums over its subtree."""
    spark = nodes.sparkSession
    total = [F.sum(c).alias(f"_{c}") for c in _SUMMED]

    def with_hanging(rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Add the totals of ``parts`` to the nodes from which they hang."""
        hanging = parts.groupBy(F.col("parent").alias("k1")).agg(*total)
        added = {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in _SUMMED}
        return rows.join(hanging, "k1", "left").withColumns(added).select(rows.columns)

    low = storage.write_table(_decomposed(nodes.where("part = 0")), storage.fresh_dir(spark, "trie-low"))
    high = with_hanging(nodes.where("part > 0"), low.where("k1 = top"))
    high = storage.write_table(high, storage.fresh_dir(spark, "trie-high"))
    # Each chain becomes one node of a smaller tree.
    chains = high.groupBy(F.col("top").alias("k1")).agg(F.min("depth").alias("depth"), F.min_by("parent", "depth").alias("hangs_from"), *total)
    chains = chains.join(high.select(F.col("k1").alias("hangs_from"), F.col("top").alias("parent")), "hangs_from", "left")
    chains = _decomposed(chains.select("k1", "depth", "parent", "hangs_from", F.lit(0).cast("long").alias("top"), *(F.col(f"_{c}").alias(c) for c in _SUMMED)))
    chains = storage.write_table(chains, storage.fresh_dir(spark, "trie-chains"))
    high = with_hanging(high, chains.drop("parent").withColumnRenamed("hangs_from", "parent"))
    return low.unionByName(_decomposed(high))


def _decomposed(forest: DataFrame) -> DataFrame:
    """Subtree sums within the components that ``top`` names; ``k1`` and ``parent`` are keys of nodes."""
    return forest.repartition("top").sortWithinPartitions("top").mapInArrow(_component_sums, forest.schema)


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def summed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by("depth").combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        keys, parents = column("k1"), rows.column("parent").fill_null(0).to_numpy()
        order = np.argsort(keys, kind="stable")
        at = order[np.minimum(np.searchsorted(keys[order], parents), len(keys) - 1)]
        inside = (keys[at] == parents) & rows.column("parent").is_valid().to_numpy() & (column("top")[at] == column("top"))
        sums = subtree_sums(np.where(inside, at, -1), np.stack([column(c) for c in _SUMMED], 1))
        for i, c in enumerate(_SUMMED):
            rows = rows.set_column(rows.column_names.index(c), c, pa.array(sums[:, i]))
        return rows.to_batches()[0]

    for batch in batches:
        while len(batch):
            cut = len(batch)
            if sum(map(len, held)) >= BATCH_NODES:  # go on only to the end of the component
                other = np.flatnonzero(batch.column("top").to_numpy() != held[-1].column("top")[-1].as_py())
                cut = int(other[0]) if len(other) else cut
            held.append(batch.slice(0, cut))
            if cut < len(batch):
                yield summed()
                held.clear()
            batch = batch.slice(cut)
    if held:
        yield summed()


def subtree_sums(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Column sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parent`` has the place of each node's parent, which comes before it, or -1.
    """
    n = len(parent)
    size = np.ones(n, np.int64)
    for v in range(n - 1, 0, -1):
        if parent[v] >= 0:
            size[parent[v]] += size[v]
    sums, nodes, top = np.zeros_like(values), np.arange(n), _tops(parent, np.ones(n, bool))
    left, total = np.ones(n, bool), _totals(top, nodes, values)
    while len(nodes):
        # The nodes that hold half of a component form a path from its top; the centroid is the last.
        half = nodes[2 * size[nodes] >= size[top[nodes]]]
        centre = np.full(n, -1)
        centre[top[half]] = half
        tops = nodes[top[nodes] == nodes]
        centre = centre[tops]
        left[centre] = False
        nodes = nodes[left[nodes]]
        new_top = _tops(parent, left)
        new_total = _totals(new_top, nodes, values)
        split = centre != tops
        below = total[tops] - np.where(split[:, None], new_total[tops], 0)
        sums[centre] += below

        at, end, below, lost = parent[centre[split]], tops[split], below[split], size[centre[split]]
        while len(at):
            sums[at] += below
            size[at] -= lost
            on = at != end
            at, end, below, lost = parent[at[on]], end[on], below[on], lost[on]
        top, total = new_top, new_total
    return sums


def _tops(parent: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The top of each node's component once only the nodes in ``left`` stand."""
    nodes = np.arange(len(parent))
    top = np.where(left & (parent >= 0) & left[parent], parent, nodes)
    while (top[top] != top).any():
        top = top[top]
    return top


def _totals(top: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.zeros_like(values)
    np.add.at(total, top[nodes], values[nodes])
    return total


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    names = ["k1", "k2", "ends_sha256"]
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids"))):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], names)
