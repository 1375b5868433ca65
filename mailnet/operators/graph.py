"""Graph algorithms over the weighted network, as iterated DataFrame jobs.

Each algorithm repeats joins and aggregations until a fixpoint. Every round
is cut from its lineage with a reliable checkpoint into the shared checkpoint
folder, so a lost executor costs at most one round and plans never grow with
the number of rounds. Joins are keyed by node; a node that holds a large
share of the edges makes one join key heavy, which adaptive execution's skew
handling splits. Spark decides from its size whether per-node state is
broadcast.

Nodes are addresses and compare by code point, as Spark compares strings.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import count
from math import ceil, log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailnet import storage


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    storage.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _Rounds:
    """Rounds of one loop, each written once to the shared checkpoint folder.

    One write job per round is cheaper than an RDD checkpoint, and like it
    the result survives executor loss and starts a new lineage. Only the
    last three rounds are kept; older folders, made by this loop, are
    removed.
    """

    def __init__(self, spark, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def keep(self, df: DataFrame) -> DataFrame:
        path = storage.fresh_dir(self.spark, f"graph-{self.name}")
        stored = storage.write_table(df, path)
        self.paths.append(path)
        while len(self.paths) > 3:
            storage.remove_own(self.spark, self.paths.pop(0))
        return stored


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every distinct end of an edge, as ``node``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """The simple undirected graph as ``hi, lo`` pairs with ``hi > lo``."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()


# ---------------------------------------------------------------- components

def _large_star(pairs: DataFrame) -> DataFrame:
    # m(u): the smallest of u and its neighbours; neighbours below u are the
    # ``lo`` of pairs whose ``hi`` is u. Every neighbour above u is linked to
    # m(u).
    smallest = pairs.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    linked = pairs.join(smallest, pairs["lo"] == smallest["u"], "left")
    target = F.least(F.col("lo"), F.coalesce(F.col("m"), F.col("lo")))
    return linked.select(F.col("hi"), target.alias("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    # For each u with smaller neighbours N, link u and every v in N to
    # m = min(N); self links are dropped.
    smallest = pairs.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    linked = pairs.join(smallest, pairs["hi"] == smallest["u"])
    moved = linked.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = smallest.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _same_pairs(a: DataFrame, b: DataFrame) -> bool:
    diff = a.join(b.withColumn("_b", F.lit(True)), ["hi", "lo"], "full_outer").where(
        F.col("_b").isNull() | F.col("_a").isNull()
    )
    return diff.limit(1).count() == 0


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each node's weak component.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) until the pairs
    stop changing; the pairs then form one star per component, centred on
    its smallest node.
    """
    rounds = _Rounds(edges.sparkSession, "components")
    pairs = rounds.keep(undirected_pairs(edges))
    while True:
        previous, pairs = pairs, rounds.keep(_small_star(_large_star(pairs)))
        if _same_pairs(previous.withColumn("_a", F.lit(True)), pairs):
            break
    labels = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    )
    return labels.groupBy("node").agg(F.min("component").alias("component"))


def _propagate_min(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Fixpoint of ``label(v) = min(label(v), label(u) for u -> v)``.

    ``edges`` has ``src, dst``; ``labels`` has ``node, label``.
    """
    rounds = _Rounds(edges.sparkSession, "colours")
    while True:
        sent = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("offer"))
        nxt = labels.join(sent, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce(F.col("offer") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        nxt = rounds.keep(nxt)
        labels = nxt.drop("_changed")
        if nxt.where("_changed").isEmpty():
            return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each node's strong component.

    Forward-backward colouring: nodes with no remaining in- or out-edge are
    components of their own and are trimmed. Each remaining node is coloured
    with the smallest node that reaches it; a node whose colour is itself is
    a root, and the nodes of its colour that reach it backwards form its
    component, whose smallest node is the root. Found components are removed
    and the rest is coloured again.
    """
    arcs = checkpoint(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    remaining = checkpoint(nodes_of(edges))
    found: list[DataFrame] = []
    while not remaining.isEmpty():
        has_out = arcs.select(F.col("src").alias("node")).distinct()
        has_in = arcs.select(F.col("dst").alias("node")).distinct()
        cycling = remaining.join(has_out, "node", "left_semi").join(has_in, "node", "left_semi")
        cycling = checkpoint(cycling)
        trimmed = remaining.join(cycling, "node", "left_anti")
        found.append(checkpoint(trimmed.select("node", F.col("node").alias("component"))))
        if cycling.isEmpty():
            break
        arcs = checkpoint(
            arcs.join(cycling.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(cycling.withColumnRenamed("node", "dst"), "dst", "left_semi")
            .select("src", "dst")
        )
        colours = _propagate_min(arcs, cycling.select("node", F.col("node").alias("label")))
        coloured = arcs.join(colours.select(F.col("node").alias("src"), F.col("label").alias("cs")), "src").join(
            colours.select(F.col("node").alias("dst"), F.col("label").alias("cd")), "dst"
        ).where(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("colour"))
        coloured = checkpoint(coloured)
        rounds = _Rounds(edges.sparkSession, "backward")
        roots = colours.where(F.col("node") == F.col("label")).select("node", F.col("label").alias("colour"))
        reached = frontier = rounds.keep(roots)
        while True:
            step = coloured.join(frontier.select(F.col("node").alias("dst"), "colour"), ["dst", "colour"]).select(
                F.col("src").alias("node"), "colour"
            ).distinct()
            frontier = rounds.keep(step.join(reached.select("node"), "node", "left_anti"))
            if frontier.isEmpty():
                break
            reached = rounds.keep(reached.unionByName(frontier))
        found.append(reached.select("node", F.col("colour").alias("component")))
        remaining = checkpoint(cycling.join(reached, "node", "left_anti"))
        arcs = checkpoint(
            arcs.join(remaining.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(remaining.withColumnRenamed("node", "dst"), "dst", "left_semi")
        )
    result = edges.sparkSession.createDataFrame([], "node string, component string")
    for part in found:
        result = result.unionByName(part)
    return result


# ------------------------------------------------------------------- ranking

def _l1_change(a: DataFrame, b: DataFrame, column: str) -> float:
    joined = a.select("node", F.col(column).alias("_a")).join(
        b.select("node", F.col(column).alias("_b")), "node", "full_outer"
    )
    return joined.agg(F.sum(F.abs(F.coalesce("_a", F.lit(0.0)) - F.coalesce("_b", F.lit(0.0))))).first()[0] or 0.0


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """``node, rank``: stationary weighted PageRank, summing to 1.

    A walk leaves ``u`` along ``u -> v`` with probability
    ``weight / out_degree(u)``; nodes without out-edges jump to every node
    uniformly, as the random jump does. Because both spread mass uniformly,
    the ranks are the normalised solution of
    ``x = (1 - damping) / N + damping * P^T x`` with the rows of nodes
    without out-edges left empty (Del Corso, Gulli and Romani, "Fast
    PageRank computation via a sparse linear system", 2005). Iterating that
    system needs no global sum per round; one normalisation at the end
    suffices. Iterates until ``x`` moves less than ``tol`` in L1 norm.
    """
    spark = edges.sparkSession
    nodes = checkpoint(nodes_of(edges))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = checkpoint(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    base = (1.0 - damping) / n
    rounds = _Rounds(spark, "pagerank")
    x = rounds.keep(nodes.select("node", F.lit(base).alias("x")))
    previous = x
    nodes_b = nodes
    for i in count(1):
        xs = x.withColumnRenamed("node", "src")
        contrib = moves.join(xs, "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("p") * F.col("x")).alias("c")
        )
        nxt = nodes_b.join(contrib, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        )
        # Two rounds share one write: the odd round is only broadcast into
        # the even one, which computes it once, so the plan never grows.
        if i % 2 == 0:
            nxt = rounds.keep(nxt)
            if i % check_every == 0 and _l1_change(previous, nxt, "x") < tol:
                x = nxt
                break
        previous = x
        x = nxt
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def hits_scores(edges: DataFrame, tol: float = 1e-11, check_every: int = 10) -> DataFrame:
    """``node, hub, authority``: the limits of weighted HITS scores, each summing to 1.

    From hub 1 everywhere, authority is the weighted sum of the hubs pointing
    in and hub the weighted sum of the authorities pointed to. Parts of the
    network that share no authority do not influence each other, so each is
    scaled by itself until its hubs move less than ``tol``. In the limit only
    the fastest growing parts keep a score; two nearly equal parts are thus
    told apart without waiting for one to fade.
    """
    spark = edges.sparkSession
    nodes = checkpoint(nodes_of(edges))
    arcs = edges.select("src", "dst", F.col("weight").cast("double").alias("w")).where("w > 0")
    sides = arcs.select(F.concat(F.lit("h "), "src").alias("src"), F.concat(F.lit("a "), "dst").alias("dst"))
    parts = weakly_connected_components(sides).where(F.col("node").startswith("h "))
    parts = parts.select(F.substring("node", 3, 1 << 30).alias("src"), F.col("component").alias("part"))
    arcs = checkpoint(arcs.join(parts, "src"))
    if arcs.isEmpty():
        return nodes.select("node", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))
    hubs = _Rounds(spark, "hits-hub")

    def authorities(hub: DataFrame) -> DataFrame:
        return arcs.join(hub.select(F.col("node").alias("src"), "hub"), "src").groupBy("dst").agg(
            F.sum(F.col("w") * F.col("hub")).alias("authority"))

    def scaled(raw: DataFrame) -> DataFrame:
        growth = raw.groupBy("part").agg(F.sum("hub").alias("growth"))
        return raw.join(growth, "part").select("node", "part", (F.col("hub") / F.col("growth")).alias("hub"), "growth")

    hub = hubs.keep(scaled(arcs.select(F.col("src").alias("node"), "part", F.lit(1.0).alias("hub")).distinct()))
    for i in count(1):
        raw = arcs.join(authorities(hub), "dst").groupBy(F.col("src").alias("node"), "part").agg(
            F.sum(F.col("w") * F.col("authority")).alias("hub"))
        previous, hub = hub, hubs.keep(scaled(raw))
        if i % check_every == 0 and _l1_change(previous, hub, "hub") < tol:
            break
    # What a part keeps of the start is the start's projection on its limit.
    kept = hub.groupBy("part").agg(F.max("growth").alias("growth"), (1 / F.sum(F.col("hub") * F.col("hub"))).alias("share"))
    fastest = kept.agg(F.max("growth")).first()[0]
    kept = kept.where(F.col("growth") >= fastest * (1 - 1e-9)).select("part", "share")
    hub = checkpoint(hub.join(kept, "part").select("node", (F.col("hub") * F.col("share")).alias("hub")))
    authority = checkpoint(authorities(hub).withColumnRenamed("dst", "node"))
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    return nodes.join(hub, "node", "left").join(authority, "node", "left").select(
        "node", (F.coalesce("hub", F.lit(0.0)) / total(hub, "hub")).alias("hub"),
        (F.coalesce("authority", F.lit(0.0)) / total(authority, "authority")).alias("authority"),
    )


# ---------------------------------------------------------------- distances

def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """``node, hops``: least number of directed edges from ``source``.

    Breadth-first search by frontier: each round follows the frontier's
    out-edges and keeps the nodes not reached before.
    """
    arcs = checkpoint(edges.select("src", "dst").distinct())
    rounds = _Rounds(edges.sparkSession, "hops")
    start = nodes_of(edges).where(F.col("node") == F.lit(source))
    reached = frontier = rounds.keep(start.select("node", F.lit(0).cast("long").alias("hops")))
    for k in count(1):
        step = arcs.join(frontier.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node")).distinct()
        new = step.join(reached.select("node"), "node", "left_anti")
        frontier = rounds.keep(new.select("node", F.lit(k).cast("long").alias("hops")))
        if frontier.isEmpty():
            return reached
        reached = rounds.keep(reached.unionByName(frontier))


# Targets that share a row of the search below: 64 bits in each of its words.
_WORDS = 16


def hop_distribution(edges: DataFrame, tolerance: float = 0.05, targets: int = 4_096) -> DataFrame:
    """``hops, n_pairs_est``: ordered pairs of nodes at most that many edges apart.

    All sources that lead to a random set of target nodes are found by exact
    search, and stand for those that lead to any node. Direct pairs are counted. A
    network of up to ``targets`` nodes is searched in full, so its result is
    exact. In a larger one, targets are added until ``tolerance``, relative, is
    five standard errors for every number of hops. How many that takes depends
    on how unevenly nodes are reached, not on the size of the network.
    """
    spark = edges.sparkSession
    numbers = checkpoint(numbered(nodes_of(edges), F.xxhash64("node"), "node"))
    n, done = numbers.count(), 0
    arcs = checkpoint(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().join(
        numbers.select(F.col("node").alias("src"), "id"), "src").join(
        numbers.select(F.col("node").alias("dst"), F.col("id").alias("next")), "dst").select("id", "next"))
    direct, found = arcs.count(), []
    pairs, errors = [float(direct)] if direct else [], []
    while direct and done < n and (not done or any(5 * e > tolerance * p for e, p in zip(errors, pairs[1:]))):
        upto = min(n, max(-(-targets // 64) * 64, 2 * done))
        found.append(_sources_by_hop(arcs, numbers.where(F.col("id").between(done, upto - 1)).select("id")))
        done = upto
        pairs, errors, reached = pairs[:1], [], Counter()
        for hop in range(1, max(map(len, found))):
            for search in found:
                reached.update(search[hop] if hop < len(search) else {})
            total, words = sum(reached.values()), -(-done // 64)
            spread = sum(r * r for r in reached.values()) - total**2 / words
            pairs.append(direct + total * n / done)
            errors.append(n / done * sqrt(max(spread, 0) * words / max(words - 1, 1) * (1 - done / n)))
    return spark.createDataFrame(list(enumerate(pairs, 1)), "hops long, n_pairs_est double")


def _sources_by_hop(arcs: DataFrame, targets: DataFrame) -> list[dict[tuple[int, int], int]]:
    """For 1, 2, ... hops, how many pairs of a source and a target are that far apart, by word of 64 targets.

    ``arcs`` lead from ``id`` to ``next``. Each node keeps one bit per target that it
    leads to, and passes on to the nodes before it only the bits that are new.
    """
    rounds, words = _Rounds(arcs.sparkSession, "reach"), range(_WORDS)
    own = F.expr("shiftleft(1L, cast(id % 64 as int))")
    bits = [F.when(F.floor(F.col("id") / 64) % _WORDS == k, own).otherwise(F.lit(0).cast("long")) for k in words]
    part = F.floor(F.col("id") / (64 * _WORDS)).alias("part")
    reach = rounds.keep(targets.select("id", part, *[b.alias(f"new{k}") for k, b in enumerate(bits)], *[b.alias(f"all{k}") for k, b in enumerate(bits)]))
    found = []
    while True:
        news = reach.where(reduce(Column.__or__, [F.col(f"new{k}") != 0 for k in words]))
        met = arcs.join(news.select(F.col("id").alias("next"), "part", *[f"new{k}" for k in words]), "next").groupBy("id", "part").agg(
            *[F.bit_or(f"new{k}").alias(f"met{k}") for k in words])
        bit = lambda name: F.coalesce(name, F.lit(0))
        reach = rounds.keep(met.join(reach, ["id", "part"], "full").select(
            "id", "part",
            *[bit(f"met{k}").bitwiseAND(F.bitwise_not(bit(f"all{k}"))).alias(f"new{k}") for k in words],
            *[bit(f"met{k}").bitwiseOR(bit(f"all{k}")).alias(f"all{k}") for k in words]))
        sums = reach.groupBy("part").agg(*[F.sum(F.bit_count(f"new{k}")).alias(f"n{k}") for k in words]).collect()  # a row per 1,024 targets
        found.append({(r["part"], k): r[f"n{k}"] for r in sums for k in words if r[f"n{k}"]})
        if not found[-1]:
            return found[:-1]


def earliest_arrivals(transmissions: DataFrame, source: str, start: Column, end: Column) -> DataFrame:
    """``node, arrived_at``: when information that ``source`` holds from ``start`` on can first have come by mail.

    Only transmissions from ``start`` to ``end`` count. The source passes the
    information on with each of its own, every other node only with those sent
    after its arrival, not in the same second. Each round follows the nodes
    whose arrival became earlier. A source that sends nothing gives no rows.
    """
    sent = checkpoint(transmissions.where(F.col("sent_at").between(start, end)))
    arcs = sent.where((F.col("src") != source) & (F.col("dst") != source))
    first = sent.where((F.col("src") == source) & (F.col("dst") != source))
    rounds = _Rounds(transmissions.sparkSession, "arrivals")
    reached = earlier = rounds.keep(first.groupBy(F.col("dst").alias("node")).agg(F.min("sent_at").alias("arrived_at")))
    while not earlier.isEmpty():
        passed = arcs.join(earlier.select(F.col("node").alias("src"), "arrived_at"), "src").where("sent_at > arrived_at")
        offers = passed.groupBy(F.col("dst").alias("node")).agg(F.min("sent_at").alias("offer"))
        better = offers.join(reached, "node", "left").where("arrived_at is null or offer < arrived_at")
        earlier = rounds.keep(better.select("node", F.col("offer").alias("arrived_at")))
        reached = rounds.keep(reached.unionByName(earlier).groupBy("node").agg(F.min("arrived_at").alias("arrived_at")))
    origin = first.select(F.col("src").alias("node"), start.alias("arrived_at")).distinct()
    return origin.unionByName(reached)


# --------------------------------------------------------------------- cores

def core_numbers(edges: DataFrame) -> DataFrame:
    """``node, core``: core number in the simple undirected graph.

    Starts from each node's degree and repeatedly replaces it with the
    h-index of its neighbours' values, which converges to the core number
    (Lü et al., "The H-index of a network node and its relation to degree
    and coreness", 2016). The h-index is taken from a per-node histogram of
    neighbour values, combined map-side, so a node's neighbours are never
    listed in one place.
    """
    pairs = undirected_pairs(edges)
    adj = checkpoint(pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    rounds = _Rounds(edges.sparkSession, "cores")
    core = rounds.keep(adj.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    while True:
        values = adj.join(core.select(F.col("node").alias("v"), F.col("core").alias("c")), "v")
        hist = values.groupBy("u", "c").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("u").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = hist.select("u", F.least("c", F.sum("k").over(w)).alias("h")).groupBy(
            F.col("u").alias("node")).agg(F.max("h").alias("h"))
        nxt = core.join(h, "node").select(
            "node", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("_changed"))
        nxt = rounds.keep(nxt)
        core = nxt.drop("_changed")
        if nxt.where("_changed").isEmpty():
            return core


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``node, triangles``: triangles of the simple undirected graph at each node.

    Nodes are numbered in order of degree, and edges run from the lower to the
    higher number, which bounds every node's out-neighbours by the square root
    of twice the number of edges. Each triangle is then found once, as two
    out-edges ``a -> b`` and ``a -> c`` with ``b < c`` closed by ``b -> c``.
    """
    pairs = checkpoint(undirected_pairs(edges))
    degree = pairs.select(F.explode(F.array("hi", "lo")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("d"))
    numbers = checkpoint(degree.orderBy("d", "node").select("node", F.monotonically_increasing_id().alias("id")))
    numbered = pairs.join(numbers.select(F.col("node").alias("hi"), F.col("id").alias("h")), "hi").join(
        numbers.select(F.col("node").alias("lo"), F.col("id").alias("l")), "lo")
    oriented = checkpoint(numbered.select(F.least("h", "l").alias("a"), F.greatest("h", "l").alias("b")))
    pairs_of_a = oriented.join(oriented.select("a", F.col("b").alias("c")), "a").where(F.col("b") < F.col("c"))
    closing = oriented.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triangles = pairs_of_a.join(closing, ["b", "c"], "left_semi")
    per_node = triangles.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return nodes_of(edges).join(numbers.join(per_node, "id"), "node", "left").select(
        "node", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))


# --------------------------------------------------------------- communities

def label_propagation(edges: DataFrame) -> DataFrame:
    """``node, community``: communities by weighted label propagation.

    Mail both ways counts towards one undirected weight. Every node starts
    with its own label. A node wants the label with the largest total weight
    among its neighbours (the smallest on ties) if that is more than its own
    label has, and takes it unless neighbours that also want to move and come
    first in this round's random order could undo the gain. The weight inside
    communities then grows with every move, so the rounds end by themselves,
    and a busy address does not keep all its contacts waiting.
    """
    sym = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    adj = checkpoint(sym.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("w")))
    labels = checkpoint(nodes_of(edges).select("node", F.col("node").alias("label")))
    rounds = _Rounds(edges.sparkSession, "communities")
    for i in count(1):
        offers = adj.join(labels.select(F.col("node").alias("dst"), "label"), "dst").groupBy(
            F.col("src").alias("node"), F.col("label").alias("offer")).agg(F.sum("w").alias("score"))
        best = offers.join(labels, "node").groupBy("node").agg(
            F.min_by("offer", F.struct((-F.col("score")).alias("s"), "offer")).alias("best"), F.max("score").alias("most"),
            F.coalesce(F.max(F.when(F.col("offer") == F.col("label"), F.col("score"))), F.lit(0)).alias("own"), F.min("label").alias("label"))
        movers = rounds.keep(best.where("most > own").select(
            "node", "label", "best", (F.col("most") - F.col("own")).alias("gain"), F.xxhash64("node", F.lit(i)).alias("turn")))
        if movers.isEmpty():
            return labels.select("node", F.col("label").alias("community"))
        first = movers.select(F.col("node").alias("dst"), F.col("turn").alias("other"), F.col("label").alias("left"), F.col("best").alias("joined"))
        before = adj.join(movers.withColumnRenamed("node", "src"), "src").join(first, "dst").where(
            F.struct("other", "dst") > F.struct("turn", "src"))
        # A neighbour costs its weight if it leaves the wanted label, and again if it joins the present one.
        undone = F.col("w") * ((F.col("left") == F.col("best")).cast("int") + (F.col("joined") == F.col("label")).cast("int"))
        waiting = before.groupBy(F.col("src").alias("node"), "gain").agg(F.sum(undone).alias("undone")).where("undone >= gain").select("node")
        moved = movers.join(waiting, "node", "left_anti").select("node", "best")
        labels = rounds.keep(labels.join(moved, "node", "left").select("node", F.coalesce("best", "label").alias("label")))


# ------------------------------------------------------------------ backbone

def contact_backbone(edges: DataFrame) -> DataFrame:
    """``a, b, weight``: the strongest ties that connect all that is connected, without a cycle.

    A tie's weight is that of its edges both ways, and ``a < b``. Of equally
    heavy ties the one with the smaller ends ranks higher, so there is exactly
    one such forest. Each round picks the highest tie that leaves every
    component found so far and merges what these join (Borůvka's method), so
    the number of components at least halves.
    """
    ties = edges.where(F.col("src") != F.col("dst")).groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum("weight").alias("weight"))
    rounds = _Rounds(edges.sparkSession, "backbone")
    rank = F.struct((-F.col("weight")).alias("order"), "a", "b", "from", "to")
    left = rounds.keep(ties.select("*", F.col("a").alias("from"), F.col("b").alias("to")))
    backbone = left.select("a", "b", "weight").limit(0)
    while not left.isEmpty():
        best = left.select(F.explode(F.array("from", "to")).alias("part"), rank.alias("tie")).groupBy("part").agg(F.min("tie").alias("tie"))
        picked = checkpoint(best.select("tie.*").distinct())
        backbone = backbone.unionByName(picked.select("a", "b", (-F.col("order")).alias("weight")))
        merged = checkpoint(weakly_connected_components(picked.select(F.col("from").alias("src"), F.col("to").alias("dst"))))
        moved = left.join(merged.select(F.col("node").alias("from"), F.col("component").alias("f")), "from").join(
            merged.select(F.col("node").alias("to"), F.col("component").alias("t")), "to").where("f != t")
        # Of the ties between two components only the highest can still be picked.
        ends = moved.select("a", "b", "weight", F.least("f", "t").alias("from"), F.greatest("f", "t").alias("to"))
        left = rounds.keep(ends.groupBy("from", "to").agg(F.min(rank).alias("tie")).select(
            "tie.a", "tie.b", (-F.col("tie.order")).alias("weight"), "from", "to"))
    return backbone


# --------------------------------------------------------------- betweenness

def approx_betweenness(
    edges: DataFrame, tolerance: float = 0.01, failure: float = 1e-3, batch_sources: int = 1_000, seed: int = 7,
    few_nodes: int = 2_000,
) -> DataFrame:
    """``node, score_est``: the share of shortest paths that run through each node, between 0 and 1.

    In a network of up to ``few_nodes`` nodes, shortest paths are counted
    outwards from random sources, and the share of them that each node carries
    is added up on the way back (Brandes, "A Faster Algorithm for Betweenness
    Centrality", 2001). Sources are taken in random batches of about
    ``batch_sources`` until every score is within ``tolerance`` of the exact one,
    but for a chance of ``failure`` (an empirical Bernstein bound), or until all
    are done and the scores are exact.

    In a larger network, one shortest path is drawn for each of many random
    pairs of nodes (Riondato and Kornaropoulos, "Fast Approximation of
    Betweenness Centrality through Sampling", 2016). Hoeffding's inequality gives
    the number of pairs for the same ``tolerance`` and ``failure``; it hardly
    grows with the network. A score that is 0 is estimated as 0.
    """
    spark = edges.sparkSession
    nodes = checkpoint(nodes_of(edges))
    n = nodes.count()
    if n < 3:
        return nodes.select("node", F.lit(0.0).alias("score_est"))
    arcs = checkpoint(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    if n > few_nodes:
        pairs = ceil(log(2 * n / failure) / 2 / tolerance**2)
        numbers = checkpoint(numbered(nodes))
        drawn = _drawn_paths(_links(arcs, numbers), n, pairs, seed)
        score = F.coalesce("drawn", F.lit(0)) / pairs * n / (n - 2)
        return numbers.join(drawn, "id", "left").select("node", score.alias("score_est"))
    batches = -(-n // batch_sources)
    dealt = nodes.select("node", F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(batches)).alias("batch"))
    rounds, done, sums = _Rounds(spark, "betweenness"), 0, None
    for i in range(batches):
        sources = checkpoint(dealt.where(F.col("batch") == i).select("node"))
        done += sources.count()
        found = _dependencies(arcs, sources, n)
        if sums is not None:
            found = found.unionByName(sums).groupBy("node").agg(F.sum("total").alias("total"), F.sum("squares").alias("squares"))
        sums = rounds.keep(found)
        if done < n and done and sums.select(F.max(_bernstein(done, failure / n / (i + 1) / (i + 2)))).first()[0] <= tolerance:
            break
    score = F.coalesce("total", F.lit(0.0)) / done * n / (n - 1)
    return nodes.join(sums, "node", "left").select("node", score.alias("score_est"))


def numbered(nodes: DataFrame, *by: Column | str) -> DataFrame:
    """``node, id``: nodes numbered from 0 without gaps, in order of ``by`` or else of themselves."""
    placed = checkpoint(nodes.orderBy(*by or ["node"]).select("node", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size")).select(  # one row per task
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return placed.withColumn("part", part).join(starts, "part").select(
        "node", (F.col("start") + F.col("at").bitwiseAND(2**33 - 1)).alias("id"))


def _links(arcs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``onward, id, next, ahead``: arcs both ways, with the number of arcs that lead on from ``next``."""
    ends = arcs.join(numbers.select(F.col("node").alias("src"), F.col("id").alias("a")), "src").join(
        numbers.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst")
    both = checkpoint(ends.select(F.inline(F.array(
        F.struct(F.lit(True).alias("onward"), F.col("a").alias("id"), F.col("b").alias("next")),
        F.struct(F.lit(False).alias("onward"), F.col("b").alias("id"), F.col("a").alias("next"))))))
    ahead = both.groupBy("onward", F.col("id").alias("next")).agg(F.count(F.lit(1)).alias("ahead"))
    return checkpoint(both.join(ahead, ["onward", "next"], "left").select(
        "onward", "id", "next", F.coalesce("ahead", F.lit(0)).alias("ahead")))


def _drawn_paths(links: DataFrame, n: int, pairs: int, seed: int) -> DataFrame:
    """``id, drawn``: how many of ``pairs`` random shortest paths run through each node.

    Each pair is searched from both ends, hop by hop, always from the end with
    fewer arcs to follow, until the searches meet. Every node found keeps the
    number of shortest paths to it and, drawn by these numbers, the node before
    it, so each shortest path is equally likely.
    """
    spark, folders = links.sparkSession, []

    def keep(df: DataFrame) -> DataFrame:
        folders.append(storage.fresh_dir(spark, "graph-paths"))
        return storage.write_table(df, folders[-1])

    def draw(weight: Column, *by: str) -> Column:
        """Least for each row with a chance in proportion to its weight."""
        return -F.log((F.pmod(F.xxhash64(*by, F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52) / weight

    dice = lambda salt, sides: F.pmod(F.xxhash64("pair", F.lit(seed), F.lit(salt)), F.lit(sides))
    drawn = spark.range(pairs).select(F.col("id").alias("pair"), dice(1, n).alias("s"), (dice(2, n - 1) + 1).alias("step"))
    ends = keep(drawn.select("pair", F.inline(F.array(
        F.struct(F.lit(True).alias("onward"), F.col("s").alias("id")),
        F.struct(F.lit(False).alias("onward"), ((F.col("s") + F.col("step")) % n).alias("id"))))))
    ahead = links.groupBy("onward", "id").agg(F.count(F.lit(1)).alias("ahead"))
    front = keep(ends.join(ahead, ["onward", "id"]).select(
        "pair", "onward", "id", F.lit(1.0).alias("paths"), F.lit(None).cast("long").alias("before"), "ahead"))
    seen, met = front, ends.select("pair", "id").limit(0)
    while True:
        load = lambda side: F.sum(F.when(F.col("onward") == side, F.col("ahead")))
        turns = front.groupBy("pair").agg(load(True).alias("on"), load(False).alias("back")).where("on > 0 and back > 0")
        front = keep(front.join(turns.select("pair", (F.col("on") <= F.col("back")).alias("turn")), "pair"))
        if front.isEmpty():
            break
        moving, waiting = front.where("onward = turn"), front.where("onward != turn").drop("turn")
        step = moving.drop("ahead").join(links, ["onward", "id"]).groupBy("pair", "onward", "next").agg(
            F.sum("paths").alias("paths"), F.min_by("id", draw(F.col("paths"), "pair", "id", "next")).alias("before"),
            F.first("ahead").alias("ahead")).withColumnRenamed("next", "id")
        grown = keep(step.join(seen.select("pair", "onward", "id"), ["pair", "onward", "id"], "left_anti"))
        seen = seen.unionByName(grown)
        here = grown.join(waiting.select("pair", "id", F.col("paths").alias("others")), ["pair", "id"])
        middle = keep(here.groupBy("pair").agg(F.min_by("id", draw(F.col("paths") * F.col("others"), "pair", "id")).alias("id")))
        met = met.unionByName(middle)
        front = waiting.unionByName(grown).join(middle.select("pair"), "pair", "left_anti")
    trail = keep(met.select("pair", "id", F.explode(F.array(F.lit(True), F.lit(False))).alias("onward")))
    on_path = trail.select("pair", "id")
    while not trail.isEmpty():
        trail = keep(seen.join(trail, ["pair", "onward", "id"]).where("before is not null").select("pair", F.col("before").alias("id"), "onward"))
        on_path = on_path.unionByName(trail.select("pair", "id"))
    inner = on_path.distinct().join(ends, ["pair", "id"], "left_anti")
    result = checkpoint(inner.groupBy("id").agg(F.count(F.lit(1)).alias("drawn")))
    for folder in folders:
        storage.remove_own(spark, folder)
    return result


def _bernstein(samples: int, failure: float) -> Column:
    """How far the mean of values between 0 and 1 may be off, from their ``total`` and ``squares``."""
    spread = F.greatest(F.lit(0.0), F.col("squares") / samples - F.pow(F.col("total") / samples, 2))
    return F.sqrt(2 * spread * log(3 / failure) / samples) + 3 * log(3 / failure) / samples


def _dependencies(arcs: DataFrame, sources: DataFrame, n: int) -> DataFrame:
    """``node, total, squares``: sums over ``sources`` of the share of other nodes that each node leads to."""
    spark, folders = arcs.sparkSession, []

    def keep(df: DataFrame) -> DataFrame:
        folders.append(storage.fresh_dir(spark, "graph-paths"))
        return storage.write_table(df, folders[-1])

    levels = [keep(sources.select(F.col("node").alias("source"), "node", F.lit(1.0).alias("paths")))]
    reached = levels[0].select("source", "node")
    while True:
        step = levels[-1].join(arcs, F.col("node") == F.col("src")).groupBy("source", F.col("dst").alias("node")).agg(F.sum("paths").alias("paths"))
        level = keep(step.join(reached, ["source", "node"], "left_anti"))
        if level.isEmpty():
            break
        levels.append(level)
        reached = reached.unionByName(level.select("source", "node"))
    carried = None
    shares = []
    for level in reversed(levels[1:]):
        share = F.lit(0.0)
        if carried is not None:
            level, share = level.join(carried, ["source", "node"], "left"), F.coalesce(F.col("paths") * F.col("passed"), F.lit(0.0))
        shares.append(keep(level.select("source", "node", "paths", share.alias("share"))))
        carried = shares[-1].join(arcs, F.col("node") == F.col("dst")).groupBy("source", F.col("src").alias("node")).agg(
            F.sum((1 + F.col("share")) / F.col("paths")).alias("passed"))
    total = levels[0].select("node", F.lit(0.0).alias("share"))
    for share in shares:
        total = total.unionByName(share.select("node", "share"))
    part = F.col("share") / (n - 2)
    result = checkpoint(total.groupBy("node").agg(F.sum(part).alias("total"), F.sum(part * part).alias("squares")))
    for folder in folders:
        storage.remove_own(spark, folder)
    return result
