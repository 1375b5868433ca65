"""Backbone, betweenness and aliases against plain-Python versions on made-up networks."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from mailnet.operators import graph as G
from mailnet.operators.aliases import alias_groups
from mailnet.operators.history import edge_history, edges_as_of
from mailnet.plans.reports import archive_edges
from helpers import utc


@pytest.fixture(scope="module", params=["random", "archive"])
def graph(request, spark, sf001):
    rng = random.Random(8)
    if request.param == "archive":
        edges = G.checkpoint(archive_edges(spark, sf001))
    else:
        pairs = {(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(60)} | {("x", "y"), ("y", "x"), ("y", "z"), ("loop", "loop")}
        edges = spark.createDataFrame([(a, b, rng.randint(1, 3)) for a, b in sorted(pairs)], "src string, dst string, weight long")
    return edges, [tuple(r) for r in edges.select("src", "dst", "weight").collect()]


def test_backbone_is_the_heaviest_forest(graph):
    edges, rows = graph
    weight = defaultdict(int)
    for a, b, w in rows:
        if a != b:
            weight[min(a, b), max(a, b)] += w
    root, want = {n: n for pair in weight for n in pair}, set()
    for (a, b), w in sorted(weight.items(), key=lambda t: (-t[1], t[0])):
        if root[a] != root[b]:
            want.add((a, b, w))
            root = {n: root[a] if r == root[b] else r for n, r in root.items()}
    found = [tuple(r) for r in G.contact_backbone(edges).collect()]
    assert len(found) == len(want) and set(found) == want


def exact_betweenness(rows) -> dict:
    after = defaultdict(set)
    for a, b, _ in rows:
        if a != b:
            after[a].add(b)
    nodes = {n for a, b, _ in rows for n in (a, b)}
    score = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        hops, paths, order, todo = {s: 0}, defaultdict(float, {s: 1.0}), [], deque([s])
        while todo:
            order.append(u := todo.popleft())
            for v in after[u]:
                if v not in hops:
                    hops[v] = hops[u] + 1
                    todo.append(v)
                if hops[v] == hops[u] + 1:
                    paths[v] += paths[u]
        share = defaultdict(float)
        for u in reversed(order):
            share[u] = sum(paths[u] / paths[v] * (1 + share[v]) for v in after[u] if hops[v] == hops[u] + 1)
            if u != s:
                score[u] += share[u]
    return {v: x / (len(nodes) - 1) / (len(nodes) - 2) for v, x in score.items()}


def test_betweenness(graph):
    edges, rows = graph
    want = exact_betweenness(rows)
    assert {r["node"]: r["score_est"] for r in G.approx_betweenness(edges).collect()} == pytest.approx(want)
    if len(rows) > 100:
        return
    assert {r["node"]: r["score_est"] for r in G.approx_betweenness(edges, batch_sources=15).collect()} == pytest.approx(want)
    early = {r["node"]: r["score_est"] for r in G.approx_betweenness(edges, tolerance=2.0, failure=0.5, batch_sources=15).collect()}
    assert early != pytest.approx(want) and all(early[v] == 0 for v in want if want[v] == 0)


def test_betweenness_from_drawn_paths(spark):
    near = [(f"a{i}", "left", 1) for i in range(9)] + [("left", "right", 1), ("left", "other", 1), ("other", "b0", 1), ("b0", "left", 1)]
    rows = near + [("right", f"b{i}", 1) for i in range(6)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    want = exact_betweenness(rows)
    got = {r["node"]: r["score_est"] for r in G.approx_betweenness(edges, few_nodes=10).collect()}
    assert got.keys() == want.keys() and got != pytest.approx(want)
    assert all(abs(got[v] - want[v]) <= 0.01 and (want[v] or not got[v]) for v in want)


def test_slips_make_aliases(spark):
    # The addresses are made up for this test.
    names = ["anna.lund", "Anna.Lund", "ana.lund", "anna.lnud", "anna.lumd", "anna.lund1", "anna.l", "anna.", "bo", "BO", "ob", "team01",
             "team02", "team10", "teaam01", "tema01", "österberg", "osterberg", "oesterberg", "ann.lunds", "xanna.lund", "annalu", "abcdef", "abcdfe1", "abcdfe"]
    names += [f"user{k:03}x" for k in range(40)]
    nodes = [f"{n}@example.com" for n in names] + ["bo@mail.example.com", "solo@example.com"]

    def alike(a: str, b: str) -> bool:
        a, b = sorted((x.split("@")[0].lower() for x in (a, b)), key=len)
        if a == b:
            return True
        if len(a) < 6 or len(b) - len(a) > 1:
            return False
        if len(b) > len(a):
            return any(b[:i] + b[i + 1 :] == a and b[i] not in "0123456789" for i in range(len(b)))
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return (len(differ) == 1 or swapped) and not any(x[i] in "0123456789" for i in differ for x in (a, b))

    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a != b and alike(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    want = {n: g for n, g in group.items() if list(group.values()).count(g) > 1}
    got = alias_groups(spark.createDataFrame([(n,) for n in nodes], "node string")).collect()
    assert len(got) == len(want) and {r["node"]: r["alias_group"] for r in got} == want


def test_the_network_as_it_was_known(spark):
    rows = [("a", "b", utc(2001, 1, day % 28 + 1), utc(2001 + day // 300, day % 12 + 1, day % 5 + 1)) for day in range(400)]
    rows += [("b", "a", utc(2001, 1, 1), utc(2003, 1, 1))]
    history = edge_history(spark.createDataFrame(rows, "src string, dst string, sent_at timestamp, known_at timestamp"))
    for at in (utc(2000, 1, 1), utc(2001, 1, 1), utc(2001, 6, 3), utc(2002, 12, 31), utc(2004, 1, 1)):
        want = defaultdict(int)
        for src, dst, _, known in rows:
            want[src, dst] += known <= at
        assert {(r["src"], r["dst"]): r["weight"] for r in edges_as_of(history, at).collect()} == {k: n for k, n in want.items() if n}


def test_measures_of_an_empty_network(spark):
    nothing = spark.createDataFrame([], "src string, dst string, weight long")
    assert G.contact_backbone(nothing).collect() == G.approx_betweenness(nothing).collect() == alias_groups(G.nodes_of(nothing)).collect() == []
