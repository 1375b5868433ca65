"""Reach over time and hops, power-law fits and activity spikes against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, deque
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import naive, utc
from mailnet.functions import columns as C
from mailnet.operators import degrees as D
from mailnet.operators import graph as G
from mailnet.operators import reports as R
from mailnet.plans.archive import REVIEW_END, REVIEW_START
from mailnet.plans.graph import DEFAULT_SOURCE
from mailnet.plans.reports import archive_edges, archive_transmissions

TRANSMISSIONS = "src string, dst string, sent_at timestamp"


def _pairs_within(rows):
    """How many ordered pairs lie within 1, 2, ... hops."""
    out = {}
    for s, d in rows:
        out.setdefault(s, set()).add(d)
    found = Counter()
    for start in {n for row in rows for n in row}:
        dist, todo = {start: 0}, deque([start])
        while todo:
            u = todo.popleft()
            for v in out.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    todo.append(v)
        found.update(h for h in dist.values() if h)
    return [sum(found[k] for k in range(1, h + 1)) for h in range(1, max(found, default=0) + 1)]


@pytest.mark.parametrize("case", ["chain", "archive", "empty"])
def test_hop_distribution(spark, sf001, case):
    if case == "archive":
        edges = G.checkpoint(archive_edges(spark, sf001))
    else:
        chain = [(f"n{i}", f"n{i + 1}", 1) for i in range(6)] + [("n3", "n0", 2), ("N0", "n0", 1)]
        edges = spark.createDataFrame(chain if case == "chain" else [], "src string, dst string, weight long")
    exact = _pairs_within([(r.src, r.dst) for r in edges.collect()])
    got = [(r.hops, r.n_pairs_est) for r in G.hop_distribution(edges).orderBy("hops").collect()]
    assert [h for h, _ in got] == list(range(1, len(got) + 1)) and len(got) <= len(exact)
    assert all(abs(n - e) <= 0.05 * e for (_, n), e in zip(got, exact))
    assert not exact or exact[len(got) - 1] >= 0.99 * exact[-1]


def test_hop_distribution_of_many_nodes(spark):
    """All targets give exact numbers, and some of them give numbers within the tolerance."""
    draw = random.Random(5)
    rows = sorted({(f"n{i}", f"n{int(1_500 * draw.random() ** 2)}") for i in range(1_500) for _ in range(6)} - {(f"n{i}", f"n{i}") for i in range(1_500)})
    edges, exact = spark.createDataFrame(rows, "src string, dst string"), _pairs_within(rows)
    assert [r.n_pairs_est for r in G.hop_distribution(edges).orderBy("hops").collect()] == exact
    got = [r.n_pairs_est for r in G.hop_distribution(edges, targets=1_024).orderBy("hops").collect()]
    assert got == sorted(got) and exact[len(got) - 1] >= 0.99 * exact[-1]
    assert all(abs(n - e) <= 0.05 * e for n, e in zip(got, exact))


def _arrivals(rows, source, start, end):
    """Follow the mail in the order it was sent; one second's arrivals count from the next on."""
    rows = sorted((r for r in rows if start <= r[2] <= end), key=lambda r: r[2])
    if not any(s == source for s, _, _ in rows):
        return {}
    at = {source: start}
    for s, d, t in rows:
        if (s == source or (s in at and at[s] < t)) and d not in at:
            at[d] = t
    return at


@pytest.mark.parametrize("case", ["made", "archive"])
def test_earliest_arrivals(spark, sf001, case):
    start, end, source = REVIEW_START, REVIEW_END, DEFAULT_SOURCE
    if case == "archive":
        sent = G.checkpoint(archive_transmissions(spark, sf001))
    else:  # made up: mail at the bounds, in the same second, too early, and a later shortcut
        source, day = "a", lambda n: start + timedelta(days=n)
        sent = spark.createDataFrame([
            ("a", "b", start), ("b", "c", start), ("b", "d", day(2)), ("d", "e", day(1)), ("d", "e", day(3)), ("a", "e", day(9)),
            ("e", "f", day(3)), ("e", "f", day(4)), ("f", "a", day(5)), ("f", "g", end), ("g", "h", end + timedelta(days=1)), ("A", "i", day(1)),
        ], TRANSMISSIONS)
    rows = [(r.src, r.dst, r.sent_at) for r in sent.collect()]
    expected = _arrivals(rows, source, naive(start), naive(end))
    got = G.earliest_arrivals(sent, source, C.instant(start), C.instant(end)).collect()
    assert len(got) == len(expected) and {r.node: r.arrived_at for r in got} == expected
    assert case == "archive" or set(expected) == set("abdefg")
    assert G.earliest_arrivals(sent, "nobody", C.instant(start), C.instant(end)).collect() == []


def _fit(rows):
    held = sorted((d, n) for d, n in rows if d > 0)
    best = None
    for x, _ in held[:-1]:
        tail = [(d, n) for d, n in held if d >= x]
        total = sum(n for _, n in tail)
        alpha = 1 + total / sum(n * math.log(d / (x - 0.5)) for d, n in tail)
        seen, ks = 0, 0.0
        for d, n in tail:
            seen += n
            ks = max(ks, abs(seen / total - (1 - ((d + 0.5) / (x - 0.5)) ** (1 - alpha))))
        if best is None or ks < best[2]:
            best = (x, alpha, ks, total)
    return best


@pytest.mark.parametrize("column", ["out_degree", "in_degree"])
def test_power_law_fit(spark, sf001, column):
    distribution = G.checkpoint(D.degree_distribution(D.node_degrees(archive_edges(spark, sf001)), column))
    (got,) = D.power_law_fit(distribution).collect()
    assert tuple(got) == pytest.approx(_fit([tuple(r) for r in distribution.collect()]), rel=1e-9)


@pytest.mark.parametrize("rows", [[], [(0, 4)], [(0, 4), (7, 2)]])
def test_no_power_law_without_two_degrees(spark, rows):
    assert D.power_law_fit(spark.createDataFrame(rows, "degree long, n_nodes long")).collect() == []


def test_activity_spikes(spark):
    monday = utc(2001, 1, 1)
    mails = lambda src, week, n: [(src, "x", monday + timedelta(weeks=week, minutes=i)) for i in range(n)]
    rows = mails("at", 0, 1) + mails("at", 20, 3)  # mean 0.05: scores 2.95
    rows += mails("over", 0, 1) + mails("over", 20, 4) + [("over", "y", monday + timedelta(weeks=20))]  # one event, two recipients
    rows += mails("three", 0, 1) + mails("three", 21, 3)  # silent for 20 weeks: exactly 3
    rows += mails("new", 0, 1) + mails("new", 19, 50)  # too early to judge
    got = R.activity_spikes(spark.createDataFrame(rows, TRANSMISSIONS)).select("src", F.col("week").cast("string"), "n", "baseline_mean", "score")
    assert [tuple(r) for r in got.collect()] == [("over", "2001-05-21", 4, 0.05, 3.95)]
