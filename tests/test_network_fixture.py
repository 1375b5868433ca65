"""Twenty made-up messages whose network has known degrees and distributions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import archive, naive, utc
from mailnet.operators import degrees as D
from mailnet.operators import messages as M
from mailnet.operators import network as N
from mailnet.plans.archive import sequence_archive_report
from mailnet.sources import write_archive

# id: From, To, Cc, Bcc, Date. Numbers stand for pNN@example.com.
MESSAGES = [
    (9, [21, 11], [23, 6, 20, 15], [23, 6, 20, 15], "Mon, 31 Jul 2000 05:48:00 -0700 (PDT)"),
    (9, [21, 11, 23, 6, 20, 15], [], [], "Tue, 1 Aug 2000 09:00:00 -0700 (PDT)"),
    (9, [21], [11, 23], [6, 20, 15], "Wed, 2 Aug 2000 09:00:00 -0700 (PDT)"),
    (9, [21], [], [], "Sat, 30 Sep 2000 16:59:59 -0700 (PDT)"),
    (9, [24, 23, 16], [21, 11], [], "Sat, 30 Sep 2000 17:00:00 -0700 (PDT)"),
    (9, [21, 11], [], [], "Mon, 4 Dec 2000 08:00:00 -0800 (PST)"),
    (23, [21, 11], [9], [], "Tue, 5 Dec 2000 08:00:00 -0800 (PST)"),
    (23, [21, 11], [], [], "Fri, 31 Aug 2001 17:00:00 -0700 (PDT)"),
    (13, [21, 11], [], [], "Fri, 31 Aug 2001 17:00:01 -0700 (PDT)"),
    (17, [21, 6, 9, 25], [22, 14, 19, 11], [], "Thu, 3 Aug 2000 09:00:00 -0700 (PDT)"),
    (5, [21], [4], [], "Fri, 4 Aug 2000 09:00:00 -0700 (PDT)"),
    (4, [7, 2], [], [], "Mon, 7 Aug 2000 09:00:00 -0700 (PDT)"),
    (18, [21], [18], [], "Tue, 8 Aug 2000 09:00:00 -0700 (PDT)"),
    (12, [21, "x@other.org"], [], [], "Wed, 9 Aug 2000 09:00:00 -0700 (PDT)"),
    (10, [], [21], [], "Thu, 10 Aug 2000 09:00:00 -0700 (PDT)"),
    (3, [], [], [21], "Fri, 11 Aug 2000 09:00:00 -0700 (PDT)"),
    (8, [1], [], [], "Mon, 14 Aug 2000 09:00:00 -0700 (PDT)"),
    ("x@other.org", [21], [], [], "Tue, 15 Aug 2000 09:00:00 -0700 (PDT)"),
    (21, [21], [], [], "Wed, 16 Aug 2000 09:00:00 -0700 (PDT)"),
    (21, [], [], [], "Thu, 17 Aug 2000 09:00:00 -0700 (PDT)"),
]


def addr(v) -> str:
    return v if isinstance(v, str) else f"p{v:02d}@example.com"


def render(sender, to, cc, bcc, date) -> str:
    lines = [f"From: {addr(sender)}"]
    for name, values in (("To", to), ("Cc", cc), ("Bcc", bcc)):
        if values:
            lines.append(f"{name}: " + ", ".join(addr(v) for v in values))
    lines.append(f"Date: {date}")
    return "\n".join(lines) + "\n\nbody\n"


@pytest.fixture(scope="module")
def envelopes(spark):
    rows = [(f"box/m{i + 1:02d}", render(*m)) for i, m in enumerate(MESSAGES)]
    return M.message_envelopes(archive(spark, rows))


@pytest.fixture(scope="module")
def edges(envelopes):
    return N.weighted_network(N.email_network(envelopes, "example.com")).cache()


def short(node: str) -> int:
    return int(node[1:3])


def test_first_message_transmissions(spark):
    env = M.message_envelopes(archive(spark, [("m01", render(*MESSAGES[0]))]))
    got = sorted((r.src, r.dst, naive(r.sent_at)) for r in N.email_network(env, "example.com").collect())
    when = naive(utc(2000, 7, 31, 12, 48))
    assert got == sorted((addr(9), addr(d), when) for d in (21, 11, 23, 6, 20, 15))


def test_edges_in_review_range(envelopes):
    tx = N.email_network(envelopes, "example.com")
    got = {(short(r.src), short(r.dst)): r.weight
           for r in N.weighted_network(tx, utc(2000, 10, 1), utc(2001, 9, 1)).collect()}
    assert got == {(9, 21): 2, (9, 11): 2, (23, 21): 2, (23, 11): 2,
                   (9, 24): 1, (9, 23): 1, (9, 16): 1, (23, 9): 1}


def test_out_degrees_ranked(edges):
    got = [(r.degree, short(r.node)) for r in D.out_degrees(edges).collect()]
    expected = [(26, 9), (8, 17), (5, 23), (2, 13), (2, 5), (2, 4), (1, 18), (1, 12), (1, 10),
                (1, 8), (1, 3)] + [(0, n) for n in (25, 24, 22, 21, 20, 19, 16, 15, 14, 11, 7, 6, 2, 1)]
    assert got == expected


def test_in_degrees_ranked(edges):
    got = [(r.degree, short(r.node)) for r in D.in_degrees(edges).collect()]
    expected = [(15, 21), (9, 11), (4, 23), (4, 6), (3, 20), (3, 15), (2, 9)] + [
        (1, n) for n in (25, 24, 22, 19, 16, 14, 7, 4, 2, 1)] + [
        (0, n) for n in (18, 17, 13, 12, 10, 8, 5, 3)]
    assert got == expected


def test_distributions(edges):
    out = [(r.degree, r.n_nodes) for r in D.out_degree_distribution(edges).collect()]
    inn = [(r.degree, r.n_nodes) for r in D.in_degree_distribution(edges).collect()]
    assert out == [(0, 14), (1, 5), (2, 3), (5, 1), (8, 1), (26, 1)]
    assert inn == [(0, 8), (1, 10), (2, 1), (3, 2), (4, 2), (9, 1), (15, 1)]


def test_totals_agree(edges, envelopes):
    tx = N.email_network(envelopes, "example.com").count()
    deg = D.node_degrees(edges).agg(F.sum("out_degree"), F.sum("in_degree"), F.count("*")).first()
    assert tx == 50 and deg[0] == 50 and deg[1] == 50 and deg[2] == 25
    assert edges.agg(F.sum("weight")).first()[0] == 50


def test_duplicated_and_repartitioned_input_changes_nothing(spark, envelopes):
    base = set(N.email_network(envelopes, "example.com").collect())
    doubled = envelopes.unionByName(envelopes).repartition(7)
    assert set(N.email_network(doubled, "example.com").collect()) == base


def test_report_of_a_sequence_file_archive(spark, out_dir, edges):
    rows = [(f"box/m{i + 1:02d}", render(*m)) for i, m in enumerate(MESSAGES)] + [("box/none", None)]
    write_archive(archive(spark, rows), f"{out_dir}/mail")
    nodes = sequence_archive_report(spark, f"{out_dir}/mail", f"{out_dir}/report")
    assert set(nodes.collect()) == set(D.node_degrees(edges).collect())
    written = lambda name: spark.read.parquet(f"{out_dir}/report/{name}")
    assert written("transmissions").count() == 50 and written("edges_in_range").count() == 8
    assert [tuple(r) for r in written("quarantine").collect()] == [("box/none", "no_date")]
    ranked = [(r.degree, r.node) for r in D.out_degrees(edges).collect()]
    assert sorted(((r.degree, r.node) for r in written("out_degree_ranking").collect()), reverse=True) == ranked


def test_empty_input_gives_empty_output(spark):
    env = M.message_envelopes(archive(spark, []))
    edges = N.weighted_network(N.email_network(env, "example.com"))
    assert D.out_degrees(edges).count() == 0
