"""Reporting periods, silent pairs and estimated counts."""

from __future__ import annotations

from helpers import utc

from mailnet.operators import approx, periods, roles


def test_periods_may_be_open_reversed_or_overlap(spark):
    sent = [("a", "b", utc(2001, m, 10)) for m in range(1, 13)]
    tx = spark.createDataFrame(sent, "src string, dst string, sent_at timestamp")
    named = [
        (1, "all", None, None), (2, "from june", utc(2001, 6, 10), None), (3, "until may", None, utc(2001, 5, 10)),
        (4, "reversed", utc(2001, 9, 1), utc(2001, 3, 1)), (5, "spring", utc(2001, 3, 11), utc(2001, 6, 1)), (6, "before", None, utc(1999, 1, 1)),
    ]
    named = spark.createDataFrame(named, "range_id long, label string, start_at timestamp, end_at timestamp")
    got = {r.range_id: r.weight for r in periods.edges_per_period(tx, named).collect()}
    assert got == {1: 12, 2: 7, 3: 5, 5: 2}


def test_silent_pairs_rank_recent_and_heavy_mail_first(spark):
    rows = [("a", "b", utc(2001, 6, d)) for d in (1, 2, 3)] + [("c", "d", utc(2000, 1, 1)), ("e", "f", utc(2001, 6, 1)), ("f", "e", utc(2001, 8, 1))]
    rows += [("b", "a", utc(2001, 11, 1)), ("g", "h", utc(2001, 11, 1))]
    tx = spark.createDataFrame(rows, "src string, dst string, sent_at timestamp")
    got = roles.silent_pairs(tx, utc(2001, 7, 1), utc(2001, 9, 30), utc(2001, 12, 31)).orderBy("score", ascending=False).collect()
    assert [(r.a, r.b, r.wrote_next) for r in got] == [("a", "b", True), ("c", "d", False)]


def test_estimates_stay_within_their_bounds(spark):
    ids = spark.range(20_000 * 15).selectExpr("concat('n', id div 15) as src", "concat('m', id) as dst", "1L as weight")
    worst = approx.approx_distinct_correspondents(ids).where("node like 'n%'").selectExpr("count(*) n", "max(abs(n_out_est - 15)) off").first()
    assert worst.n == 20_000 and worst.off <= 0.75
    months = ids.selectExpr("concat('2001-0', 1 + length(src) % 3) as month", "src", "dst")
    got = {r.month: r.n_nodes_est for r in approx.approx_monthly_node_count(months).collect()}
    want = {r.month: r.n for r in months.selectExpr("month", "explode(array(src, dst)) node").distinct().groupBy("month").count().withColumnRenamed("count", "n").collect()}
    assert got.keys() == want.keys() and all(abs(got[m] - n) <= 0.02 * n for m, n in want.items())
