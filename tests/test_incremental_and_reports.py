"""Incremental merges, report laws and approximate measures."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mailnet.operators import approx as X
from mailnet.operators import degrees as D
from mailnet.plans import archive as A
from mailnet.plans import incremental as I
from mailnet.plans import reports as R


@pytest.fixture(scope="module")
def full(spark, sf01):
    net = A.build_archive_network(spark, sf01)
    return net.transmissions(), net.edges()


def _set(df):
    return Counter(tuple(r) for r in df.collect())


def test_merge_equals_full_rebuild_and_is_idempotent(spark, sf01, full, out_dir):
    store = I.merge_archive_batches(spark, sf01, out_dir=out_dir)
    tx, edges = full
    assert _set(store.transmissions()) == _set(tx)
    assert _set(store.edges()) == _set(edges)
    before = len(store.commits())
    first, batch = I._split(spark, sf01, I.DEFAULT_CUTOFF)
    again = I._batch_transmissions(spark, batch, out_dir, "again", "example.com")
    tag = I.DEFAULT_CUTOFF.strftime("%Y%m%dT%H%M%S")
    assert store.merge(again, f"from-{tag}") is False
    assert store.merge(again, "replayed") is True
    assert len(store.commits()) == before + 1
    assert _set(store.edges()) == _set(edges)
    store.compact()
    assert store._live_batches() == [store.commits()[-1][1]]
    assert _set(store.transmissions()) == _set(tx)
    assert _set(store.edges()) == _set(edges)
    assert store.merge(again, "after-compaction") is True
    assert _set(store.transmissions()) == _set(tx)
    assert _set(store.edges()) == _set(edges)


def test_small_batch_rewrites_one_bucket(spark, out_dir):
    from helpers import utc

    store = I.NetworkStore(spark, out_dir, keep_degrees=True)
    rows = [(f"u{i}@example.com", f"v{i}@example.com", utc(2001, 1, 1 + i % 20)) for i in range(200)]
    store.merge(spark.createDataFrame(rows, "src string, dst string, sent_at timestamp"), "first")
    one = spark.createDataFrame([("u1@example.com", "w@example.com", utc(2001, 2, 1))],
                                "src string, dst string, sent_at timestamp")
    store.merge(one, "second")
    last = store._commit_rows()[-1]
    assert len(last.edge_buckets) == 1 and len(last.degree_buckets) == 2
    edges = {(r.src, r.dst): r.weight for r in store.edges().collect()}
    assert len(edges) == 201 and edges[("u1@example.com", "w@example.com")] == 1
    degrees = {r.node: (r.out_degree, r.in_degree) for r in store.degrees().collect()}
    assert degrees["u1@example.com"] == (2, 0) and degrees["w@example.com"] == (0, 1)


def test_merge_writes_one_file_per_folder(spark, out_dir):
    # Made-up mail from a thousand addresses, merged by several tasks.
    sent = spark.range(0, 1000, 1, 8).select(
        F.concat(F.lit("n"), "id").alias("src"), F.lit("hub").alias("dst"), F.lit(datetime(2001, 5, 1)).alias("sent_at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = I.NetworkStore(spark, out_dir, buckets=4)
        store.merge(sent, "b1")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [sorted(Path(out_dir, name).rglob("*.parquet")) for name in ("edges", "transmissions")]
    assert [len(found) for found in files] == [4, 1]
    assert store.edges().count() == 1000


def test_report_laws(spark, sf01, full):
    tx, edges = full
    n_tx = tx.count()
    assert R.edge_weight_distribution(spark, sf01).agg(F.sum(F.col("weight") * F.col("n_edges"))).first()[0] == n_tx
    assert R.recipients_per_message_distribution(spark, sf01).agg(
        F.sum(F.col("size") * F.col("n_events"))).first()[0] == n_tx
    assert R.new_pairs_per_month(spark, sf01).agg(F.sum("new_pairs")).first()[0] == edges.count()
    corr = R.distinct_correspondents(spark, sf01).agg(F.sum("n_out"), F.sum("n_in")).first()
    assert corr[0] == corr[1] == edges.count()
    monthly = R.monthly_edges(spark, sf01).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    assert _set(monthly.select("src", "dst", "weight")) == _set(edges)
    daily = R.daily_sender_volume(spark, sf01).groupBy("src").agg(F.sum("n").alias("n"))
    out = {r.node: r.out_degree for r in D.node_degrees(edges).collect() if r.out_degree > 0}
    assert {r.src: r.n for r in daily.collect()} == out


def test_top_lists_and_pairs(spark, sf01, full):
    _, edges = full
    ranking = [(r.degree, r.node) for r in A.archive_to_out_degrees(spark, sf01).collect()]
    top = R.top_senders(spark, sf01).collect()
    assert [(r.rank, r.degree, r.node) for r in top] == [(i + 1, d, n) for i, (d, n) in enumerate(ranking[:10])]
    weights = sorted((r.weight for r in edges.collect()), reverse=True)
    w10 = weights[min(9, len(weights) - 1)]
    assert R.top_pairs(spark, sf01).count() == sum(1 for w in weights if w >= w10)


def test_edges_per_range_match_single_ranges(spark, sf01, full):
    tx, _ = full
    per = R.edges_per_range(spark, sf01)
    review = per.where(F.col("label") == "review_period").select("src", "dst", "weight")
    single = A.archive_to_edges_in_range(spark, sf01)
    assert _set(review) == _set(single)
    assert per.where(F.col("label") == "reversed").count() == 0
    assert _set(per.where(F.col("label") == "all_time").select("src", "dst", "weight")) == _set(full[1])


def test_approximations_within_bounds(spark, sf01, full):
    tx, edges = full
    exact = {r.node: (r.n_out, r.n_in) for r in R.distinct_correspondents(spark, sf01).collect()}
    for r in X.approx_distinct_correspondents(edges).collect():
        for est, ex in ((r.n_out_est, exact[r.node][0]), (r.n_in_est, exact[r.node][1])):
            assert (est == 0) if ex == 0 else abs(est - ex) <= 0.05 * ex
    degrees = sorted(r.out_degree for r in D.node_degrees(edges).collect())
    n = len(degrees)
    for r in X.approx_out_degree_quantiles(edges).collect():
        ranks = [i for i, d in enumerate(degrees) if d == r.degree]
        assert ranks and min(abs(i + 1 - r.p * n) for i in ranks) <= 0.01 * n + 1
    total = tx.count()
    heavy = {r.node: r.est_degree for r in X.heavy_senders(tx).collect()}
    out = {r.node: r.out_degree for r in D.node_degrees(edges).collect()}
    for node, deg in out.items():
        if deg >= 0.01 * total:
            assert node in heavy and abs(heavy[node] - deg) <= 0.001 * total
        if deg < 0.009 * total:
            assert node not in heavy
