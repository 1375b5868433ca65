"""Archive jobs against a row-at-a-time model built on the standard email parser."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import mail_model as MM
from helpers import naive
from mailnet.plans import archive as A
from mailnet.plans import reports as R


def _rows(folder):
    return pq.read_table(os.path.join(folder, "mail_archive.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    net = A.network_report(spark, folder)
    rows = _rows(folder)
    model_tx = {(s, d, naive(t)) for s, d, t in MM.transmissions([r["payload"] for r in rows], "example.com")}
    return folder, net, rows, model_tx


def test_transmissions_match_model(spark, case):
    folder, _, _, model_tx = case
    got = {(r.src, r.dst, r.sent_at) for r in A.archive_to_transmissions(spark, folder).collect()}
    assert got == model_tx


def test_edges_and_degrees_match_model(spark, case):
    folder, _, _, model_tx = case
    edges = {(r.src, r.dst): r.weight for r in A.archive_to_edges(spark, folder).collect()}
    assert edges == MM.edges(model_tx)
    deg = MM.degrees(edges)
    ranked = [(r.degree, r.node) for r in A.archive_to_out_degrees(spark, folder).collect()]
    assert ranked == sorted(((v[0], k) for k, v in deg.items()), reverse=True)
    ranked_in = [(r.degree, r.node) for r in A.archive_to_in_degrees(spark, folder).collect()]
    assert ranked_in == sorted(((v[1], k) for k, v in deg.items()), reverse=True)


def test_quarantine_matches_model(spark, case):
    folder, _, rows, _ = case
    got = Counter((r.record_key, r.reason) for r in A.archive_quarantine(spark, folder).collect())
    expected = Counter((r["record_key"], MM.envelope(r["payload"])["reason"]) for r in rows)
    expected = Counter({k: v for k, v in expected.items() if k[1] is not None})
    assert got == expected


def test_network_report_laws(spark, case):
    folder, report, _, model_tx = case
    sums = report.agg(F.sum("out_degree"), F.sum("in_degree"), F.count("*")).first()
    assert sums[0] == sums[1] == len(model_tx)
    totals = R.network_totals(spark, folder).first()
    assert totals.total_weight == totals.transmissions == len(model_tx)
    assert totals.nodes == sums[2]
    assert totals.decoded <= totals.records


def test_fail_mode_raises_on_real_archive(spark, case):
    folder = case[0]
    with pytest.raises(A.MalformedMessageError):
        A.archive_to_transmissions(spark, folder, on_malformed="fail")


def test_header_export_matches_model(spark, sf01):
    from mailnet.plans import export as X

    rows = pq.read_table(os.path.join(sf01, "header_export.parquet")).to_pylist()
    expected = set()
    for r in rows:
        sent = MM.sent_at(r["date_raw"])
        src = r["from_raw"].lstrip() if r["from_raw"] is not None else None
        toks = MM.tokens(r["to_raw"], r["cc_raw"], r["bcc_raw"])
        if sent is None or src is None or not MM.valid(src, "example.com"):
            continue
        for d in toks:
            if d != src and MM.valid(d, "example.com"):
                expected.add((src, d, naive(sent)))
    got = {(r.src, r.dst, r.sent_at) for r in X.export_transmissions(spark, sf01).collect()}
    assert got == expected
