"""Physical plans: parsing stays in the JVM, once, and filters reach the scan."""

from __future__ import annotations

from mailnet.functions import patterns
from mailnet.plans import relay as RL
from mailnet.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_report_parses_once_without_python(spark, sf001):
    plan = _plan(R.top_senders(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count(patterns.HEADER_BLOCK[:12]) == 1


def test_archive_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(R.daily_sender_volume(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<payload:binary>" in plan and "record_key" not in scan


def test_time_range_filter_reaches_the_scan(spark, sf001):
    plan = _plan(RL.relay_deliveries_in_range(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "sent_at" in scan.split("PushedFilters")[1].split("]")[0]


def test_degree_ranking_shuffles_once_per_aggregate(spark, sf001):
    from mailnet.operators import degrees as D
    from mailnet.plans.reports import archive_edges

    plan = _plan(D.out_degrees(archive_edges(spark, sf001)))
    # small-input spread, distinct triples, edge weights, node degrees, range sort
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") <= 5
