"""Results are instants and UTC calendar values whatever the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from mailnet.plans import archive as A
from mailnet.plans import relay as RL
from mailnet.plans import reports as R


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_session_zone(spark, sf001, pacific):
    jobs = [A.archive_to_transmissions, A.archive_to_edges_in_range, R.monthly_edges,
            R.daily_sender_volume, RL.relay_deliveries_in_range]
    utc = [_bag(job(spark, sf001)) for job in jobs]
    pacific()
    local = [_bag(job(spark, sf001)) for job in jobs]
    assert utc == local
