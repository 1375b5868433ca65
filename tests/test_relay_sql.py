"""Relay jobs compared with DuckDB SQL stating what they return."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from mailnet.plans import relay as RL

CASES = [
    (RL.relay_deliveries_in_domain, RL.DELIVERIES_IN_DOMAIN_SQL, False),
    (RL.relay_deliveries_without_self_loops, RL.DELIVERIES_WITHOUT_SELF_LOOPS_SQL, False),
    (RL.relay_distinct_transmissions, RL.DISTINCT_RELAY_TRANSMISSIONS_SQL, False),
    (RL.relay_deliveries_in_range, RL.DELIVERIES_IN_REVIEW_PERIOD_SQL, False),
    (RL.relay_weighted_network, RL.RELAY_PAIR_COUNTS_SQL, False),
    (RL.relay_weighted_network_in_range, RL.RELAY_PAIR_COUNTS_IN_REVIEW_PERIOD_SQL, False),
    (RL.relay_internal_edges, RL.RELAY_INTERNAL_EDGES_SQL, False),
    (RL.relay_internal_degrees, RL.RELAY_INTERNAL_DEGREES_SQL, True),
    (RL.late_deliveries, RL.LATE_DELIVERIES_SQL, False),
]


def _norm(row):
    return tuple(row)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relay_job_matches_sql(spark, data_root, job, sql, ordered, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW delivery_log AS SELECT * FROM read_parquet('{folder}/delivery_log.parquet')")
    expected = [_norm(r) for r in con.execute(sql).fetchall()]
    got = [_norm(tuple(r)) for r in job(spark, folder).collect()]
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
