"""Archive jobs compared with DuckDB SQL stating what they return."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from mailnet.plans import archive as A
from mailnet.plans import graph as G

CASES = [
    (A.archive_to_transmissions, A.ARCHIVE_TRANSMISSIONS_SQL, False),
    (A.archive_to_edges, A.ARCHIVE_EDGES_SQL, False),
    (A.archive_to_edges_in_range, A.ARCHIVE_EDGES_IN_REVIEW_PERIOD_SQL, False),
    (A.archive_to_out_degrees, A.ARCHIVE_OUT_DEGREES_SQL, True),
    (A.archive_to_in_degrees, A.ARCHIVE_IN_DEGREES_SQL, True),
    (A.archive_to_out_degree_distribution, A.ARCHIVE_OUT_DEGREE_DISTRIBUTION_SQL, True),
    (A.archive_to_in_degree_distribution, A.ARCHIVE_IN_DEGREE_DISTRIBUTION_SQL, True),
    (A.network_report, A.ARCHIVE_NODE_DEGREES_SQL, False),
    (A.archive_network_nodes, A.ARCHIVE_NODES_SQL, False),
    (A.archive_quarantine, A.ARCHIVE_QUARANTINE_SQL, False),
    (A.archive_decoded_messages, A.ARCHIVE_DECODED_SQL, False),
    (A.archive_headers, A.ARCHIVE_HEADERS_SQL, False),
    (G.joint_degree_table, A.ARCHIVE_NODE_DEGREES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_job_matches_sql(spark, data_root, job, sql, ordered, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW mail_archive AS SELECT * FROM read_parquet('{folder}/mail_archive.parquet')")
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    got = [tuple(r) for r in job(spark, folder).collect()]
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
