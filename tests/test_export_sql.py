"""Header-export jobs compared with DuckDB SQL stating what they return."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from mailnet.plans import export as X

CASES = [
    (X.export_sent_at, X.EXPORT_SENT_AT_SQL),
    (X.export_recipient_lists, X.EXPORT_RECIPIENT_LISTS_SQL),
    (X.export_recipient_rows, X.EXPORT_RECIPIENT_ROWS_SQL),
    (X.export_transmissions, X.EXPORT_TRANSMISSIONS_SQL),
    (X.export_edges_in_range, X.EXPORT_EDGES_IN_REVIEW_PERIOD_SQL),
]


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_job_matches_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW header_export AS SELECT * FROM read_parquet('{folder}/header_export.parquet')")
    expected = Counter(_hashable(r) for r in con.execute(sql).fetchall())
    got = Counter(_hashable(tuple(r)) for r in job(spark, folder).collect())
    assert got == expected
