"""Report jobs compared with DuckDB SQL stating what they return."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from mailnet.plans import reports as R

ORDERED = {"top_senders", "top_recipients", "new_pairs_per_month", "recipients_per_message_distribution",
           "edge_weight_distribution"}


@pytest.mark.parametrize("name", sorted(R.REPORT_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("mail_archive", "time_ranges"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = [tuple(r) for r in con.execute(R.REPORT_SQL[name]).fetchall()]
    got = [tuple(r) for r in getattr(R, name)(spark, folder).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
