"""Unanswered mail as a stream, and the network of all sources, compared with DuckDB SQL."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from mailnet.plans import combined
from mailnet.sources import read_delivery_log
from mailnet.streaming import replies


def expected(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("mail_archive", "header_export", "delivery_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return Counter(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale, batches", [("sf0.01", 3), ("odd", 1)])
def test_unanswered_mail_in_any_batching(spark, data_root, out_dir, scale, batches):
    folder = os.path.join(data_root, scale)
    job = replies.UnansweredMailStream(spark, out_dir)
    log = read_delivery_log(spark, folder)
    times = sorted(r[0] for r in log.select(F.unix_micros("logged_at")).collect())
    bounds = [times[len(times) * k // batches] for k in range(batches)] + [times[-1] + 1]
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        at = F.unix_micros("logged_at")
        log.where((at >= low) & (at < high)).coalesce(1).write.parquet(f"{out_dir}/source/part={k}")
        if k != 1:  # two parts wait together once, and are then taken one after the other
            job.run(f"{out_dir}/source/*", max_files_per_trigger=1)
    found = Counter(tuple(r) for r in job.unanswered().collect())
    assert found and found == expected(replies.UNANSWERED_MAIL_SQL, folder)


def test_open_mail_is_judged_to_the_microsecond_and_then_forgotten(spark, out_dir):
    # Made-up deliveries: the last one is logged ten days and half a millisecond after the first was sent.
    day = 86_400_000_000
    mails = [("a", "b", 0, 1), ("b", "c", 0, 1), ("c", "b", 7 * day, 7 * day), ("b", "a", 7 * day + 1, 7 * day + 1), ("d", "a", 10 * day, 10 * day + 500)]
    rows = spark.createDataFrame(mails, "src string, dst string, sent long, logged long").select(
        F.lit(1).cast("long").alias("delivery_id"), *[F.concat(c, F.lit("@example.com")).alias(c) for c in ("src", "dst")],
        F.timestamp_micros("sent").alias("sent_at"), F.timestamp_micros("logged").alias("logged_at"))
    rows.coalesce(1).write.parquet(f"{out_dir}/source/part=0")
    job = replies.UnansweredMailStream(spark, out_dir).run(f"{out_dir}/source/*")
    assert [r.src[0] + r.dst[0] for r in job.unanswered().collect()] == ["ab"]
    kept = spark.read.parquet(f"{out_dir}/open/turn=0")
    assert sorted(r.src[0] + r.dst[0] for r in kept.collect()) == ["ba", "cb", "da"]
    assert "Python" not in job.judged(kept)._jdf.queryExecution().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_network_of_all_sources(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = Counter(tuple(r) for r in combined.all_sources_network(spark, folder).collect())
    assert found == expected(combined.ALL_SOURCES_NETWORK_SQL, folder)
