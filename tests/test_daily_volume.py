"""Daily volumes of a stream that is finished and then goes on."""

from __future__ import annotations

from datetime import date, timedelta

from helpers import utc
from mailnet import schemas
from mailnet.streaming.jobs import DailyVolumeStream


def _arrive(spark, folder, name, days):
    """Made-up deliveries: as many per day of January 2001 as ``days`` says."""
    rows = [
        (100 * day + i, f"a{i}@example.com", "b@example.com", sent, sent + timedelta(minutes=1))
        for day, n in days.items() for i in range(n) for sent in [utc(2001, 1, day, 12)]
    ]
    spark.createDataFrame(rows, schemas.DELIVERY_LOG).coalesce(1).write.parquet(f"{folder}/source/{name}")


def test_each_day_is_listed_once_after_a_resume(spark, out_dir):
    stream = DailyVolumeStream(spark, f"{out_dir}/state")
    volumes = lambda: [(r.day.day, r.n) for r in stream.days().collect()]
    _arrive(spark, out_dir, "first", {1: 2, 2: 3, 8: 4})
    stream.run(f"{out_dir}/source/*")
    assert volumes() == [(1, 2), (2, 3)]
    stream.finish()
    assert volumes() == [(1, 2), (2, 3), (8, 4)]
    _arrive(spark, out_dir, "second", {9: 1, 20: 5})
    stream.run(f"{out_dir}/source/*")
    assert volumes() == [(1, 2), (2, 3), (8, 4), (9, 1)]
    stream.finish()
    assert volumes() == [(1, 2), (2, 3), (8, 4), (9, 1), (20, 5)]


def test_a_batch_reads_open_days_only(spark, out_dir):
    stream = DailyVolumeStream(spark, f"{out_dir}/state")
    _arrive(spark, out_dir, "first", {1: 2, 8: 4})
    stream.run(f"{out_dir}/source/*")
    open_days = stream._open_counts(None, stream._watermark())
    assert [r.day for r in open_days.collect()] == [date(2001, 1, 8)]
    assert "PartitionFilters: [isnotnull(day" in open_days._jdf.queryExecution().toString()
