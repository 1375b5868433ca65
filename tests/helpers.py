"""Small builders for test inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from mailnet import schemas

INGESTED = datetime(2001, 1, 1, tzinfo=timezone.utc)


def archive(spark, payloads):
    """An archive DataFrame from ``(record_key, payload)`` pairs (bytes or str)."""
    rows = [
        (key, p.encode("utf-8") if isinstance(p, str) else p, INGESTED)
        for key, p in payloads
    ]
    return spark.createDataFrame(rows, schemas.MAIL_ARCHIVE)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def naive(ts):
    """An instant as a naive UTC datetime, as Spark returns it in a UTC session."""
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
