"""How mail follows on mail: counts against all pairs, and the plan that finds them."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

from helpers import utc

from mailnet.operators.motifs import follow_up_counts

MOTIFS = ("repeat", "return", "chain", "fork", "gather", "feed")
SCHEMA = "src string, dst string, sent_at timestamp"


def _motif(first, second) -> str | None:
    (a, b, _), (src, dst, _) = first, second
    same = {(a, b): "repeat", (b, a): "return"}
    return same.get((src, dst)) or (
        "chain" if src == b else "fork" if src == a else "gather" if dst == b else "feed" if dst == a else None
    )


def test_counts_equal_all_pairs_around_full_hours(spark):
    rng, hour, tick = random.Random(4), timedelta(hours=1), timedelta(microseconds=1)
    steps = [timedelta(0), tick, -tick, timedelta(minutes=20), timedelta(minutes=59, seconds=59)]
    rows = [
        (*rng.sample("abcde", 2), utc(1969, 12, 31, 22) + rng.randrange(5) * hour + rng.choice(steps))  # also before 1970
        for _ in range(150)
    ]
    rows += rows[:10]
    want = Counter(_motif(x, y) for x in rows for y in rows if timedelta(0) < y[2] - x[2] <= hour)
    got = follow_up_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((m, want[m]) for m in MOTIFS)
    assert all(want[m] for m in MOTIFS)


def test_missing_values_and_empty_input(spark):
    at = utc(2001, 5, 1, 8)
    rows = [("a", "b", at), ("a", "c", None), (None, "b", at + timedelta(minutes=1)), (None, "c", at + timedelta(minutes=2))]
    assert dict(follow_up_counts(spark.createDataFrame(rows, SCHEMA)).collect()) == dict.fromkeys(MOTIFS, 0) | {"gather": 1, "fork": 1}
    assert dict(follow_up_counts(spark.createDataFrame([], SCHEMA)).collect()) == dict.fromkeys(MOTIFS, 0)


def test_rows_are_dealt_out_once(spark):
    sent = spark.createDataFrame([("a", "b", utc(2001, 5, 1))], SCHEMA)
    plan = follow_up_counts(sent)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
