"""Past states of the network: what was known of it at any instant, although mail arrives late."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.functions.bounds import as_aware
from mailnet.operators import messages as M
from mailnet.operators import network as N


def known_transmissions(envelopes: DataFrame, domain: str) -> DataFrame:
    """``src, dst, sent_at, known_at``: internal transmissions and when the first record of each was ingested."""
    pairs = M.well_formed(envelopes).where(C.is_valid_address("src", domain)).select(
        "src", F.explode("recipients").alias("dst"), "sent_at", "ingested_at")
    internal = N.drop_self_loops(pairs).where(C.is_valid_address("dst", domain))
    return internal.groupBy("src", "dst", "sent_at").agg(F.min("ingested_at").alias("known_at"))


def edge_history(known: DataFrame) -> DataFrame:
    """``src, dst, weight, known_from, known_to``: every weight that a pair has held, and from when to when.

    ``known_to`` is null for the weight that still holds. Transmissions that
    became known at the same instant raise the weight in one step. A pair's
    steps are summed by month first, so a busy pair is not one task's work.
    """
    steps = known.groupBy("src", "dst", "known_at").agg(F.count(F.lit(1)).alias("n")).withColumn("month", C.utc_month("known_at"))
    by_month = Window.partitionBy("src", "dst").orderBy("month")
    months = steps.groupBy("src", "dst", "month").agg(F.sum("n").alias("n"), F.min("known_at").alias("first")).select(
        "src", "dst", "month", (F.sum("n").over(by_month) - F.col("n")).alias("before"), F.lead("first").over(by_month).alias("next_month"))
    within = Window.partitionBy("src", "dst", "month").orderBy("known_at")
    return steps.join(months, ["src", "dst", "month"]).select(
        "src", "dst", (F.col("before") + F.sum("n").over(within)).alias("weight"), F.col("known_at").alias("known_from"),
        F.coalesce(F.lead("known_at").over(within), "next_month").alias("known_to"),
    )


def edges_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The network ``src, dst, weight`` as it was known at ``instant``, a datetime with a time zone."""
    at = C.instant(as_aware(instant))
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select("src", "dst", "weight")
