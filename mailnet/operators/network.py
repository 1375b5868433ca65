"""Operators that build the weighted, directed communication network.

Transmissions are ``src, dst, sent_at`` rows; edges are ``src, dst, weight``
rows. All aggregations here combine map-side before the shuffle, so a sender
or recipient that holds a large share of the rows does not concentrate raw
rows on one task: each task ships at most one partial row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.functions.bounds import check_range
from mailnet.operators import messages as M


def drop_self_loops(df: DataFrame) -> DataFrame:
    """Rows whose ``src`` and ``dst`` differ as exact strings."""
    return df.where(F.col("src") != F.col("dst"))


def filter_domain(df: DataFrame, domain: str) -> DataFrame:
    """Rows whose ``src`` and ``dst`` are both valid addresses in ``domain``."""
    return df.where(C.is_valid_address("src", domain) & C.is_valid_address("dst", domain))


def distinct_transmissions(df: DataFrame) -> DataFrame:
    """Distinct ``src, dst, sent_at`` triples; a null instant is one value."""
    return df.select("src", "dst", "sent_at").distinct()


def filter_time_range(df: DataFrame, start=None, end=None, column: str = "sent_at") -> DataFrame:
    """Rows with ``start <= column <= end``; no bounds keeps every row.

    Bounds must be time-zone-aware; a bound without a zone is rejected here,
    before any work is planned.
    """
    bounds = check_range(start, end)
    if bounds is None:
        return df
    lo, hi = bounds
    return df.where(F.col(column).between(C.instant(lo), C.instant(hi)))


def weighted_network(transmissions: DataFrame, start=None, end=None) -> DataFrame:
    """Rows counted per ordered ``(src, dst)``: ``src, dst, weight``.

    Rows are counted as given, without deduplication. With a range, only rows
    whose ``sent_at`` lies within it count.
    """
    in_range = filter_time_range(transmissions, start, end)
    return in_range.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def network_nodes(edges: DataFrame) -> DataFrame:
    """Every distinct address at either end of an edge, as ``node``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.distinct()


def email_network(
    envelopes: DataFrame, domain: str, on_malformed: str = "drop"
) -> DataFrame:
    """Distinct internal transmissions of message envelopes.

    Each well-formed message sends from its From value to each recipient
    token; pairs that are self-sends or whose ends are not both valid
    addresses in ``domain`` are dropped, and repeated triples merge.
    """
    ok = M.well_formed(envelopes, on_malformed)
    pairs = ok.where(C.is_valid_address("src", domain)).select(
        "src", F.explode("recipients").alias("dst"), "sent_at"
    )
    internal = pairs.where((F.col("src") != F.col("dst")) & C.is_valid_address("dst", domain))
    return distinct_transmissions(internal)


def external_pairs(envelopes: DataFrame, domain: str) -> DataFrame:
    """``src, token, sent_at`` of well-formed mail from inside to outside.

    The sender is a valid address in ``domain``; the token is not, but
    contains an ``@``.
    """
    ok = M.well_formed(envelopes, "drop").where(C.is_valid_address("src", domain))
    pairs = ok.select("src", F.explode("recipients").alias("token"), "sent_at")
    return pairs.where(F.col("token").contains("@") & ~C.is_valid_address("token", domain))
