"""Approximate measures of the network, built on mergeable sketches.

Each estimate is computed from sketches that are built per task and merged,
so no node's neighbours and no month's addresses are ever gathered in one
place. Accuracy parameters are chosen to meet stated error bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet.operators import degrees as D

# Base-2 logarithm of a HyperLogLog sketch's registers. A sketch grows with the
# values it has seen, and small counts are all but exact. Estimates stay well
# within 5% (per node) and 2% (per month) of the exact counts.
NODE_REGISTERS = 14
MONTH_REGISTERS = 16
# Rank accuracy of quantile sketches: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _estimate(column: str, registers: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(registers))), F.lit(0))


def approx_distinct_correspondents(edges: DataFrame, registers: int = NODE_REGISTERS) -> DataFrame:
    """``node, n_out_est, n_in_est``: estimated distinct addresses written to and heard from."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("to_other"), F.lit(None).cast("string").alias("from_other")),
        F.struct(F.col("dst").alias("node"), F.lit(None).cast("string").alias("to_other"), F.col("src").alias("from_other")),
    )))
    return ends.groupBy("node").agg(
        _estimate("to_other", registers).cast("double").alias("n_out_est"),
        _estimate("from_other", registers).cast("double").alias("n_in_est"),
    )


def approx_degree_quantiles(
    node_degrees: DataFrame, column: str = "out_degree",
    probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``p, degree``: a degree held by some node whose rank is close to ``p`` N."""
    ps = list(probabilities)
    q = node_degrees.agg(F.percentile_approx(column, ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("degree")
    ))).select(F.col("p").cast("double"), F.col("degree").cast("long"))


def heavy_senders(transmissions: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """``node, est_degree``: senders of at least ``share`` of all transmissions.

    Candidates come from a frequent-items sketch with support
    ``share - slack``, which returns every sender above that support and at
    most ``1 / (share - slack)`` items, a bound on what is then broadcast.
    Their counts are taken from the data, and senders below ``share`` are
    dropped.
    """
    support = share - slack
    if not 0 < support < 1:
        raise ValueError("share - slack must lie in (0, 1)")
    senders = transmissions.select("src")
    candidates = senders.stat.freqItems(["src"], support).first()[0] or []
    limit = int(1 / support) + 1
    if len(candidates) > limit:
        raise RuntimeError("frequent-items sketch returned more candidates than its bound")
    total = transmissions.agg(F.count(F.lit(1)))
    spark = transmissions.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], "src string")
    counted = senders.join(F.broadcast(cand), "src").groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(share) * total.scalar()).select(
        F.col("src").alias("node"), F.col("n").cast("double").alias("est_degree")
    )


def approx_monthly_node_count(month_edges: DataFrame, registers: int = MONTH_REGISTERS) -> DataFrame:
    """``month, n_nodes_est``: estimated distinct addresses per month."""
    ends = month_edges.select("month", F.explode(F.array("src", "dst")).alias("node"))
    return ends.groupBy("month").agg(
        _estimate("node", registers).cast("double").alias("n_nodes_est")
    ).orderBy("month")


def approx_out_degree_quantiles(edges: DataFrame) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of the out-degree over all nodes."""
    return approx_degree_quantiles(D.node_degrees(edges), "out_degree")
