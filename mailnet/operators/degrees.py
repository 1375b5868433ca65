"""Weighted degrees of the network and their distributions.

A node's degree is the sum of the weights of its edges, not its number of
neighbours. Every end of an edge is a node, so nodes that only send have
in-degree 0 and nodes that only receive have out-degree 0. Both degrees come
from one aggregation: each edge contributes ``(src, weight, 0)`` and
``(dst, 0, weight)``, which combine map-side before a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def node_degrees(edges: DataFrame, *keys: str) -> DataFrame:
    """``*keys, node, out_degree, in_degree`` for every end of an edge.

    ``keys`` are extra grouping columns, such as a period, that partition
    the edges into separate networks.
    """
    ends = edges.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("src").alias("node"), F.col("weight").alias("o"), F.lit(0).cast("long").alias("i")),
            F.struct(F.col("dst").alias("node"), F.lit(0).cast("long").alias("o"), F.col("weight").alias("i")),
        )),
    )
    return ends.groupBy(*keys, "node").agg(
        F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree")
    )


def ranked(degrees: DataFrame, column: str) -> DataFrame:
    """``degree, node`` from ``column``, by degree then node, both descending."""
    return (
        degrees.select(F.col(column).alias("degree"), "node")
        .orderBy(F.col("degree").desc(), F.col("node").desc())
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``degree, node`` ranked by degree, then node, both descending."""
    return ranked(node_degrees(edges), "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``degree, node`` ranked by in-degree, then node, both descending."""
    return ranked(node_degrees(edges), "in_degree")


def degree_distribution(degrees: DataFrame, column: str = "degree", *keys: str) -> DataFrame:
    """``*keys, degree, n_nodes`` ordered by the keys, then degree ascending."""
    return (
        degrees.groupBy(*keys, F.col(column).alias("degree"))
        .agg(F.count(F.lit(1)).alias("n_nodes"))
        .orderBy(*keys, "degree")
    )


def power_law_fit(distribution: DataFrame) -> DataFrame:
    """``xmin, alpha, ks, n_tail``: the power law that fits a ``degree, n_nodes`` table best.

    Every positive degree but the greatest may start the tail. Each start gets
    its maximum-likelihood exponent and its greatest distance (``ks``) between
    the tail's and the law's cumulative shares; the smallest distance wins, then
    the smallest start. Fewer than two positive degrees give no row.

    Each task compares its starts with the whole table. That is small: degrees
    that all differ sum to half the square of their number, so their number is
    at most the square root of twice the network's weight.
    """
    positive = distribution.where("degree > 0").select("degree", "n_nodes")
    held = positive.orderBy("degree").toPandas()
    degrees, nodes = held["degree"].to_numpy(), held["n_nodes"].to_numpy()

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x in batch["degree"]:
                at = np.searchsorted(degrees, x)
                d, n, low = degrees[at:], nodes[at:], x - 0.5
                alpha = 1 + n.sum() / (n * np.log(d / low)).sum()
                gaps = np.cumsum(n) / n.sum() - (1 - ((d + 0.5) / low) ** (1 - alpha))
                rows.append((x, alpha, np.abs(gaps).max(), n.sum()))
            yield pd.DataFrame(rows, columns=["xmin", "alpha", "ks", "n_tail"])

    greatest = int(degrees[-1]) if len(degrees) else 0
    starts = positive.where(F.col("degree") < greatest).select("degree").repartition("degree")
    fitted = starts.mapInPandas(fits, "xmin long, alpha double, ks double, n_tail long")
    best = fitted.agg(F.min_by(F.struct("*"), F.struct("ks", "xmin")).alias("best"))
    return best.where("best is not null").select("best.*")


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of nodes per out-degree, ascending."""
    return degree_distribution(node_degrees(edges), "out_degree")


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of nodes per in-degree, ascending."""
    return degree_distribution(node_degrees(edges), "in_degree")
