"""Networks per reporting period and per calendar month.

A transmission belongs to every period whose inclusive bounds hold its
instant; a null bound is open. Each period is listed once per calendar month
it overlaps, joined on the month, and then compared by its exact bounds. No
transmission is compared with a period of other months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.operators import degrees as D

def _in_period(ts, start, end):
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))


def _month_start(ts):
    return F.make_date(F.year(C.utc_date(ts)), F.month(C.utc_date(ts)), F.lit(1))


def assign_periods(transmissions: DataFrame, periods: DataFrame) -> DataFrame:
    """``range_id, label`` plus the transmission columns, per period that holds it.

    ``transmissions`` is read twice, first for the span that open bounds
    take, so it should be a stored table.
    """
    span = transmissions.agg(F.min("sent_at").alias("lo"), F.max("sent_at").alias("hi"))
    lo, hi = span.select(_month_start("lo")).scalar(), span.select(_month_start("hi")).scalar()
    first = F.greatest(F.coalesce(_month_start("start_at"), lo), lo)
    last = F.least(F.coalesce(_month_start("end_at"), hi), hi)
    months = periods.where(
        F.col("start_at").isNull() | F.col("end_at").isNull() | (F.col("start_at") <= F.col("end_at"))
    ).select(
        "range_id", "label", "start_at", "end_at",
        F.explode(F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    tagged = transmissions.withColumn("_month", _month_start("sent_at"))
    joined = tagged.join(months, "_month").where(
        _in_period(F.col("sent_at"), F.col("start_at"), F.col("end_at"))
    )
    return joined.drop("_month", "start_at", "end_at")


def edges_per_period(transmissions: DataFrame, periods: DataFrame) -> DataFrame:
    """``range_id, label, src, dst, weight`` for every period."""
    tagged = assign_periods(transmissions, periods)
    return tagged.groupBy("range_id", "label", "src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def degrees_per_period(period_edges: DataFrame) -> DataFrame:
    """``range_id, node, out_degree, in_degree`` for every period and node."""
    return D.node_degrees(period_edges, "range_id")


def monthly_edges(transmissions: DataFrame) -> DataFrame:
    """``month, src, dst, weight`` per UTC month."""
    return transmissions.groupBy(C.utc_month("sent_at").alias("month"), "src", "dst").agg(
        F.count(F.lit(1)).alias("weight")
    )


def monthly_out_degree_distribution(month_edges: DataFrame) -> DataFrame:
    """``month, degree, n_nodes`` of each month's out-degrees."""
    return D.degree_distribution(D.node_degrees(month_edges, "month"), "out_degree", "month")
