"""Report operators over transmissions, edges and node degrees.

Every grouping here is an aggregation that combines map-side, so a busy
sender, a mailing list that receives much mail or one huge send event never
sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.operators import degrees as D


def top_nodes(degrees: DataFrame, column: str, k: int = 10) -> DataFrame:
    """``rank, node, degree``: the first ``k`` nodes by ``column`` then node, both descending.

    Taking the first ``k`` is the purpose of the report; Spark keeps only
    ``k`` rows per partition before merging them.
    """
    order = [F.col("degree").desc(), F.col("node").desc()]
    top = degrees.select("node", F.col(column).alias("degree")).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "node", "degree").orderBy("rank")


def heaviest_edges(edges: DataFrame, k: int = 10) -> DataFrame:
    """Every edge at least as heavy as the ``k``-th heaviest, ties included."""
    kth = edges.select("weight").orderBy(F.col("weight").desc()).limit(k).agg(F.min("weight"))
    return edges.where(F.col("weight") >= kth.scalar()).select("src", "dst", "weight")


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``a, b, w_ab, w_ba`` for address pairs that wrote to each other, ``a < b``."""
    forward = F.col("src") < F.col("dst")
    both = edges.where(F.col("src") != F.col("dst")).groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.sum(F.when(forward, F.col("weight"))).alias("w_ab"), F.sum(F.when(~forward, F.col("weight"))).alias("w_ba"))
    return both.where("w_ab is not null and w_ba is not null")


def distinct_correspondents(edges: DataFrame) -> DataFrame:
    """``node, n_out, n_in``: distinct addresses written to and heard from."""
    ones = edges.select("src", "dst", F.lit(1).cast("long").alias("weight"))
    counted = D.node_degrees(ones)
    return counted.select("node", F.col("out_degree").alias("n_out"), F.col("in_degree").alias("n_in"))


def pair_contact_span(transmissions: DataFrame) -> DataFrame:
    """``src, dst, first_sent_at, last_sent_at, weight`` per ordered pair."""
    return transmissions.groupBy("src", "dst").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count(F.lit(1)).alias("weight"),
    )


def new_pairs_per_month(spans: DataFrame) -> DataFrame:
    """``month, new_pairs``: pairs whose first contact falls in each UTC month."""
    return (
        spans.groupBy(C.utc_month("first_sent_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_pairs"))
        .orderBy("month")
    )


def daily_sender_volume(transmissions: DataFrame) -> DataFrame:
    """``src, day, n``: transmissions each address sent per UTC day."""
    return transmissions.groupBy("src", C.utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )


def send_events(transmissions: DataFrame) -> DataFrame:
    """``src, sent_at, n_recipients`` per distinct send event.

    Transmissions are distinct triples, so counting rows per event counts
    distinct recipients.
    """
    return transmissions.groupBy("src", "sent_at").agg(F.count(F.lit(1)).alias("n_recipients"))


def recipients_per_event_distribution(transmissions: DataFrame) -> DataFrame:
    """``size, n_events``: how many send events reached each number of recipients."""
    return (
        send_events(transmissions)
        .groupBy(F.col("n_recipients").alias("size"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .orderBy("size")
    )


def broadcast_events(transmissions: DataFrame, min_recipients: int = 50) -> DataFrame:
    """Send events that reached at least ``min_recipients`` distinct recipients."""
    return send_events(transmissions).where(F.col("n_recipients") >= min_recipients)


def reply_times(transmissions: DataFrame, window_s: int = 7 * 86_400) -> DataFrame:
    """``node, received, answered, median_reply_s`` of every address that received mail.

    A transmission is answered by the receiver's next one back to its sender,
    later than the same second and at most ``window_s`` seconds after. One mail
    back may answer several. The median is null where nothing was answered.
    """
    at, up = F.unix_seconds("sent_at"), F.col("src") < F.col("dst")
    week = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst")).orderBy(at).rangeBetween(1, window_s)
    back = F.when(up, F.min(F.when(~up, at)).over(week)).otherwise(F.min(F.when(up, at)).over(week))
    return transmissions.select(F.col("dst").alias("node"), (back - at).alias("reply_s")).groupBy("node").agg(
        F.count(F.lit(1)).alias("received"), F.count("reply_s").alias("answered"),
        F.percentile("reply_s", F.lit(0.5)).alias("median_reply_s"),
    )


def activity_spikes(transmissions: DataFrame, weeks: int = 20, least_score: int = 3) -> DataFrame:
    """``src, week, n, baseline_mean, score`` of the weeks in which an address sent unusually many mails.

    ``n`` counts send events, and ``week`` is a Monday in UTC. The score is the
    distance from the mean of the ``weeks`` weeks before, silent ones included,
    in standard deviations of at least 1. Weeks with a score above
    ``least_score`` are listed, except in an address's first ``weeks`` weeks.
    """
    week = F.trunc(C.utc_date("sent_at"), "week")
    weekly = send_events(transmissions).groupBy("src", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    sender = Window.partitionBy("src")
    before = sender.orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    zero = F.lit(0).cast("long")
    judged = weekly.select(
        "src", "week", "n", F.min("week").over(sender).alias("first"),
        F.coalesce(F.sum("n").over(before), zero).alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), zero).alias("squares"),
    ).where(F.date_add("first", 7 * weeks) <= F.col("week"))
    # Both sides of the fraction are ``weeks`` times as large, so that they stay whole numbers up to the root.
    above = weeks * F.col("n") - F.col("total")
    spread = F.greatest(F.lit(float(weeks)), F.sqrt(weeks * F.col("squares") - F.col("total") * F.col("total")))
    return judged.select(
        "src", "week", "n", (F.col("total") / weeks).alias("baseline_mean"), (above / spread).alias("score")
    ).where(F.col("score") > least_score)


def edge_weight_distribution(edges: DataFrame) -> DataFrame:
    """``weight, n_edges`` ascending."""
    return edges.groupBy("weight").agg(F.count(F.lit(1)).alias("n_edges")).orderBy("weight")


def joint_degree_distribution(node_degrees: DataFrame) -> DataFrame:
    """``out_degree, in_degree, n_nodes``."""
    return (
        node_degrees.groupBy("out_degree", "in_degree")
        .agg(F.count(F.lit(1)).alias("n_nodes"))
        .orderBy("out_degree", "in_degree")
    )


def external_correspondents(external: DataFrame) -> DataFrame:
    """``address, n_senders, n_transmissions`` of outside addresses written to.

    ``external`` holds ``src, token, sent_at`` rows. Distinct triples are
    formed first; senders are then counted per address from one row per
    ``(address, sender)``, so no exact distinct count has to hold a whole
    address's senders in one place.
    """
    triples = external.select("src", "token", "sent_at").distinct()
    per_sender = triples.groupBy("token", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.groupBy(F.col("token").alias("address")).agg(
        F.count(F.lit(1)).alias("n_senders"), F.sum("n").alias("n_transmissions")
    )


def degree_shift(first: DataFrame, second: DataFrame) -> DataFrame:
    """``node, out_first, out_second, delta`` from two ``node, out_degree`` tables."""
    a = first.select("node", F.col("out_degree").alias("out_first"))
    b = second.select("node", F.col("out_degree").alias("out_second"))
    joined = a.join(b, "node", "full_outer")
    o1 = F.coalesce("out_first", F.lit(0).cast("long"))
    o2 = F.coalesce("out_second", F.lit(0).cast("long"))
    return joined.select("node", o1.alias("out_first"), o2.alias("out_second"), (o2 - o1).alias("delta"))


def traffic_cube(transmissions: DataFrame) -> DataFrame:
    """``sender_domain, month, weekday, transmissions, senders`` with all subtotals; null stands for "all".

    Months and weekdays (1 for Monday) are those of the UTC send date. Mail is
    counted per sender first, so the subtotals are formed from few rows.
    """
    day = C.utc_date("sent_at")
    per_sender = transmissions.groupBy(
        "src", F.substring_index("src", "@", -1).alias("sender_domain"), C.utc_month("sent_at").alias("month"),
        (F.weekday(day) + 1).alias("weekday"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_sender.cube("sender_domain", "month", "weekday").agg(
        F.sum("n").alias("transmissions"), F.count_distinct("src").alias("senders"))
