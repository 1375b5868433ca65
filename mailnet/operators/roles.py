"""Behavioural roles of addresses, and pairs likely to write again.

Roles come from k-means clustering (Spark ML) of per-address features:
weighted degrees, distinct correspondents, recipients per send event and the
share of mail sent at weekends or outside office hours. Each feature is
computed by an aggregation that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet.functions import columns as C
from mailnet.operators import degrees as D
from mailnet.operators import reports as R

FEATURES = [
    "log_out_degree", "log_in_degree", "log_n_out", "log_n_in",
    "recipients_per_event", "weekend_share", "night_share",
]
# Office hours in UTC, start inclusive and end exclusive.
OFFICE_START_HOUR, OFFICE_END_HOUR = 7, 19


def address_features(transmissions: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per node with the features in :data:`FEATURES` and raw counts."""
    degrees = D.node_degrees(edges)
    corr = R.distinct_correspondents(edges)
    hour = F.floor(F.pmod(F.unix_seconds("sent_at"), F.lit(86_400)) / 3_600)
    weekday = F.dayofweek(C.utc_date("sent_at"))
    sent = transmissions.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("_sent"),
        F.sum(F.when(weekday.isin(1, 7), 1).otherwise(0)).alias("_weekend"),
        F.sum(F.when((hour < OFFICE_START_HOUR) | (hour >= OFFICE_END_HOUR), 1).otherwise(0)).alias("_night"),
    )
    events = R.send_events(transmissions).groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("_events"))
    joined = degrees.join(corr, "node").join(sent, "node", "left").join(events, "node", "left")
    sent_n = F.coalesce("_sent", F.lit(0))

    def share(c):
        return F.when(sent_n > 0, F.col(c) / sent_n).otherwise(F.lit(0.0))

    return joined.select(
        "node", "out_degree", "in_degree", "n_out", "n_in",
        F.log1p("out_degree").alias("log_out_degree"),
        F.log1p("in_degree").alias("log_in_degree"),
        F.log1p("n_out").alias("log_n_out"),
        F.log1p("n_in").alias("log_n_in"),
        F.when(F.coalesce("_events", F.lit(0)) > 0, F.col("out_degree") / F.col("_events"))
        .otherwise(F.lit(0.0)).alias("recipients_per_event"),
        share("_weekend").alias("weekend_share"),
        share("_night").alias("night_share"),
    )


def _role_names(centres) -> list[str]:
    names = []
    for c in centres:
        out_deg, in_deg, per_event = c[0], c[1], c[4]
        if per_event >= 10:
            names.append("broadcaster")
        elif out_deg >= in_deg + 1:
            names.append("sender")
        elif in_deg >= out_deg + 1:
            names.append("listener")
        elif min(out_deg, in_deg) >= 3:
            names.append("hub")
        else:
            names.append("peer")
    return names


def role_clusters(transmissions: DataFrame, edges: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``node, cluster, role`` plus the features, from k-means on scaled features.

    Each cluster is named from its centre: ``broadcaster`` (many recipients
    per send event), ``sender`` (sends far more than it receives),
    ``listener`` (the reverse), ``hub`` (much mail both ways) or ``peer``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = address_features(transmissions, edges)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="cluster").fit(scaled)
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    centres = [c * std + mean for c in model.clusterCenters()]
    names = _role_names(centres)
    role = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("cluster") + 1)
    return model.transform(scaled).select(
        "node", F.col("cluster").cast("int"), role.alias("role"),
        "out_degree", "in_degree", "n_out", "n_in",
        "recipients_per_event", "weekend_share", "night_share",
    )


def silent_pairs(transmissions: DataFrame, start, end, next_end) -> DataFrame:
    """``a, b, score, wrote_next`` for pairs with earlier mail but none within ``[start, end]``.

    ``a < b``, and mail counts in either direction. Each earlier mail adds
    to the score half as much for every 90 days it lies before ``start``.
    ``wrote_next`` tells whether the pair wrote after ``end``, up to
    ``next_end``. Pairs that never wrote before are not listed: their number
    grows with the square of the addresses.
    """
    sent, age = F.col("sent_at"), F.unix_seconds(F.lit(start)) - F.unix_seconds("sent_at")
    counted = transmissions.where(sent <= F.lit(next_end)).groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(
        F.sum(F.when(sent < F.lit(start), F.pow(F.lit(0.5), age / (90 * 86_400)))).alias("score"),
        F.max(sent.between(F.lit(start), F.lit(end))).alias("wrote"), F.max(sent > F.lit(end)).alias("wrote_next"),
    )
    return counted.where(~F.col("wrote") & F.col("score").isNotNull()).select("a", "b", "score", "wrote_next")
