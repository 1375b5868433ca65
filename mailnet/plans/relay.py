"""Jobs over the mail relay's delivery log.

The relay logs one row per delivery attempt: retries repeat the sender,
recipient and send instant under a new id, and some rows are logged twice
under the same id. The internal network counts each distinct
``(src, dst, sent_at)`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.operators import degrees as D
from mailnet.operators import network as N
from mailnet.plans.archive import DOMAIN, REVIEW_END, REVIEW_START
from mailnet.sources import read_delivery_log

DAY_US = 86_400_000_000


def relay_deliveries_in_domain(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    """Deliveries whose sender and recipient are both valid addresses in ``domain``."""
    return N.filter_domain(read_delivery_log(spark, tables_dir), domain)


def relay_deliveries_without_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose sender and recipient differ as exact strings."""
    return N.drop_self_loops(read_delivery_log(spark, tables_dir))


def relay_distinct_transmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``src, dst, sent_at`` triples of the raw log."""
    return N.distinct_transmissions(read_delivery_log(spark, tables_dir))


def relay_deliveries_in_range(
    spark: SparkSession, tables_dir: str, start=REVIEW_START, end=REVIEW_END
) -> DataFrame:
    """Deliveries sent within ``[start, end]``; no bounds keeps all rows."""
    return N.filter_time_range(read_delivery_log(spark, tables_dir), start, end)


def relay_weighted_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows counted per ordered pair, without cleaning."""
    return N.weighted_network(read_delivery_log(spark, tables_dir))


def relay_weighted_network_in_range(
    spark: SparkSession, tables_dir: str, start=REVIEW_START, end=REVIEW_END
) -> DataFrame:
    """Raw log rows within ``[start, end]`` counted per ordered pair."""
    return N.weighted_network(read_delivery_log(spark, tables_dir), start, end)


def internal_relay_transmissions(deliveries: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """Distinct internal triples: self-sends and outside addresses removed."""
    return N.distinct_transmissions(N.filter_domain(N.drop_self_loops(deliveries), domain))


def relay_internal_edges(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, domain: str = DOMAIN
) -> DataFrame:
    """The relay's internal weighted network, written as the edges table."""
    out = storage.output_dir(spark, out_dir, "relay-network")
    edges = N.weighted_network(internal_relay_transmissions(read_delivery_log(spark, tables_dir), domain))
    return storage.write_table(edges, storage.join_path(out, "edges"))


def relay_internal_degrees(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, domain: str = DOMAIN
) -> DataFrame:
    """``node, out_degree, in_degree`` of the relay network, ranked by out-degree."""
    out = storage.output_dir(spark, out_dir, "relay-network")
    edges = relay_internal_edges(spark, tables_dir, out, domain)
    ranked = D.node_degrees(edges).orderBy(F.col("out_degree").desc(), F.col("node").desc())
    stored = storage.write_table(ranked, storage.join_path(out, "degrees"))
    return stored.orderBy(F.col("out_degree").desc(), F.col("node").desc())


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries logged more than a day after sending (``late``) or before it (``early``).

    Each delivery id appears once; rows with no send instant are ignored.
    """
    log = read_delivery_log(spark, tables_dir).where(F.col("sent_at").isNotNull())
    lag = F.unix_micros("logged_at") - F.unix_micros("sent_at")
    kind = F.when(lag > DAY_US, F.lit("late")).when(lag < 0, F.lit("early"))
    flagged = log.select("delivery_id", "sent_at", "logged_at", lag.alias("lag_us"), kind.alias("kind"))
    return flagged.where(F.col("kind").isNotNull()).distinct()


# DuckDB SQL over the delivery_log table that states what the relay jobs
# above return, used to test them. Instants are returned as UTC timestamps
# without a zone, as Spark returns them in a UTC session. ADDRESS_SQL_PATTERN is the valid-address
# rule for example.com in RE2 syntax, quoted for a SQL string literal.
ADDRESS_SQL_PATTERN = r"^[\p{L}\p{N}!#$%&''*+,\-./=?^_`{|}~]+@([\p{L}\p{N}_]*\.)?example\.com$"

DELIVERIES_IN_DOMAIN_SQL = f"""
SELECT delivery_id, src, dst, timezone('UTC', sent_at) AS sent_at, timezone('UTC', logged_at) AS logged_at
FROM delivery_log
WHERE regexp_full_match(src, '{ADDRESS_SQL_PATTERN}')
  AND regexp_full_match(dst, '{ADDRESS_SQL_PATTERN}')
"""

DELIVERIES_WITHOUT_SELF_LOOPS_SQL = """
SELECT delivery_id, src, dst, timezone('UTC', sent_at) AS sent_at, timezone('UTC', logged_at) AS logged_at
FROM delivery_log WHERE src <> dst
"""

DISTINCT_RELAY_TRANSMISSIONS_SQL = """
SELECT DISTINCT src, dst, timezone('UTC', sent_at) AS sent_at FROM delivery_log
"""

DELIVERIES_IN_REVIEW_PERIOD_SQL = """
SELECT delivery_id, src, dst, timezone('UTC', sent_at) AS sent_at, timezone('UTC', logged_at) AS logged_at
FROM delivery_log
WHERE sent_at BETWEEN TIMESTAMPTZ '2000-10-01 00:00:00+00' AND TIMESTAMPTZ '2001-09-01 00:00:00+00'
"""

RELAY_PAIR_COUNTS_SQL = """
SELECT src, dst, count(*) AS weight FROM delivery_log GROUP BY src, dst
"""

RELAY_PAIR_COUNTS_IN_REVIEW_PERIOD_SQL = """
SELECT src, dst, count(*) AS weight FROM delivery_log
WHERE sent_at BETWEEN TIMESTAMPTZ '2000-10-01 00:00:00+00' AND TIMESTAMPTZ '2001-09-01 00:00:00+00'
GROUP BY src, dst
"""

RELAY_INTERNAL_EDGES_SQL = f"""
SELECT src, dst, count(*) AS weight FROM (
  SELECT DISTINCT src, dst, sent_at FROM delivery_log
  WHERE src <> dst
    AND regexp_full_match(src, '{ADDRESS_SQL_PATTERN}')
    AND regexp_full_match(dst, '{ADDRESS_SQL_PATTERN}')
) GROUP BY src, dst
"""

RELAY_INTERNAL_DEGREES_SQL = f"""
WITH e AS ({RELAY_INTERNAL_EDGES_SQL}),
ends AS (
  SELECT src AS node, weight AS o, 0 AS i FROM e
  UNION ALL SELECT dst AS node, 0 AS o, weight AS i FROM e
)
SELECT node, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
FROM ends GROUP BY node ORDER BY out_degree DESC, node DESC
"""

LATE_DELIVERIES_SQL = """
SELECT DISTINCT delivery_id, timezone('UTC', sent_at) AS sent_at, timezone('UTC', logged_at) AS logged_at, lag_us,
       CASE WHEN lag_us > 86400000000 THEN 'late' ELSE 'early' END AS kind
FROM (
  SELECT delivery_id, sent_at, logged_at, epoch_us(logged_at) - epoch_us(sent_at) AS lag_us
  FROM delivery_log WHERE sent_at IS NOT NULL
) WHERE lag_us > 86400000000 OR lag_us < 0
"""
