"""Jobs over a header export: header fields of stored message copies.

An export holds one row per stored copy of a message with its raw From, To,
Cc, Bcc and Date values. The same reading rules apply as for raw messages,
so a network built from an export is comparable to one built from an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.functions import columns as C
from mailnet.functions.bounds import check_range
from mailnet.operators import messages as M
from mailnet.operators import network as N
from mailnet.plans.archive import DOMAIN, REVIEW_END, REVIEW_START
from mailnet.plans.sql_patterns import EXPORT_ADDRESS, EXPORT_DATE, EXPORT_WS
from mailnet.sources import read_header_export


def export_sent_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, mailbox, sent_at, malformed`` of every exported row."""
    return M.parse_sent_at(read_header_export(spark, tables_dir))


def export_recipient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, mailbox, recipients`` of every exported row."""
    return M.recipient_lists(read_header_export(spark, tables_dir))


def export_recipient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``src, dst, sent_at`` row per exported row and recipient token."""
    return M.explode_recipients(read_header_export(spark, tables_dir))


def export_envelopes(rows: DataFrame) -> DataFrame:
    """Exported rows as envelopes with a quarantine reason, as for raw mail."""
    prepared = rows.select(
        "message_id", "mailbox", "date_raw",
        C.strip_leading_whitespace("from_raw").alias("src"),
        F.array_remove(C.split_recipient_tokens("to_raw", "cc_raw", "bcc_raw"), "").alias("recipients"),
    )
    dated = M.with_sent_at(prepared)
    reason = (
        F.when(F.col("date_raw").isNull(), F.lit(M.NO_DATE))
        .when(F.col("sent_at").isNull(), F.lit(M.BAD_DATE))
        .when(F.col("src").isNull() & (F.size("recipients") > 0), F.lit(M.NO_SENDER))
    )
    return dated.select("message_id", "mailbox", reason.alias("reason"), "src", "sent_at", "recipients")


def export_transmissions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, domain: str = DOMAIN
) -> DataFrame:
    """Distinct internal transmissions of the export, written with its quarantine."""
    out = storage.output_dir(spark, out_dir, "export-network")
    env = export_envelopes(read_header_export(spark, tables_dir)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
    )
    staged = storage.write_table(env, storage.join_path(out, "envelopes"), partition_by=["status"])
    transmissions = N.email_network(staged.where(F.col("status") == "ok"), domain)
    return storage.write_table(transmissions, storage.join_path(out, "transmissions"))


def export_edges_in_range(
    spark: SparkSession, tables_dir: str, start=REVIEW_START, end=REVIEW_END,
    out_dir: str | None = None, domain: str = DOMAIN,
) -> DataFrame:
    """The export's weighted network within ``[start, end]``, written."""
    check_range(start, end)
    out = storage.output_dir(spark, out_dir, "export-network")
    transmissions = export_transmissions(spark, tables_dir, out, domain)
    edges = N.weighted_network(transmissions, start, end)
    return storage.write_table(edges, storage.join_path(out, "edges_in_range"))


# DuckDB SQL over the header_export table that states what the export jobs
# above return, used to test them.
_EXPORT_DATED = f"""
WITH stripped AS (
  SELECT *, regexp_replace(date_raw, '^{EXPORT_WS}+', '') AS v FROM header_export
), cut AS (
  SELECT *, CASE WHEN length(v) > 6 THEN left(v, length(v) - 6) ELSE '' END AS c FROM stripped
), parts AS (
  SELECT *, regexp_full_match(c, '{EXPORT_DATE}') AS ok,
         regexp_extract(c, '{EXPORT_DATE}', ['d', 'mon', 'y', 'h', 'mi', 's', 'sign', 'oh', 'om', 'z']) AS p
  FROM cut
), nums AS (
  SELECT *,
    try_cast(p.d AS INTEGER) AS dd,
    (instr('jan feb mar apr may jun jul aug sep oct nov dec', lower(p.mon)) + 3) // 4 AS mm,
    try_cast(p.y AS INTEGER) AS yy,
    CASE WHEN p.z = 'Z' THEN 0
         ELSE (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
              * (try_cast(p.oh AS INTEGER) * 60 + try_cast(p.om AS INTEGER)) END AS off_min
  FROM parts
), dated AS (
  SELECT *,
    CASE WHEN ok AND yy >= 1 AND abs(off_min) <= 1080
              AND dd <= day(last_day(make_date(yy, mm, 1)))
         THEN make_timestamp(yy, mm, dd, try_cast(p.h AS INTEGER), try_cast(p.mi AS INTEGER),
                             try_cast(p.s AS DOUBLE)) - to_minutes(off_min)
    END AS sent_at
  FROM nums
)
"""

EXPORT_SENT_AT_SQL = _EXPORT_DATED + """
SELECT message_id, mailbox, sent_at, sent_at IS NULL AS malformed FROM dated
"""

_EXPORT_TOKENS = f"""
, tokens AS (
  SELECT *, list_filter(
      list_transform(string_split(concat_ws(',', to_raw, cc_raw, bcc_raw), ','),
                     lambda t: regexp_replace(t, '^{EXPORT_WS}+|{EXPORT_WS}+$', '', 'g')),
      lambda t: t <> '') AS recipients,
    regexp_replace(from_raw, '^{EXPORT_WS}+', '') AS src
  FROM dated
)
"""

EXPORT_RECIPIENT_LISTS_SQL = _EXPORT_DATED + _EXPORT_TOKENS + """
SELECT message_id, mailbox, recipients FROM tokens
"""

EXPORT_RECIPIENT_ROWS_SQL = _EXPORT_DATED + _EXPORT_TOKENS + """
SELECT src, unnest(recipients) AS dst, sent_at FROM tokens
WHERE sent_at IS NOT NULL AND src IS NOT NULL
"""

EXPORT_TRANSMISSIONS_SQL = f"""
SELECT DISTINCT src, dst, sent_at FROM ({EXPORT_RECIPIENT_ROWS_SQL})
WHERE src <> dst AND regexp_full_match(src, '{EXPORT_ADDRESS}')
  AND regexp_full_match(dst, '{EXPORT_ADDRESS}')
"""

EXPORT_EDGES_IN_REVIEW_PERIOD_SQL = f"""
SELECT src, dst, count(*) AS weight FROM ({EXPORT_TRANSMISSIONS_SQL})
WHERE sent_at BETWEEN TIMESTAMP '2000-10-01 00:00:00' AND TIMESTAMP '2001-09-01 00:00:00'
GROUP BY src, dst
"""
