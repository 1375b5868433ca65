"""Jobs that build the communication network from a raw mail archive.

The archive is scanned once. Each record becomes an envelope (sender, send
instant, recipient tokens, or the reason it is unusable), and the envelopes
are written as a stage table partitioned by status. Quarantine, transmissions
and everything downstream read that stage table, so the payloads, by far the
largest part of an archive, are read and decoded exactly once.

Every job takes ``(spark, tables_dir)`` first, where ``tables_dir`` is a
folder of Parquet tables (see :mod:`mailnet.sources.tables`), and writes its
outputs under ``out_dir`` (a fresh folder under the shared checkpoint folder
when not given).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import schemas, storage
from mailnet.operators import degrees as D
from mailnet.operators import messages as M
from mailnet.operators import network as N
from mailnet.functions.bounds import check_range
from mailnet.sources import read_archive, read_mail_archive

DOMAIN = "example.com"
# The review period used by the standard report: both bounds inclusive.
REVIEW_START = datetime(2000, 10, 1, tzinfo=timezone.utc)
REVIEW_END = datetime(2001, 9, 1, tzinfo=timezone.utc)

OK = "ok"
QUARANTINED = "quarantined"


class MalformedMessageError(ValueError):
    """Raised in ``on_malformed="fail"`` mode when a message is malformed."""


def stage_envelopes(archive: DataFrame, path: str, extra_headers: dict[str, str] | None = None) -> DataFrame:
    """Write the envelopes of ``archive`` at ``path``, partitioned by status."""
    env = M.message_envelopes(archive, extra_headers).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(QUARANTINED))
    )
    return storage.write_table(env, path, partition_by=["status"])


def raise_if_malformed(envelopes: DataFrame, sample: int = 5) -> None:
    """Fail with a few examples if any envelope is a malformed message."""
    bad = (
        envelopes.where((F.col("status") == QUARANTINED) & F.col("reason").isin(*M.MALFORMED_REASONS))
        .select("record_key", "reason")
        .limit(sample)
        .collect()
    )
    if bad:
        listed = ", ".join(f"{r.record_key} ({r.reason})" for r in bad)
        raise MalformedMessageError(f"malformed messages in the archive: {listed}")


@dataclass
class ArchiveNetwork:
    """Stored stages of one archive's network, built on demand."""

    spark: SparkSession
    out_dir: str
    domain: str
    envelopes: DataFrame
    _tables: dict[str, DataFrame] = field(default_factory=dict)

    def _stored(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = storage.write_table(build(), storage.join_path(self.out_dir, name))
        return self._tables[name]

    def quarantine(self) -> DataFrame:
        """Records that give no well-formed message, with the reason."""
        return M.quarantine(self.envelopes.where(F.col("status") == QUARANTINED))

    def quarantine_counts(self) -> DataFrame:
        """Number of quarantined records per reason, stored."""
        return self._stored(
            "quarantine_counts",
            lambda: self.quarantine().groupBy("reason").agg(F.count(F.lit(1)).alias("records")),
        )

    def ok_envelopes(self) -> DataFrame:
        return self.envelopes.where(F.col("status") == OK)

    def transmissions(self) -> DataFrame:
        """Distinct internal ``src, dst, sent_at`` triples, stored."""
        return self._stored(
            "transmissions", lambda: N.email_network(self.ok_envelopes(), self.domain)
        )

    def edges(self) -> DataFrame:
        """The weighted network ``src, dst, weight``, stored."""
        return self._stored("edges", lambda: N.weighted_network(self.transmissions()))

    def edges_in_range(self, start, end) -> DataFrame:
        """The weighted network of transmissions within ``[start, end]``, stored."""
        return self._stored(
            "edges_in_range", lambda: N.weighted_network(self.transmissions(), start, end)
        )

    def node_degrees(self) -> DataFrame:
        """``node, out_degree, in_degree`` of every node, stored."""
        return self._stored("node_degrees", lambda: D.node_degrees(self.edges()))

    def ranking(self, column: str) -> DataFrame:
        """``degree, node`` by ``column`` descending, then node descending; stored in order."""
        name = f"{column}_ranking"
        stored = self._stored(name, lambda: D.ranked(self.node_degrees(), column))
        return stored.orderBy(F.col("degree").desc(), F.col("node").desc())

    def distribution(self, column: str) -> DataFrame:
        """``degree, n_nodes`` of ``column`` ascending; stored in order."""
        stored = self._stored(
            f"{column}_distribution", lambda: D.degree_distribution(self.node_degrees(), column)
        )
        return stored.orderBy("degree")


def build_archive_network(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    domain: str = DOMAIN,
    on_malformed: str = "drop",
) -> ArchiveNetwork:
    """The network of the ``mail_archive`` table of a folder; see :func:`network_of`."""
    return network_of(read_mail_archive(spark, tables_dir), out_dir, domain, on_malformed)


def network_of(
    archive: DataFrame, out_dir: str | None = None, domain: str = DOMAIN, on_malformed: str = "drop"
) -> ArchiveNetwork:
    """Scan an archive once and stage its envelopes.

    ``archive`` has ``record_key, payload`` and may have ``ingested_at``. With ``on_malformed="fail"`` a malformed message raises
    :class:`MalformedMessageError`; undecodable records are quarantined in
    both modes.
    """
    if on_malformed not in M.ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {M.ON_MALFORMED}, got {on_malformed!r}")
    spark = archive.sparkSession
    out = storage.output_dir(spark, out_dir, "archive-network")
    env = stage_envelopes(archive, storage.join_path(out, "envelopes"))
    if on_malformed == "fail":
        raise_if_malformed(env)
    net = ArchiveNetwork(spark, out, domain, env)
    net.quarantine_counts()
    return net


def archive_to_transmissions(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """Distinct internal transmissions ``src, dst, sent_at`` of the archive."""
    return build_archive_network(spark, tables_dir, out_dir, domain, on_malformed).transmissions()


def archive_to_edges(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """The archive's weighted network ``src, dst, weight``."""
    return build_archive_network(spark, tables_dir, out_dir, domain, on_malformed).edges()


def archive_to_edges_in_range(
    spark, tables_dir, start=REVIEW_START, end=REVIEW_END, out_dir=None, domain=DOMAIN,
    on_malformed="drop",
):
    """The weighted network of transmissions sent within ``[start, end]``."""
    check_range(start, end)
    net = build_archive_network(spark, tables_dir, out_dir, domain, on_malformed)
    return net.edges_in_range(start, end)


def archive_to_out_degrees(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """Every node's weighted out-degree, ranked: ``degree, node``."""
    return build_archive_network(spark, tables_dir, out_dir, domain, on_malformed).ranking("out_degree")


def archive_to_in_degrees(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """Every node's weighted in-degree, ranked: ``degree, node``."""
    return build_archive_network(spark, tables_dir, out_dir, domain, on_malformed).ranking("in_degree")


def archive_to_out_degree_distribution(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """Number of nodes per out-degree: ``degree, n_nodes`` ascending."""
    net = build_archive_network(spark, tables_dir, out_dir, domain, on_malformed)
    return net.distribution("out_degree")


def archive_to_in_degree_distribution(spark, tables_dir, out_dir=None, domain=DOMAIN, on_malformed="drop"):
    """Number of nodes per in-degree: ``degree, n_nodes`` ascending."""
    net = build_archive_network(spark, tables_dir, out_dir, domain, on_malformed)
    return net.distribution("in_degree")


def archive_network_nodes(spark, tables_dir, out_dir=None, domain=DOMAIN):
    """Every address at either end of an edge of the archive's network."""
    return N.network_nodes(build_archive_network(spark, tables_dir, out_dir, domain).edges())


def archive_quarantine(spark, tables_dir, out_dir=None):
    """Every stored record that yields no well-formed message, with the reason."""
    net = build_archive_network(spark, tables_dir, out_dir)
    return storage.write_table(net.quarantine(), storage.join_path(net.out_dir, "quarantine"))


def archive_decoded_messages(spark, tables_dir):
    """``record_key, text`` of every record whose payload is strict UTF-8."""
    return M.decode_messages(read_mail_archive(spark, tables_dir))


def archive_headers(spark, tables_dir):
    """From, To, Cc, Bcc and Date values of every decodable stored message."""
    return M.parse_headers(archive_decoded_messages(spark, tables_dir))


def network_report(
    spark, tables_dir, out_dir=None, domain=DOMAIN, start=REVIEW_START, end=REVIEW_END,
    on_malformed="drop",
):
    """The full network report from one archive scan.

    Writes transmissions, edges, edges in ``[start, end]``, both degree
    rankings and both distributions under ``out_dir``, and returns the node
    table ``node, out_degree, in_degree``.
    """
    check_range(start, end)
    return _write_report(build_archive_network(spark, tables_dir, out_dir, domain, on_malformed), start, end)


def sequence_archive_report(
    spark, archive_path, out_dir=None, domain=DOMAIN, start=REVIEW_START, end=REVIEW_END,
    on_malformed="drop",
):
    """:func:`network_report` of a SequenceFile archive, with its quarantine written too."""
    check_range(start, end)
    net = network_of(read_archive(spark, archive_path), out_dir, domain, on_malformed)
    storage.write_table(net.quarantine(), storage.join_path(net.out_dir, "quarantine"))
    return _write_report(net, start, end)


def _write_report(net: ArchiveNetwork, start, end) -> DataFrame:
    net.transmissions()
    net.edges()
    net.edges_in_range(start, end)
    for column in ("out_degree", "in_degree"):
        net.ranking(column)
        net.distribution(column)
    return net.node_degrees()


# DuckDB SQL over the mail_archive table that states what the archive jobs
# above return, used to test them. It reads mail with RE2 patterns of its own
# and the Date rule shared with the header-export SQL; instants are returned
# as UTC timestamps without a zone.
def _archive_sql_base() -> str:
    from mailnet.plans.sql_patterns import EXPORT_ADDRESS, EXPORT_DATE, EXPORT_WS

    block = r"^(?:(?:From |[!-9;-~]*:|[ \t])[^\r\n]*(?:\r\n|\r|\n|$))*"

    def field(name: str) -> str:
        pat = r"(?:^|\n)(?i:" + name + r"):[ \t]*([^\n]*(?:\n[ \t][^\n]*)*)"
        return (f"CASE WHEN regexp_matches(block, '{pat}') "
                f"THEN regexp_extract(block, '{pat}', 1) END")

    return f"""
WITH decoded AS (
  SELECT record_key, timezone('UTC', ingested_at) AS ingested_at, payload IS NULL AS is_null,
         try(decode(payload)) AS text
  FROM mail_archive
), blocks AS (
  SELECT *, regexp_replace(regexp_extract(text, '{block}', 0), '\\r\\n?', chr(10), 'g') AS block
  FROM decoded
), fields AS (
  SELECT *, {field("From")} AS src, {field("To")} AS to_raw, {field("Cc")} AS cc_raw,
         {field("Bcc")} AS bcc_raw, {field("Date")} AS date_raw
  FROM blocks
), stripped AS (
  SELECT *, regexp_replace(date_raw, '^{EXPORT_WS}+', '') AS v FROM fields
), cut AS (
  SELECT *, CASE WHEN length(v) > 6 THEN left(v, length(v) - 6) ELSE '' END AS c FROM stripped
), parts AS (
  SELECT *, regexp_full_match(c, '{EXPORT_DATE}') AS ok,
         regexp_extract(c, '{EXPORT_DATE}', ['d', 'mon', 'y', 'h', 'mi', 's', 'sign', 'oh', 'om', 'z']) AS p
  FROM cut
), nums AS (
  SELECT *, try_cast(p.d AS INTEGER) AS dd,
    (instr('jan feb mar apr may jun jul aug sep oct nov dec', lower(p.mon)) + 3) // 4 AS mm,
    try_cast(p.y AS INTEGER) AS yy,
    CASE WHEN p.z = 'Z' THEN 0 ELSE (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
         * (try_cast(p.oh AS INTEGER) * 60 + try_cast(p.om AS INTEGER)) END AS off_min
  FROM parts
), dated AS (
  SELECT *, CASE WHEN ok AND yy >= 1 AND abs(off_min) <= 1080 AND dd <= day(last_day(make_date(yy, mm, 1)))
    THEN make_timestamp(yy, mm, dd, try_cast(p.h AS INTEGER), try_cast(p.mi AS INTEGER),
                        try_cast(p.s AS DOUBLE)) - to_minutes(off_min) END AS sent_at
  FROM nums
), envelopes AS (
  SELECT record_key, ingested_at, src, sent_at,
    list_filter(list_transform(string_split(concat_ws(',', to_raw, cc_raw, bcc_raw), ','),
                lambda t: regexp_replace(t, '^{EXPORT_WS}+|{EXPORT_WS}+$', '', 'g')),
                lambda t: t <> '') AS recipients,
    date_raw, is_null, text
  FROM dated
), reasons AS (
  SELECT *, CASE WHEN is_null THEN 'null_payload' WHEN text IS NULL THEN 'bad_utf8'
    WHEN date_raw IS NULL THEN 'no_date' WHEN sent_at IS NULL THEN 'bad_date'
    WHEN src IS NULL AND len(recipients) > 0 THEN 'no_sender' END AS reason
  FROM envelopes
), transmissions AS (
  SELECT DISTINCT src, dst, sent_at FROM (
    SELECT src, unnest(recipients) AS dst, sent_at FROM reasons WHERE reason IS NULL)
  WHERE src <> dst AND regexp_full_match(src, '{EXPORT_ADDRESS}')
    AND regexp_full_match(dst, '{EXPORT_ADDRESS}')
), edges AS (
  SELECT src, dst, count(*) AS weight FROM transmissions GROUP BY src, dst
), degrees AS (
  SELECT node, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
    SELECT src AS node, weight AS o, 0 AS i FROM edges
    UNION ALL SELECT dst AS node, 0 AS o, weight AS i FROM edges) GROUP BY node
)
"""


_ARCHIVE_SQL = _archive_sql_base()

ARCHIVE_TRANSMISSIONS_SQL = _ARCHIVE_SQL + "SELECT src, dst, sent_at FROM transmissions"
ARCHIVE_EDGES_SQL = _ARCHIVE_SQL + "SELECT src, dst, weight FROM edges"
ARCHIVE_EDGES_IN_REVIEW_PERIOD_SQL = _ARCHIVE_SQL + """
SELECT src, dst, count(*) AS weight FROM transmissions
WHERE sent_at BETWEEN TIMESTAMP '2000-10-01 00:00:00' AND TIMESTAMP '2001-09-01 00:00:00'
GROUP BY src, dst"""
ARCHIVE_OUT_DEGREES_SQL = _ARCHIVE_SQL + (
    "SELECT out_degree AS degree, node FROM degrees ORDER BY degree DESC, node DESC")
ARCHIVE_IN_DEGREES_SQL = _ARCHIVE_SQL + (
    "SELECT in_degree AS degree, node FROM degrees ORDER BY degree DESC, node DESC")
ARCHIVE_OUT_DEGREE_DISTRIBUTION_SQL = _ARCHIVE_SQL + (
    "SELECT out_degree AS degree, count(*) AS n_nodes FROM degrees GROUP BY out_degree ORDER BY degree")
ARCHIVE_IN_DEGREE_DISTRIBUTION_SQL = _ARCHIVE_SQL + (
    "SELECT in_degree AS degree, count(*) AS n_nodes FROM degrees GROUP BY in_degree ORDER BY degree")
ARCHIVE_NODE_DEGREES_SQL = _ARCHIVE_SQL + "SELECT node, out_degree, in_degree FROM degrees"
ARCHIVE_NODES_SQL = _ARCHIVE_SQL + "SELECT node FROM degrees"
ARCHIVE_QUARANTINE_SQL = _ARCHIVE_SQL + (
    "SELECT record_key, ingested_at, reason FROM reasons WHERE reason IS NOT NULL")
ARCHIVE_DECODED_SQL = _ARCHIVE_SQL + "SELECT record_key, text FROM decoded WHERE text IS NOT NULL"
ARCHIVE_HEADERS_SQL = _ARCHIVE_SQL + (
    "SELECT record_key, src AS from_raw, to_raw, cc_raw, bcc_raw, date_raw FROM fields WHERE text IS NOT NULL")
