"""Report jobs over the archive's network.

These jobs compose the archive pipeline lazily (scan, envelopes,
transmissions, edges) with a report operator, so Catalyst plans each report
end to end: only the columns a report needs are read and every aggregation
is partial before its shuffle. Jobs that combine several archive stages use
the staged build of :mod:`mailnet.plans.archive` instead, which scans the
archive once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.functions import columns as C
from mailnet.operators import approx as X
from mailnet.operators import degrees as D
from mailnet.operators import history
from mailnet.operators import messages as M
from mailnet.operators import network as N
from mailnet.operators import periods as P
from mailnet.operators import reports as R
from mailnet.operators.motifs import follow_up_counts
from mailnet.plans.archive import DOMAIN, build_archive_network
from mailnet.sources import read_mail_archive, read_time_ranges


def archive_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_envelopes(read_mail_archive(spark, tables_dir))


def archive_transmissions(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    """Lazy distinct internal transmissions of the archive."""
    return N.email_network(archive_envelopes(spark, tables_dir), domain)


def stored_transmissions(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    """The archive's transmissions, written once for jobs that read them more than once."""
    return storage.write_table(archive_transmissions(spark, tables_dir, domain), storage.fresh_dir(spark, "transmissions"))


def archive_edges(spark: SparkSession, tables_dir: str, domain: str = DOMAIN) -> DataFrame:
    """Lazy weighted network of the archive."""
    return N.weighted_network(archive_transmissions(spark, tables_dir, domain))


def top_senders(spark, tables_dir, k: int = 10, domain: str = DOMAIN):
    """``rank, node, degree``: the ``k`` addresses with the highest out-degree."""
    return R.top_nodes(D.node_degrees(archive_edges(spark, tables_dir, domain)), "out_degree", k)


def top_recipients(spark, tables_dir, k: int = 10, domain: str = DOMAIN):
    """``rank, node, degree``: the ``k`` addresses with the highest in-degree."""
    return R.top_nodes(D.node_degrees(archive_edges(spark, tables_dir, domain)), "in_degree", k)


def top_pairs(spark, tables_dir, k: int = 10, domain: str = DOMAIN):
    """Edges at least as heavy as the ``k``-th heaviest, ties included."""
    return R.heaviest_edges(archive_edges(spark, tables_dir, domain), k)


def reciprocal_pairs(spark, tables_dir, domain: str = DOMAIN):
    """Pairs that wrote to each other, with the weight each way."""
    return R.reciprocal_pairs(archive_edges(spark, tables_dir, domain))


def distinct_correspondents(spark, tables_dir, domain: str = DOMAIN):
    """``node, n_out, n_in``: distinct addresses each node wrote to and heard from."""
    return R.distinct_correspondents(archive_edges(spark, tables_dir, domain))


def pair_contact_span(spark, tables_dir, domain: str = DOMAIN):
    """First and last contact and weight of every ordered pair."""
    return R.pair_contact_span(archive_transmissions(spark, tables_dir, domain))


def new_pairs_per_month(spark, tables_dir, domain: str = DOMAIN):
    """Number of ordered pairs whose first mail falls in each UTC month."""
    return R.new_pairs_per_month(R.pair_contact_span(archive_transmissions(spark, tables_dir, domain)))


def daily_sender_volume(spark, tables_dir, domain: str = DOMAIN):
    """Internal transmissions each address sent per UTC day."""
    return R.daily_sender_volume(archive_transmissions(spark, tables_dir, domain))


def recipients_per_message_distribution(spark, tables_dir, domain: str = DOMAIN):
    """How many send events reached each number of internal recipients."""
    return R.recipients_per_event_distribution(archive_transmissions(spark, tables_dir, domain))


def broadcast_messages(spark, tables_dir, min_recipients: int = 50, domain: str = DOMAIN):
    """Send events with at least ``min_recipients`` internal recipients."""
    return R.broadcast_events(archive_transmissions(spark, tables_dir, domain), min_recipients)


def reply_times(spark, tables_dir, domain: str = DOMAIN):
    """How much of the mail each address received it answered within a week, and how quickly."""
    return R.reply_times(archive_transmissions(spark, tables_dir, domain))


def sender_activity_spikes(spark, tables_dir, domain: str = DOMAIN):
    """Weeks in which an address sent far more mails than in its previous twenty weeks."""
    return R.activity_spikes(archive_transmissions(spark, tables_dir, domain))


def temporal_motif_counts(spark, tables_dir, domain: str = DOMAIN):
    """``motif, n``: how internal mail follows on mail within an hour."""
    return follow_up_counts(archive_transmissions(spark, tables_dir, domain))


def traffic_cube(spark, tables_dir, domain: str = DOMAIN):
    """Internal mail by the sender's subdomain, month and weekday, with all subtotals."""
    return R.traffic_cube(archive_transmissions(spark, tables_dir, domain))


def network_as_of(spark, tables_dir, out_dir=None, domain: str = DOMAIN):
    """Every weight that each pair has held, and when it was known; written with the archive's quarantine.

    :func:`mailnet.operators.history.edges_as_of` gives the network at an instant from it.
    """
    net = build_archive_network(spark, tables_dir, out_dir, domain)
    storage.write_table(net.quarantine(), storage.join_path(net.out_dir, "quarantine"))
    known = history.known_transmissions(net.ok_envelopes(), domain)
    return storage.write_table(history.edge_history(known), storage.join_path(net.out_dir, "edge_history"))


def edge_weight_distribution(spark, tables_dir, domain: str = DOMAIN):
    """Number of edges per weight, ascending."""
    return R.edge_weight_distribution(archive_edges(spark, tables_dir, domain))


def joint_degree_distribution(spark, tables_dir, domain: str = DOMAIN):
    """Number of nodes per (out-degree, in-degree) combination."""
    return R.joint_degree_distribution(D.node_degrees(archive_edges(spark, tables_dir, domain)))


def external_correspondents(spark, tables_dir, domain: str = DOMAIN):
    """Outside addresses written to from inside, with senders and transmissions."""
    return R.external_correspondents(N.external_pairs(archive_envelopes(spark, tables_dir), domain))


def network_totals(spark, tables_dir, out_dir=None, domain: str = DOMAIN):
    """One row of totals that tie the archive's results together."""
    net = build_archive_network(spark, tables_dir, out_dir, domain)
    env, edges = net.envelopes, net.edges()
    degrees = net.node_degrees()

    def count(df):
        return df.agg(F.count(F.lit(1))).scalar()

    decoded = env.where(~F.coalesce(F.col("reason").isin(M.NULL_PAYLOAD, M.BAD_UTF8), F.lit(False)))
    row = spark.range(1).select(
        count(env).alias("records"),
        count(decoded).alias("decoded"),
        count(env.where(F.col("status") == "quarantined")).alias("quarantined"),
        count(net.transmissions()).alias("transmissions"),
        count(edges).alias("edges"),
        count(degrees).alias("nodes"),
        edges.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long")).scalar().alias("total_weight"),
        count(degrees.where(F.col("out_degree") > 0)).alias("senders"),
        count(degrees.where(F.col("in_degree") > 0)).alias("receivers"),
    )
    return row


def mailbox_volume(spark, tables_dir, out_dir=None, domain: str = DOMAIN):
    """Per mailbox: records, decodable ones, quarantined ones and transmissions found."""
    net = build_archive_network(spark, tables_dir, out_dir, domain)
    env = net.envelopes.withColumn("mailbox", F.substring_index("record_key", "/", 1))
    undecodable = F.coalesce(F.col("reason").isin(M.NULL_PAYLOAD, M.BAD_UTF8), F.lit(False))
    counts = env.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(undecodable, 0).otherwise(1)).cast("long").alias("decoded"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("quarantined"),
    )
    ok = env.where(F.col("status") == "ok").where(C.is_valid_address("src", domain))
    pairs = ok.select("mailbox", "src", F.explode("recipients").alias("dst"), "sent_at")
    internal = pairs.where((F.col("src") != F.col("dst")) & C.is_valid_address("dst", domain))
    found = internal.distinct().groupBy("mailbox").agg(F.count(F.lit(1)).alias("transmissions"))
    joined = counts.join(found, "mailbox", "left")
    return joined.select(
        "mailbox", "records", "decoded", "quarantined",
        F.coalesce("transmissions", F.lit(0).cast("long")).alias("transmissions"),
    )


def duplicate_copy_report(spark, tables_dir):
    """How often each message is stored, for messages stored more than once.

    Distinct payloads are counted by their SHA-256 digest, so whole texts
    never have to be shuffled or compared.
    """
    archive = read_mail_archive(spark, tables_dir)
    decoded = archive.select(
        "record_key", C.decode_utf8("payload").alias("text"), F.sha2("payload", 256).alias("digest")
    ).where(F.col("text").isNotNull())
    ids = M.parse_headers_with(decoded, {"message_id": "Message-ID"}).where(F.col("message_id").isNotNull())
    per_copy_kind = ids.groupBy(
        "message_id", F.substring_index("record_key", "/", 1).alias("mailbox"), "digest"
    ).agg(F.count(F.lit(1)).alias("n"))
    report = per_copy_kind.groupBy("message_id").agg(
        F.sum("n").alias("copies"),
        F.countDistinct("mailbox").alias("mailboxes"),
        F.countDistinct("digest").alias("payloads"),
    )
    return report.where(F.col("copies") >= 2)


def edges_per_range(spark, tables_dir, domain: str = DOMAIN):
    """Weighted network of every named reporting period, in one job."""
    return P.edges_per_period(stored_transmissions(spark, tables_dir, domain), read_time_ranges(spark, tables_dir))


def degrees_per_range(spark, tables_dir, domain: str = DOMAIN):
    """Out- and in-degree of every node in every named reporting period."""
    return P.degrees_per_period(edges_per_range(spark, tables_dir, domain))


def degree_shift_between_ranges(
    spark, tables_dir, first: str = "q4_2000", second: str = "q4_2001", domain: str = DOMAIN
):
    """Each node's out-degree in two named periods, and the change."""
    periods = read_time_ranges(spark, tables_dir)
    chosen = periods.where(F.col("label").isin(first, second))
    per = P.degrees_per_period(P.edges_per_period(stored_transmissions(spark, tables_dir, domain), chosen))
    labelled = per.join(chosen.select("range_id", "label"), "range_id")
    a = labelled.where(F.col("label") == first)
    b = labelled.where(F.col("label") == second)
    return R.degree_shift(a, b)


def monthly_edges(spark, tables_dir, domain: str = DOMAIN):
    """Weighted network per UTC month."""
    return P.monthly_edges(archive_transmissions(spark, tables_dir, domain))


def monthly_out_degree_distribution(spark, tables_dir, domain: str = DOMAIN):
    """Out-degree distribution of each month's network."""
    return P.monthly_out_degree_distribution(monthly_edges(spark, tables_dir, domain))


def transmissions_monthly_folders(spark, tables_dir, out_dir=None, domain: str = DOMAIN):
    """Store the transmissions in one folder per UTC month and read them back.

    Writing replaces only the months present in the data, so re-running on
    new mail rewrites just the affected months. The schema is stored as JSON
    next to the data.
    """
    out = storage.output_dir(spark, out_dir, "monthly-transmissions")
    monthly = archive_transmissions(spark, tables_dir, domain).withColumn("month", C.utc_month("sent_at"))
    monthly = monthly.select("month", "src", "dst", "sent_at")
    (monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(out))
    spark.createDataFrame([(monthly.schema.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite").text(storage.join_path(out, "_schema"))
    return storage.read_table(spark, out, monthly.schema)


def approx_distinct_correspondents(spark, tables_dir, domain: str = DOMAIN):
    """Estimated distinct addresses each node wrote to and heard from."""
    return X.approx_distinct_correspondents(archive_edges(spark, tables_dir, domain))


def approx_out_degree_quantiles(spark, tables_dir, domain: str = DOMAIN):
    """Estimated out-degree quantiles 0.5, 0.9, 0.99 and 0.999."""
    return X.approx_out_degree_quantiles(archive_edges(spark, tables_dir, domain))


def approx_heavy_senders(spark, tables_dir, domain: str = DOMAIN):
    """Senders of at least one percent of all internal transmissions."""
    net = build_archive_network(spark, tables_dir, None, domain)
    return X.heavy_senders(net.transmissions())


def approx_monthly_node_count(spark, tables_dir, domain: str = DOMAIN):
    """Estimated number of distinct addresses in each month's network."""
    return X.approx_monthly_node_count(monthly_edges(spark, tables_dir, domain))


# DuckDB SQL stating what the report jobs above return, built on the archive
# SQL of mailnet.plans.archive and used to test them. Months are yyyy-MM and
# days are dates, both in UTC.
def _report_sql() -> dict[str, str]:
    from mailnet.plans.archive import _ARCHIVE_SQL as base
    from mailnet.plans.export import EXPORT_ADDRESS

    top = """SELECT CAST(row_number() OVER (ORDER BY {c} DESC, node DESC) AS INTEGER) AS rank,
                    node, {c} AS degree FROM degrees ORDER BY rank LIMIT 10"""
    per_range = """, per_range AS (
      SELECT r.range_id, r.label, t.src, t.dst, count(*) AS weight
      FROM transmissions t JOIN time_ranges r
        ON (r.start_at IS NULL OR t.sent_at >= timezone('UTC', r.start_at))
       AND (r.end_at IS NULL OR t.sent_at <= timezone('UTC', r.end_at))
      GROUP BY r.range_id, r.label, t.src, t.dst
    ), range_degrees AS (
      SELECT range_id, node, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
        SELECT range_id, src AS node, weight AS o, 0 AS i FROM per_range
        UNION ALL SELECT range_id, dst AS node, 0 AS o, weight AS i FROM per_range) GROUP BY range_id, node
    )"""
    monthly = """, monthly AS (
      SELECT strftime(sent_at, '%Y-%m') AS month, src, dst, count(*) AS weight
      FROM transmissions GROUP BY 1, 2, 3
    )"""
    return {
        "top_senders": base + top.format(c="out_degree"),
        "top_recipients": base + top.format(c="in_degree"),
        "top_pairs": base + """SELECT src, dst, weight FROM edges WHERE weight >=
            (SELECT min(weight) FROM (SELECT weight FROM edges ORDER BY weight DESC LIMIT 10))""",
        "reciprocal_pairs": base + """SELECT a.src AS a, a.dst AS b, a.weight AS w_ab, b.weight AS w_ba
            FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""",
        "distinct_correspondents": base + """SELECT node, CAST(sum(o) AS BIGINT) AS n_out,
            CAST(sum(i) AS BIGINT) AS n_in FROM (SELECT src AS node, 1 AS o, 0 AS i FROM edges
            UNION ALL SELECT dst AS node, 0 AS o, 1 AS i FROM edges) GROUP BY node""",
        "pair_contact_span": base + """SELECT src, dst, min(sent_at) AS first_sent_at,
            max(sent_at) AS last_sent_at, count(*) AS weight FROM transmissions GROUP BY src, dst""",
        "new_pairs_per_month": base + """SELECT month, count(*) AS new_pairs FROM (
            SELECT strftime(min(sent_at), '%Y-%m') AS month FROM transmissions GROUP BY src, dst)
            GROUP BY month ORDER BY month""",
        "daily_sender_volume": base + """SELECT src, CAST(sent_at AS DATE) AS day, count(*) AS n
            FROM transmissions GROUP BY 1, 2""",
        "recipients_per_message_distribution": base + """SELECT size, count(*) AS n_events FROM (
            SELECT count(*) AS size FROM transmissions GROUP BY src, sent_at) GROUP BY size ORDER BY size""",
        "broadcast_messages": base + """SELECT src, sent_at, count(*) AS n_recipients FROM transmissions
            GROUP BY src, sent_at HAVING count(*) >= 50""",
        "reply_times": base + """SELECT dst AS node, count(*) AS received, count(reply) AS answered,
            median(epoch(reply) - epoch(sent_at)) AS median_reply_s FROM (
              SELECT t.src, t.dst, t.sent_at, min(r.sent_at) AS reply FROM transmissions t
              LEFT JOIN transmissions r ON r.src = t.dst AND r.dst = t.src
                AND r.sent_at > t.sent_at AND r.sent_at <= t.sent_at + INTERVAL 7 DAY
              GROUP BY t.src, t.dst, t.sent_at) GROUP BY dst""",
        "sender_activity_spikes": base + """, weekly AS (
              SELECT src, CAST(date_trunc('week', sent_at) AS DATE) AS week, count(DISTINCT sent_at) AS n
              FROM transmissions GROUP BY 1, 2),
            starts AS (SELECT src, min(week) AS first FROM weekly GROUP BY src),
            judged AS (
              SELECT w.src, w.week, w.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
              FROM weekly w JOIN starts f ON f.src = w.src AND w.week - f.first >= 140
              LEFT JOIN weekly b ON b.src = w.src AND w.week - b.week BETWEEN 7 AND 140
              GROUP BY w.src, w.week, w.n),
            scored AS (
              SELECT src, week, n, s / 20 AS baseline_mean,
                     (20 * n - s) / greatest(20.0::DOUBLE, sqrt((20 * q - s * s)::DOUBLE)) AS score FROM judged)
            SELECT * FROM scored WHERE score > 3""",
        "temporal_motif_counts": base + """, pairs AS (
              SELECT CASE WHEN y.src = x.src AND y.dst = x.dst THEN 'repeat' WHEN y.src = x.dst AND y.dst = x.src THEN 'return'
                          WHEN y.src = x.dst THEN 'chain' WHEN y.src = x.src THEN 'fork'
                          WHEN y.dst = x.dst THEN 'gather' WHEN y.dst = x.src THEN 'feed' END AS motif
              FROM transmissions x JOIN transmissions y
                ON y.sent_at > x.sent_at AND y.sent_at <= x.sent_at + INTERVAL 1 HOUR)
            SELECT m.motif, count(p.motif) AS n
            FROM (VALUES ('repeat'), ('return'), ('chain'), ('fork'), ('gather'), ('feed')) m(motif)
            LEFT JOIN pairs p USING (motif) GROUP BY m.motif""",
        "traffic_cube": base + """SELECT sender_domain, month, weekday, count(*) AS transmissions, count(DISTINCT src) AS senders
            FROM (SELECT src, split_part(src, '@', 2) AS sender_domain, strftime(sent_at, '%Y-%m') AS month,
                         CAST(isodow(sent_at) AS INTEGER) AS weekday FROM transmissions)
            GROUP BY CUBE (sender_domain, month, weekday) HAVING count(*) > 0""",
        "network_as_of": base + """, known AS (
              SELECT src, dst, sent_at, min(ingested_at) AS known_at FROM (
                SELECT src, unnest(recipients) AS dst, sent_at, ingested_at FROM reasons WHERE reason IS NULL)
              SEMI JOIN transmissions USING (src, dst, sent_at) GROUP BY 1, 2, 3),
            steps AS (SELECT src, dst, known_at, count(*) AS n FROM known GROUP BY 1, 2, 3)
            SELECT src, dst, CAST(sum(n) OVER pair AS BIGINT) AS weight, known_at AS known_from, lead(known_at) OVER pair AS known_to
            FROM steps WINDOW pair AS (PARTITION BY src, dst ORDER BY known_at)""",
        "edge_weight_distribution": base + """SELECT weight, count(*) AS n_edges FROM edges
            GROUP BY weight ORDER BY weight""",
        "joint_degree_distribution": base + """SELECT out_degree, in_degree, count(*) AS n_nodes
            FROM degrees GROUP BY 1, 2 ORDER BY 1, 2""",
        "monthly_edges": base + monthly + " SELECT month, src, dst, weight FROM monthly",
        "monthly_out_degree_distribution": base + monthly + """, md AS (
            SELECT month, node, sum(o) AS degree FROM (
              SELECT month, src AS node, weight AS o FROM monthly
              UNION ALL SELECT month, dst AS node, 0 AS o FROM monthly) GROUP BY month, node)
            SELECT month, CAST(degree AS BIGINT) AS degree, count(*) AS n_nodes FROM md
            GROUP BY month, degree ORDER BY month, degree""",
        "transmissions_monthly_folders": base + """SELECT strftime(sent_at, '%Y-%m') AS month, src, dst, sent_at
            FROM transmissions""",
        "edges_per_range": base + per_range + " SELECT range_id, label, src, dst, weight FROM per_range",
        "degrees_per_range": base + per_range + " SELECT range_id, node, out_degree, in_degree FROM range_degrees",
        "degree_shift_between_ranges": base + per_range + """, f AS (
              SELECT d.node, d.out_degree FROM range_degrees d JOIN time_ranges r USING (range_id)
              WHERE r.label = 'q4_2000'),
            s AS (SELECT d.node, d.out_degree FROM range_degrees d JOIN time_ranges r USING (range_id)
              WHERE r.label = 'q4_2001')
            SELECT coalesce(f.node, s.node) AS node, coalesce(f.out_degree, 0) AS out_first,
                   coalesce(s.out_degree, 0) AS out_second,
                   coalesce(s.out_degree, 0) - coalesce(f.out_degree, 0) AS delta
            FROM f FULL OUTER JOIN s ON f.node = s.node""",
        "external_correspondents": base + f"""SELECT token AS address, count(DISTINCT src) AS n_senders,
            count(*) AS n_transmissions FROM (
              SELECT DISTINCT src, token, sent_at FROM (
                SELECT src, unnest(recipients) AS token, sent_at FROM reasons
                WHERE reason IS NULL AND regexp_full_match(src, '{EXPORT_ADDRESS}'))
              WHERE contains(token, '@') AND NOT regexp_full_match(token, '{EXPORT_ADDRESS}'))
            GROUP BY token""",
        "mailbox_volume": base + f""", boxes AS (
              SELECT split_part(record_key, '/', 1) AS mailbox, count(*) AS records,
                     count(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('null_payload', 'bad_utf8')) AS decoded,
                     count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
              FROM reasons GROUP BY 1),
            found AS (
              SELECT mailbox, count(*) AS transmissions FROM (
                SELECT DISTINCT split_part(record_key, '/', 1) AS mailbox, src, dst, sent_at FROM (
                  SELECT record_key, src, unnest(recipients) AS dst, sent_at FROM reasons WHERE reason IS NULL)
                WHERE src <> dst AND regexp_full_match(src, '{EXPORT_ADDRESS}')
                  AND regexp_full_match(dst, '{EXPORT_ADDRESS}'))
              GROUP BY mailbox)
            SELECT b.mailbox, b.records, b.decoded, b.quarantined, coalesce(f.transmissions, 0) AS transmissions
            FROM boxes b LEFT JOIN found f USING (mailbox)""",
        "network_totals": base + """SELECT
              (SELECT count(*) FROM reasons) AS records,
              (SELECT count(*) FROM reasons WHERE text IS NOT NULL) AS decoded,
              (SELECT count(*) FROM reasons WHERE reason IS NOT NULL) AS quarantined,
              (SELECT count(*) FROM transmissions) AS transmissions,
              (SELECT count(*) FROM edges) AS edges,
              (SELECT count(*) FROM degrees) AS nodes,
              (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges) AS total_weight,
              (SELECT count(*) FROM degrees WHERE out_degree > 0) AS senders,
              (SELECT count(*) FROM degrees WHERE in_degree > 0) AS receivers""",
    }


REPORT_SQL = _report_sql()
TOP_SENDERS_SQL = REPORT_SQL["top_senders"]
TOP_RECIPIENTS_SQL = REPORT_SQL["top_recipients"]
TOP_PAIRS_SQL = REPORT_SQL["top_pairs"]
RECIPROCAL_PAIRS_SQL = REPORT_SQL["reciprocal_pairs"]
DISTINCT_CORRESPONDENTS_SQL = REPORT_SQL["distinct_correspondents"]
PAIR_CONTACT_SPAN_SQL = REPORT_SQL["pair_contact_span"]
NEW_PAIRS_PER_MONTH_SQL = REPORT_SQL["new_pairs_per_month"]
DAILY_SENDER_VOLUME_SQL = REPORT_SQL["daily_sender_volume"]
RECIPIENTS_PER_MESSAGE_DISTRIBUTION_SQL = REPORT_SQL["recipients_per_message_distribution"]
BROADCAST_MESSAGES_SQL = REPORT_SQL["broadcast_messages"]
REPLY_TIMES_SQL = REPORT_SQL["reply_times"]
SENDER_ACTIVITY_SPIKES_SQL = REPORT_SQL["sender_activity_spikes"]
TEMPORAL_MOTIF_COUNTS_SQL = REPORT_SQL["temporal_motif_counts"]
TRAFFIC_CUBE_SQL = REPORT_SQL["traffic_cube"]
NETWORK_AS_OF_SQL = REPORT_SQL["network_as_of"]
EDGE_WEIGHT_DISTRIBUTION_SQL = REPORT_SQL["edge_weight_distribution"]
JOINT_DEGREE_DISTRIBUTION_SQL = REPORT_SQL["joint_degree_distribution"]
MONTHLY_EDGES_SQL = REPORT_SQL["monthly_edges"]
MONTHLY_OUT_DEGREE_DISTRIBUTION_SQL = REPORT_SQL["monthly_out_degree_distribution"]
TRANSMISSIONS_MONTHLY_FOLDERS_SQL = REPORT_SQL["transmissions_monthly_folders"]
EDGES_PER_RANGE_SQL = REPORT_SQL["edges_per_range"]
DEGREES_PER_RANGE_SQL = REPORT_SQL["degrees_per_range"]
DEGREE_SHIFT_BETWEEN_RANGES_SQL = REPORT_SQL["degree_shift_between_ranges"]
EXTERNAL_CORRESPONDENTS_SQL = REPORT_SQL["external_correspondents"]
MAILBOX_VOLUME_SQL = REPORT_SQL["mailbox_volume"]
NETWORK_TOTALS_SQL = REPORT_SQL["network_totals"]
