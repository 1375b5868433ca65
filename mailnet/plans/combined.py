"""One network from every source of mail: the archive, the header export and the relay's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.plans.archive import ARCHIVE_TRANSMISSIONS_SQL, DOMAIN, build_archive_network
from mailnet.plans.export import EXPORT_TRANSMISSIONS_SQL, export_transmissions
from mailnet.plans.relay import ADDRESS_SQL_PATTERN, internal_relay_transmissions
from mailnet.sources import read_delivery_log

SOURCES = ("archive", "headers", "relay")


def all_sources_network(spark: SparkSession, tables_dir: str, out_dir: str | None = None, domain: str = DOMAIN) -> DataFrame:
    """``src, dst, weight, in_archive, in_headers, in_relay``: transmissions per pair, in all and per source.

    A transmission that several sources hold counts once in ``weight``. Writes
    each source's stage tables with their quarantine, the merged
    ``transmissions`` with the sources that hold them, and the ``edges``.
    """
    out = storage.output_dir(spark, out_dir, "all-sources")
    archive = build_archive_network(spark, tables_dir, storage.join_path(out, "archive"), domain)
    held = {
        "archive": archive.transmissions(),
        "headers": export_transmissions(spark, tables_dir, storage.join_path(out, "headers"), domain),
        "relay": internal_relay_transmissions(read_delivery_log(spark, tables_dir), domain),
    }
    flagged = [df.select("src", "dst", "sent_at", *(F.lit(s == name).alias(f"in_{s}") for s in SOURCES)) for name, df in held.items()]
    merged = flagged[0].unionByName(flagged[1]).unionByName(flagged[2]).groupBy("src", "dst", "sent_at").agg(
        *(F.bool_or(f"in_{s}").alias(f"in_{s}") for s in SOURCES))
    merged = storage.write_table(merged, storage.join_path(out, "transmissions"))
    edges = merged.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"), *(F.count_if(f"in_{s}").alias(f"in_{s}") for s in SOURCES))
    return storage.write_table(edges, storage.join_path(out, "edges"))


# DuckDB SQL over the three source tables that states what the job returns.
ALL_SOURCES_NETWORK_SQL = f"""
WITH held AS (
  SELECT 'archive' AS source, src, dst, sent_at FROM ({ARCHIVE_TRANSMISSIONS_SQL})
  UNION ALL SELECT 'headers', src, dst, sent_at FROM ({EXPORT_TRANSMISSIONS_SQL})
  UNION ALL SELECT DISTINCT 'relay', src, dst, timezone('UTC', sent_at) FROM delivery_log
  WHERE src <> dst AND regexp_full_match(src, '{ADDRESS_SQL_PATTERN}') AND regexp_full_match(dst, '{ADDRESS_SQL_PATTERN}')
)
SELECT src, dst, count(DISTINCT coalesce(epoch_us(sent_at), -1)) AS weight, count(*) FILTER (source = 'archive') AS in_archive,
       count(*) FILTER (source = 'headers') AS in_headers, count(*) FILTER (source = 'relay') AS in_relay
FROM held GROUP BY src, dst
"""
