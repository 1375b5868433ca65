"""Keep stored transmissions and edges current as archive batches arrive.

The store lives in one folder:

``transmissions/batch=<id>/``
    the transmissions that batch ``<id>`` added, partitioned by UTC month;
``edges/version=<n>/bucket=<b>/``
    the edges of hash bucket ``b`` as the ``n``-th committed batch left
    them; a batch rewrites only the buckets its new transmissions touch;
``degrees/version=<n>/bucket=<b>/``
    optionally, node degrees kept the same way;
``commits/``
    one small row per committed batch: its sequence number, id and the
    buckets it rewrote. A bucket's current content is in the latest commit
    that rewrote it.

:meth:`NetworkStore.compact` folds the committed batches into one base
folder, committed like a batch, so readers need not list every batch ever
merged.

A merge finds the batch's transmissions that the committed ones lack (an
anti-join with the stored months that the batch touches), writes them, adds their counts to the latest edge
table, and commits. Readers see committed batches only, so a merge that
fails half-way leaves the store as it was and can simply be run again, and
merging a batch that was already committed changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailnet import schemas, storage
from mailnet.functions import columns as C
from mailnet.functions.bounds import as_aware
from mailnet.operators import degrees as D
from mailnet.operators import network as N
from mailnet.plans.archive import DOMAIN, stage_envelopes
from mailnet.sources import read_mail_archive

# Default split of the archive into a first load and a new batch, by ingestion.
DEFAULT_CUTOFF = datetime(2002, 6, 1, tzinfo=timezone.utc)

COMMITS_SCHEMA = "seq long, batch_id string, edge_buckets array<int>, degree_buckets array<int>"
# Hash buckets of the edge and degree tables; a merge rewrites only the
# buckets it changes.
DEFAULT_BUCKETS = 64
# Batch ids of compaction bases; merged batches may not use this prefix.
BASE_PREFIX = "base-"
DEGREES_SCHEMA = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("out_degree", T.LongType()),
    T.StructField("in_degree", T.LongType()),
])
TX_WITH_MONTH = T.StructType(schemas.TRANSMISSIONS.fields + [T.StructField("month", T.StringType())])


class NetworkStore:
    """A folder of committed transmissions and edge versions."""

    def __init__(self, spark: SparkSession, root: str, keep_degrees: bool = False,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.keep_degrees = keep_degrees
        self.buckets = buckets

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.root, *parts)

    def _commit_rows(self) -> list:
        try:
            rows = self.spark.read.schema(COMMITS_SCHEMA).parquet(self._path("commits")).collect()
        except Exception as exc:  # a store with no commit yet has no folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(rows, key=lambda r: r.seq)

    def commits(self) -> list[tuple[int, str]]:
        """Committed ``(seq, batch_id)`` pairs, oldest first."""
        return [(r.seq, r.batch_id) for r in self._commit_rows()]

    def _bucket_paths(self, table: str, column: str, only=None) -> list[str]:
        latest: dict[int, int] = {}
        for r in self._commit_rows():
            for b in getattr(r, column) or []:
                latest[b] = r.seq
        chosen = sorted(latest.items()) if only is None else sorted((b, v) for b, v in latest.items() if b in only)
        return [self._path(table, f"version={v}", f"bucket={b}") for b, v in chosen]

    def _read_buckets(self, table: str, column: str, schema, only=None) -> DataFrame:
        paths = self._bucket_paths(table, column, only)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def transmissions(self) -> DataFrame:
        """All committed transmissions ``src, dst, sent_at``."""
        return self._committed_transmissions().select("src", "dst", "sent_at")

    def _live_batches(self) -> list[str]:
        """Batch folders that hold the committed transmissions.

        After a compaction its base folder replaces every batch before it.
        """
        ids = [b for _, b in self.commits()]
        bases = [i for i, b in enumerate(ids) if b.startswith(BASE_PREFIX)]
        return ids[bases[-1]:] if bases else ids

    def _committed_transmissions(self) -> DataFrame:
        ids = self._live_batches()
        if not ids:
            return self.spark.createDataFrame([], TX_WITH_MONTH)
        paths = [self._path("transmissions", f"batch={b}") for b in ids]
        return self.spark.read.schema(TX_WITH_MONTH).option("basePath", self._path("transmissions")).parquet(
            *paths).select(*TX_WITH_MONTH.fieldNames())

    def edges(self) -> DataFrame:
        """The committed edge table ``src, dst, weight``."""
        return self._read_buckets("edges", "edge_buckets", schemas.EDGES)

    def degrees(self) -> DataFrame:
        """The committed degree table ``node, out_degree, in_degree``."""
        return self._read_buckets("degrees", "degree_buckets", DEGREES_SCHEMA)

    def _bucket(self, *cols: str):
        return F.pmod(F.xxhash64(*cols), F.lit(self.buckets)).cast("int")

    def _upsert(self, table: str, column: str, schema, delta: DataFrame, keys: list[str], seq: int) -> list[int]:
        """Add ``delta``'s counts to the buckets it touches; returns those buckets."""
        delta = delta.withColumn("bucket", self._bucket(*keys)).cache()
        try:
            touched = sorted(r.bucket for r in delta.select("bucket").distinct().collect())
            if not touched:
                return []
            old = self._read_buckets(table, column, schema, set(touched))
            values = [c for c in schema.fieldNames() if c not in keys]
            zero = F.lit(0).cast("long")
            renamed = old.select(*keys, *[F.col(v).alias(f"_old_{v}") for v in values])
            merged = renamed.join(delta, keys, "full_outer").select(
                *keys,
                *[(F.coalesce(f"_old_{v}", zero) + F.coalesce(v, zero)).alias(v) for v in values],
            ).withColumn("bucket", self._bucket(*keys))
            # Rows of one bucket come together first, else every task writes a file to every bucket.
            merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                self._path(table, f"version={seq}"))
            return touched
        finally:
            delta.unpersist()

    def merge(self, batch_transmissions: DataFrame, batch_id: str) -> bool:
        """Merge distinct transmissions of one batch; False if already committed."""
        if not batch_id.replace("-", "").replace("_", "").isalnum() or batch_id.startswith(BASE_PREFIX):
            raise ValueError(f"batch id must be alphanumeric and not start with {BASE_PREFIX!r}: {batch_id!r}")
        commits = self.commits()
        if any(b == batch_id for _, b in commits):
            return False
        seq = (commits[-1][0] + 1) if commits else 1
        batch = batch_transmissions.select("src", "dst", "sent_at").distinct().withColumn(
            "month", C.utc_month("sent_at"))
        batch = storage.write_table(batch, storage.fresh_dir(self.spark, "merge-batch"))
        months = [r.month for r in batch.select("month").distinct().collect()]  # one per calendar month
        held = F.col("month").isin([m for m in months if m is not None])
        known = self._committed_transmissions().where(held | F.col("month").isNull() if None in months else held)
        keys = ["month", "src", "dst", "sent_at"]
        same = [batch[k].eqNullSafe(known[k]) for k in keys]
        new = batch.join(known, same, "left_anti")
        added = storage.write_table(new.hint("rebalance", "month"), self._path("transmissions", f"batch={batch_id}"), ["month"])
        delta = N.weighted_network(added)
        edge_buckets = self._upsert("edges", "edge_buckets", schemas.EDGES, delta, ["src", "dst"], seq)
        degree_buckets = []
        if self.keep_degrees:
            step = D.node_degrees(delta)
            degree_buckets = self._upsert("degrees", "degree_buckets", DEGREES_SCHEMA, step, ["node"], seq)
        self._commit(seq, batch_id, edge_buckets, degree_buckets)
        return True

    def _commit(self, seq: int, batch_id: str, edge_buckets: list[int], degree_buckets: list[int]) -> None:
        marker = self.spark.createDataFrame([(seq, batch_id, edge_buckets, degree_buckets)], COMMITS_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self._path("commits"))

    def compact(self) -> None:
        """Fold every committed batch into one base folder.

        Readers then list one folder per batch merged since, instead of one
        per batch ever merged. The base is written in full before its commit,
        so a compaction that fails leaves the store as it was. Edge and degree
        buckets are untouched: they are always current.
        """
        commits = self.commits()
        if not commits:
            return
        seq = commits[-1][0] + 1
        base = f"{BASE_PREFIX}{seq}"
        storage.write_table(
            self._committed_transmissions().hint("rebalance", "month"), self._path("transmissions", f"batch={base}"), ["month"])
        self._commit(seq, base, [], [])


def _split(spark: SparkSession, tables_dir: str, cutoff) -> tuple[DataFrame, DataFrame]:
    archive = read_mail_archive(spark, tables_dir)
    at = C.instant(as_aware(cutoff))
    return archive.where(F.col("ingested_at") < at), archive.where(F.col("ingested_at") >= at)


def _batch_transmissions(spark, records: DataFrame, out: str, name: str, domain: str) -> DataFrame:
    """Distinct transmissions of some archive records; their quarantine is staged too."""
    env = stage_envelopes(records, storage.join_path(out, "staging", name))
    return N.email_network(env.where(F.col("status") == "ok"), domain)


def merge_archive_batches(
    spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, out_dir: str | None = None,
    domain: str = DOMAIN,
) -> NetworkStore:
    """Build a store from records ingested before ``cutoff``, then merge the rest."""
    out = storage.output_dir(spark, out_dir, "network-store")
    store = NetworkStore(spark, storage.join_path(out, "store"))
    first, batch = _split(spark, tables_dir, cutoff)
    store.merge(_batch_transmissions(spark, first, out, "first", domain), "first")
    tag = as_aware(cutoff).astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")
    store.merge(_batch_transmissions(spark, batch, out, f"from-{tag}", domain), f"from-{tag}")
    return store


def transmissions_incremental_merge(spark, tables_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, domain=DOMAIN):
    """Transmissions after merging a new batch into a stored first load."""
    return merge_archive_batches(spark, tables_dir, cutoff, out_dir, domain).transmissions()


def edges_incremental_merge(spark, tables_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, domain=DOMAIN):
    """Edge table after merging a new batch into a stored first load."""
    return merge_archive_batches(spark, tables_dir, cutoff, out_dir, domain).edges()


__all__ = ["NetworkStore", "edges_incremental_merge", "merge_archive_batches",
           "transmissions_incremental_merge"]
