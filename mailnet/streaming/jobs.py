"""Structured Streaming jobs that keep network tables current.

Sources are folders that receive Parquet files of archive records or relay
rows over time; they are read with declared schemas. Each job processes
micro-batches with ``foreachBatch``. Everything a micro-batch writes goes to
folders named by its batch id and is replaced when the batch is replayed,
and merges into the network store commit once per batch id (see
:class:`mailnet.plans.incremental.NetworkStore`). Together with the
streaming checkpoint, which records the files of every batch before it runs,
a job that is stopped or loses executors at any point resumes without losing
or repeating output.

Deduplication state is the stored table itself: a new batch is anti-joined
with the committed transmissions of the months it touches, so there is no
in-memory state that grows with the archive and no row is ever dropped for
arriving late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailnet import schemas, storage
from mailnet.functions import columns as C
from mailnet.operators import messages as M
from mailnet.operators import network as N
from mailnet.plans.archive import DOMAIN, OK, QUARANTINED, stage_envelopes
from mailnet.plans.incremental import NetworkStore
from mailnet.plans.relay import internal_relay_transmissions

ENVELOPES_SCHEMA = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])


def _source(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


# Streams fold their committed batches into one base this often.
COMPACT_EVERY = 50


def _compact_now_and_then(store: NetworkStore, batch_id: int) -> None:
    if (batch_id + 1) % COMPACT_EVERY == 0:
        store.compact()


def _run(stream: DataFrame, handler, checkpoint_dir: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed") from query.exception()


class ArchiveStream:
    """Quarantine and network store fed by a stream of archive records."""

    def __init__(self, spark: SparkSession, out_dir: str, domain: str = DOMAIN, with_network: bool = True):
        self.spark = spark
        self.out_dir = out_dir
        self.domain = domain
        self.with_network = with_network
        self.store = NetworkStore(spark, storage.join_path(out_dir, "store"), keep_degrees=True)

    def _envelope_dir(self, batch_id: int) -> str:
        return storage.join_path(self.out_dir, "envelopes", f"batch={batch_id}")

    def handle(self, records: DataFrame, batch_id: int) -> None:
        env = stage_envelopes(records, self._envelope_dir(batch_id))
        if self.with_network:
            self.store.merge(N.email_network(env.where(F.col("status") == OK), self.domain), f"b{batch_id}")
            _compact_now_and_then(self.store, batch_id)

    def run(self, source_dir: str, max_files_per_trigger: int | None = 1) -> "ArchiveStream":
        """Process every record file now in ``source_dir``, then return."""
        stream = _source(self.spark, source_dir, schemas.MAIL_ARCHIVE, max_files_per_trigger)
        name = "archive_network" if self.with_network else "archive_quarantine"
        _run(stream, self.handle, storage.join_path(self.out_dir, "checkpoint"), name)
        return self

    def quarantine(self) -> DataFrame:
        """Every quarantined record so far, with its reason."""
        envelopes = self.spark.read.schema(ENVELOPES_SCHEMA).option(
            "basePath", storage.join_path(self.out_dir, "envelopes")
        ).parquet(storage.join_path(self.out_dir, "envelopes"))
        return M.quarantine(envelopes.where(F.col("status") == QUARANTINED))


class DeliveryStream:
    """Internal relay network fed by a stream of delivery rows."""

    def __init__(self, spark: SparkSession, out_dir: str, domain: str = DOMAIN):
        self.spark = spark
        self.out_dir = out_dir
        self.domain = domain
        self.store = NetworkStore(spark, storage.join_path(out_dir, "store"), keep_degrees=True)

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        self.store.merge(internal_relay_transmissions(rows, self.domain), f"b{batch_id}")
        _compact_now_and_then(self.store, batch_id)

    def run(self, source_dir: str, max_files_per_trigger: int | None = 1) -> "DeliveryStream":
        stream = _source(self.spark, source_dir, schemas.DELIVERY_LOG, max_files_per_trigger)
        _run(stream, self.handle, storage.join_path(self.out_dir, "checkpoint"), "delivery_network")
        return self


DAY_COUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType())])
PENDING_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("day", T.DateType()),
    T.StructField("batch", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_logged_at", T.TimestampType()), T.StructField("batch", T.LongType())])
CLOSED_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()), T.StructField("batch", T.LongType()),
])


class DailyVolumeStream:
    """Daily counts of internal relay transmissions, each written once final.

    A row counts if it passes the self-send and domain checks, has a send
    instant, and is logged at most ``max_lag`` after sending; later rows are
    late and never count. Rows arrive in logging order, so once a row logged
    at ``t`` has been seen, no counted row of a day ending before
    ``t - max_lag`` can still arrive: such days are closed and written.
    Distinct triples wait in a pending table partitioned by batch and day, of
    which a batch reads the open days only. :meth:`finish` closes the days
    still open; a stream that goes on afterwards counts those days anew.
    """

    def __init__(self, spark: SparkSession, out_dir: str, domain: str = DOMAIN, max_lag=timedelta(days=3)):
        self.spark = spark
        self.out_dir = out_dir
        self.domain = domain
        self.max_lag_us = int(max_lag.total_seconds() * 1_000_000)

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.out_dir, *parts)

    def _read(self, name: str, schema, before: int | None = None) -> DataFrame:
        try:
            df = self.spark.read.schema(schema).parquet(self._path(name))
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise
        return df.where(F.col("batch") < before) if before is not None else df

    def counted(self, rows: DataFrame) -> DataFrame:
        lag = F.unix_micros("logged_at") - F.unix_micros("sent_at")
        kept = N.filter_domain(N.drop_self_loops(rows), self.domain).where(
            F.col("sent_at").isNotNull() & (lag <= self.max_lag_us))
        return kept.select("src", "dst", "sent_at").distinct().withColumn("day", C.utc_date("sent_at"))

    def _watermark(self, before: int | None = None) -> int | None:
        """Latest logging instant seen in all batches, or in those before one."""
        return self._read("progress", PROGRESS_SCHEMA, before).agg(F.max(F.unix_micros("max_logged_at"))).first()[0]

    def _open_counts(self, before: int | None, seen: int | None) -> DataFrame:
        """``day, n`` from the batches before one, without days that closed when ``seen`` had been logged."""
        pending = self._read("pending", PENDING_SCHEMA, before)
        if seen is not None:
            pending = pending.where(self._closes_at() > F.lit(seen))
        return pending.select("src", "dst", "sent_at", "day").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n"))

    def _closes_at(self):
        return (F.unix_date("day").cast("long") + 1) * 86_400_000_000 + self.max_lag_us

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            triples = self.counted(rows)
            triples.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
                self._path("pending", f"batch={batch_id}"))
            latest = rows.agg(F.max("logged_at").alias("max_logged_at"))
            latest.write.mode("overwrite").parquet(self._path("progress", f"batch={batch_id}"))
        finally:
            rows.unpersist()
        mark = self._watermark(batch_id + 1)
        if mark is not None:
            counts = self._open_counts(batch_id + 1, self._watermark(batch_id)).where(self._closes_at() <= F.lit(mark))
            counts.write.mode("overwrite").parquet(self._path("closed", f"batch={batch_id}"))

    def run(self, source_dir: str, max_files_per_trigger: int | None = 1) -> "DailyVolumeStream":
        stream = _source(self.spark, source_dir, schemas.DELIVERY_LOG, max_files_per_trigger)
        _run(stream, self.handle, self._path("checkpoint"), "daily_volume")
        return self

    def finish(self) -> "DailyVolumeStream":
        """Close every day still open, as at the end of the stream."""
        self._open_counts(None, self._watermark()).write.mode("overwrite").parquet(self._path("final"))
        return self

    def days(self) -> DataFrame:
        """``day, n`` of every closed day, including those closed by :meth:`finish`."""
        closed = self._read("closed", CLOSED_SCHEMA).select("day", "n")
        try:
            final = self.spark.read.schema(DAY_COUNTS_SCHEMA).parquet(self._path("final"))
        except Exception as exc:  # the stream has not been finished
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return closed.orderBy("day")
            raise
        return closed.unionByName(final.join(closed, "day", "left_anti")).orderBy("day")
