"""Report mail that nobody answered, while relay deliveries arrive as a stream.

Each micro-batch joins its rows with the mail that is still open and judges both
at once, so its cost follows the number of rows, however many pairs write.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailnet import schemas, storage
from mailnet.operators import network as N
from mailnet.plans.archive import DOMAIN
from mailnet.plans.relay import ADDRESS_SQL_PATTERN
from mailnet.streaming.jobs import _run, _source


class UnansweredMailStream:
    """Internal mail that had no reply within ``reply_within``, each written once.

    A row counts if it passes the self-send and domain checks, has a send
    instant and is logged at most ``max_lag`` after it. Rows arrive in logging
    order; one logged before what earlier batches held is ignored. A mail is
    written when a row has been logged over ``reply_within + max_lag`` after it
    was sent, for then no reply can count any more. Open mail is stored after
    each batch, without what can no longer matter. Two such tables take turns,
    so a batch that is replayed finds the one it started from.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, domain: str = DOMAIN, reply_within=timedelta(days=7), max_lag=timedelta(days=3)
    ):
        self.spark, self.out_dir, self.domain = spark, out_dir, domain
        self.reply_us, self.lag_us = (round(t.total_seconds() * 1_000_000) for t in (reply_within, max_lag))

    def _state(self, name: str, batch_id: int) -> str:
        return storage.join_path(self.out_dir, name, f"turn={batch_id % 2}")

    def judged(self, mail: DataFrame) -> DataFrame:
        """``mail`` (``src, dst, sent_us``) without repeats, and whether each is ``waiting`` for a reply."""
        there = F.col("src") < F.col("dst")
        later = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst")).orderBy(F.desc("sent_us")).rangeBetween(
            Window.unboundedPreceding, -1)
        reply = F.when(there, F.min(F.when(~there, F.col("sent_us"))).over(later)).otherwise(
            F.min(F.when(there, F.col("sent_us"))).over(later))
        waiting = reply.isNull() | (reply > F.col("sent_us") + self.reply_us)
        return mail.distinct().select("src", "dst", "sent_us", waiting.alias("waiting"))

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        logged, seen = F.unix_micros("logged_at"), None
        if batch_id:
            seen = self.spark.read.schema("latest long").parquet(self._state("latest", batch_id - 1)).first()[0]
            rows = rows.where(logged >= F.lit(seen)) if seen is not None else rows
        latest = rows.agg(F.max(logged)).first()[0]
        latest = seen if latest is None else latest
        counted = N.filter_domain(N.drop_self_loops(rows), self.domain).select("src", "dst", F.unix_micros("sent_at").alias("sent_us"), "logged_at")
        mail = counted.where(logged - F.col("sent_us") <= self.lag_us).drop("logged_at")
        if batch_id:
            mail = mail.unionByName(self.spark.read.schema(mail.schema).parquet(self._state("open", batch_id - 1)))
        age = F.coalesce(F.lit(latest).cast("long") - F.col("sent_us"), F.lit(0))
        final = age > self.reply_us + self.lag_us
        judged = self.judged(mail).persist()
        try:
            judged.where(F.col("waiting") & final).select("src", "dst", F.timestamp_micros("sent_us").alias("sent_at")).write.mode(
                "overwrite").parquet(storage.join_path(self.out_dir, "unanswered", f"batch={batch_id}"))
            # Recent mail stays even if answered: it may be logged again, or answer mail that is logged later.
            judged.where((age <= self.lag_us) | (F.col("waiting") & ~final)).drop("waiting").write.mode("overwrite").parquet(
                self._state("open", batch_id))
        finally:
            judged.unpersist()
        self.spark.createDataFrame([(latest,)], "latest long").coalesce(1).write.mode("overwrite").parquet(self._state("latest", batch_id))

    def run(self, source_dir: str, max_files_per_trigger: int | None = None) -> "UnansweredMailStream":
        """Process every file now in ``source_dir``, then return."""
        stream = _source(self.spark, source_dir, schemas.DELIVERY_LOG, max_files_per_trigger)
        _run(stream, self.handle, storage.join_path(self.out_dir, "checkpoint"), "unanswered_mail")
        return self

    def unanswered(self) -> DataFrame:
        """``src, dst, sent_at`` of all mail reported so far."""
        found = self.spark.read.schema(schemas.TRANSMISSIONS).parquet(storage.join_path(self.out_dir, "unanswered"))
        return found.select("src", "dst", "sent_at")


# DuckDB SQL over the delivery_log table that states what is unanswered once all rows have arrived.
UNANSWERED_MAIL_SQL = f"""
WITH sent AS (
  SELECT DISTINCT src, dst, epoch_us(sent_at) AS t FROM delivery_log
  WHERE src <> dst AND regexp_full_match(src, '{ADDRESS_SQL_PATTERN}') AND regexp_full_match(dst, '{ADDRESS_SQL_PATTERN}')
    AND epoch_us(logged_at) - epoch_us(sent_at) <= 3 * 86400000000
)
SELECT src, dst, make_timestamp(t) AS sent_at FROM sent m
WHERE t + 10 * 86400000000 < (SELECT max(epoch_us(logged_at)) FROM delivery_log)
  AND NOT EXISTS (SELECT 1 FROM sent r WHERE r.src = m.dst AND r.dst = m.src AND r.t > m.t AND r.t <= m.t + 7 * 86400000000)
"""
