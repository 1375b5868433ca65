"""Mail archives stored as Hadoop SequenceFiles.

A SequenceFile archive holds one raw message per record, with a text key and
a bytes value. There is no DataFrame reader for the format, so the scan goes
through ``SparkContext.sequenceFile`` and is turned into a DataFrame with a
declared schema right away; everything after the scan is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailnet import schemas

TEXT = "org.apache.hadoop.io.Text"
BYTES = "org.apache.hadoop.io.BytesWritable"


def read_archive(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Scan SequenceFiles at ``path`` into ``record_key STRING, payload BINARY``.

    Keys become strings and values stay exact bytes; nothing is decoded or
    checked. Repeated records stay.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, keyClass=TEXT, valueClass=BYTES, minSplits=min_partitions
    )
    rows = rdd.map(lambda kv: (None if kv[0] is None else str(kv[0]), bytes(kv[1] or b"")))
    return spark.createDataFrame(rows, schema=schemas.ARCHIVE_RECORDS, verifySchema=False)


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``record_key`` and ``payload`` rows as SequenceFiles at ``path``.

    A null payload is stored as an empty value. ``path`` must not exist.
    """
    pairs = records.select("record_key", "payload").rdd.map(
        lambda r: (r[0], bytearray(r[1] or b""))
    )
    pairs.saveAsSequenceFile(path)
