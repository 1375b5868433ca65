"""Declared schemas of the tables the jobs read and write.

Tables are always read with these schemas rather than inferred ones, so a
file with a missing or retyped column fails at the scan instead of producing
silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAIL_ARCHIVE = T.StructType([
    T.StructField("record_key", T.StringType(), False),
    T.StructField("payload", T.BinaryType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
])

ARCHIVE_RECORDS = T.StructType([
    T.StructField("record_key", T.StringType(), True),
    T.StructField("payload", T.BinaryType(), True),
])

HEADER_EXPORT = T.StructType([
    T.StructField("message_id", T.StringType(), False),
    T.StructField("mailbox", T.StringType(), False),
    T.StructField("folder", T.StringType(), True),
    T.StructField("date_raw", T.StringType(), True),
    T.StructField("from_raw", T.StringType(), True),
    T.StructField("to_raw", T.StringType(), True),
    T.StructField("cc_raw", T.StringType(), True),
    T.StructField("bcc_raw", T.StringType(), True),
    T.StructField("subject", T.StringType(), True),
])

DELIVERY_LOG = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("src", T.StringType(), False),
    T.StructField("dst", T.StringType(), False),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
])

TIME_RANGES = T.StructType([
    T.StructField("range_id", T.LongType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("start_at", T.TimestampType(), True),
    T.StructField("end_at", T.TimestampType(), True),
])

TRANSMISSIONS = T.StructType([
    T.StructField("src", T.StringType(), True),
    T.StructField("dst", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
])

EDGES = T.StructType([
    T.StructField("src", T.StringType(), True),
    T.StructField("dst", T.StringType(), True),
    T.StructField("weight", T.LongType(), True),
])

QUARANTINE = T.StructType([
    T.StructField("record_key", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("reason", T.StringType(), True),
])
