"""Readers for the Parquet tables of a mail data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``mail_archive``, ``header_export``, ``delivery_log`` and ``time_ranges``.
Every reader applies the declared schema, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailnet import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_mail_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw messages: ``record_key``, ``payload``, ``ingested_at``."""
    return _read(spark, tables_dir, "mail_archive", schemas.MAIL_ARCHIVE)


def read_header_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of stored message copies, as an export tool writes them."""
    return _read(spark, tables_dir, "header_export", schemas.HEADER_EXPORT)


def read_delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery attempt seen by the mail relay."""
    return _read(spark, tables_dir, "delivery_log", schemas.DELIVERY_LOG)


def read_time_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named reporting periods with inclusive, possibly open, bounds."""
    return _read(spark, tables_dir, "time_ranges", schemas.TIME_RANGES)
