"""Readers for mail data: Parquet tables and SequenceFile archives."""

from mailnet.sources.sequence import read_archive, write_archive
from mailnet.sources.tables import (
    read_delivery_log,
    read_header_export,
    read_mail_archive,
    read_time_ranges,
    table_path,
)

__all__ = [
    "read_archive",
    "read_delivery_log",
    "read_header_export",
    "read_mail_archive",
    "read_time_ranges",
    "table_path",
    "write_archive",
]
