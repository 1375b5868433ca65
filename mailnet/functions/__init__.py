"""Column expressions and patterns for reading raw mail inside Spark."""

from mailnet.functions.bounds import as_aware, check_range, to_epoch_micros
from mailnet.functions.columns import (
    decode_utf8,
    header_block,
    header_field,
    instant,
    instant_from_date_parts,
    is_valid_address,
    mail_date_parts,
    recipient_tokens,
    split_recipient_tokens,
    strip_leading_whitespace,
    strip_whitespace,
    utc_date,
    utc_month,
)

__all__ = [
    "as_aware",
    "check_range",
    "decode_utf8",
    "header_block",
    "header_field",
    "instant",
    "instant_from_date_parts",
    "is_valid_address",
    "mail_date_parts",
    "recipient_tokens",
    "split_recipient_tokens",
    "strip_leading_whitespace",
    "strip_whitespace",
    "to_epoch_micros",
    "utc_date",
    "utc_month",
]
