"""Operators that turn stored raw mail into structured message rows.

Each operator takes a DataFrame and returns a DataFrame; none of them runs an
action. The expensive expressions (the header block, the date fields) are
emitted through a one-element ``inline`` so that Catalyst evaluates them once
per row even when later filters are pushed down past them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet.functions import columns as C

# Reasons a stored record yields no well-formed message, in the order they
# are tested.
NULL_PAYLOAD = "null_payload"
BAD_UTF8 = "bad_utf8"
NO_DATE = "no_date"
BAD_DATE = "bad_date"
NO_SENDER = "no_sender"
MALFORMED_REASONS = (NO_DATE, BAD_DATE, NO_SENDER)

ON_MALFORMED = ("drop", "fail")


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df`` with ``exprs`` added, each computed exactly once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def decode_messages(archive: DataFrame) -> DataFrame:
    """Records whose payload is valid UTF-8, as ``record_key, text``.

    Null payloads and payloads that are not strict UTF-8 anywhere, body
    included, are dropped. An empty payload gives an empty text.
    """
    return (
        archive.select("record_key", C.decode_utf8("payload").alias("text"))
        .where(F.col("text").isNotNull())
    )


HEADER_COLUMNS = {
    "from_raw": "From", "to_raw": "To", "cc_raw": "Cc", "bcc_raw": "Bcc", "date_raw": "Date",
}


def parse_headers_with(messages: DataFrame, fields: dict[str, str], text: str = "text") -> DataFrame:
    """Adds one column per ``fields`` entry (column name to header name) and drops ``text``.

    Each column holds the value of the first header of that name in the
    message's header block, ignoring case, or null when it is absent.
    """
    keep = [c for c in messages.columns if c != text]
    blocks = _once(messages, keep, _block=C.header_block(text))
    return blocks.select(*keep, *[C.header_field("_block", h).alias(c) for c, h in fields.items()])


def parse_headers(messages: DataFrame, text: str = "text") -> DataFrame:
    """From, To, Cc, Bcc and Date values of each message's header block.

    Adds ``from_raw, to_raw, cc_raw, bcc_raw, date_raw`` and drops ``text``.
    A field is null when its header is absent; the first occurrence wins.
    """
    return parse_headers_with(messages, HEADER_COLUMNS, text)


def with_sent_at(df: DataFrame, date_raw: str = "date_raw", out: str = "sent_at") -> DataFrame:
    """Adds the send instant of each Date value, null where it is malformed."""
    keep = df.columns
    parted = _once(df, keep, _date_parts=C.mail_date_parts(date_raw))
    return parted.select(*keep, C.instant_from_date_parts("_date_parts").alias(out))


def parse_sent_at(header_rows: DataFrame) -> DataFrame:
    """Send instant of each exported row: ``message_id, mailbox, sent_at, malformed``."""
    dated = with_sent_at(header_rows.select("message_id", "mailbox", "date_raw"))
    return dated.select(
        "message_id", "mailbox", "sent_at", F.col("sent_at").isNull().alias("malformed")
    )


def recipient_lists(header_rows: DataFrame) -> DataFrame:
    """To, Cc and Bcc of each exported row merged into one token list."""
    return header_rows.select(
        "message_id", "mailbox",
        C.recipient_tokens("to_raw", "cc_raw", "bcc_raw").alias("recipients"),
    )


def _tokens(to: str, cc: str, bcc: str) -> Column:
    return F.array_remove(C.split_recipient_tokens(to, cc, bcc), "")


def explode_recipients(header_rows: DataFrame) -> DataFrame:
    """One ``src, dst, sent_at`` row per exported row and recipient token.

    Rows whose date is malformed, or that have tokens but no sender, give no
    rows. Nothing is validated or deduplicated here.
    """
    rows = header_rows.select(
        C.strip_leading_whitespace("from_raw").alias("src"),
        "date_raw",
        _tokens("to_raw", "cc_raw", "bcc_raw").alias("recipients"),
    )
    dated = with_sent_at(rows)
    return (
        dated.where(F.col("sent_at").isNotNull() & F.col("src").isNotNull())
        .select("src", F.explode("recipients").alias("dst"), "sent_at")
    )


def message_envelopes(archive: DataFrame, extra_headers: dict[str, str] | None = None) -> DataFrame:
    """One envelope per stored record, well formed or not.

    Columns: ``record_key, ingested_at, reason, src, sent_at, recipients``
    plus one column per entry of ``extra_headers`` (column name to header
    name). ``reason`` is null for a well-formed message; otherwise it is the
    first that applies of ``null_payload``, ``bad_utf8``, ``no_date``,
    ``bad_date`` and ``no_sender`` (no From while there is a recipient).
    ``recipients`` holds the trimmed, non-empty To, Cc and Bcc tokens.
    """
    extra_headers = extra_headers or {}
    passthrough = [c for c in archive.columns if c not in ("payload",)]
    decoded = archive.select(
        *passthrough,
        F.col("payload").isNull().alias("_null"),
        C.decode_utf8("payload").alias("_text"),
    )
    keep = passthrough + ["_null", "_bad"]
    blocks = _once(
        decoded.withColumn("_bad", F.col("_text").isNull()).drop("payload"),
        keep,
        _block=C.header_block("_text"),
    )
    fields = blocks.select(
        *keep,
        C.header_field("_block", "From").alias("src"),
        C.header_field("_block", "Date").alias("date_raw"),
        _tokens(
            C.header_field("_block", "To"),
            C.header_field("_block", "Cc"),
            C.header_field("_block", "Bcc"),
        ).alias("recipients"),
        *[C.header_field("_block", h).alias(c) for c, h in extra_headers.items()],
    )
    dated = with_sent_at(fields)
    reason = (
        F.when(F.col("_null"), F.lit(NULL_PAYLOAD))
        .when(F.col("_bad"), F.lit(BAD_UTF8))
        .when(F.col("date_raw").isNull(), F.lit(NO_DATE))
        .when(F.col("sent_at").isNull(), F.lit(BAD_DATE))
        .when(F.col("src").isNull() & (F.size("recipients") > 0), F.lit(NO_SENDER))
    )
    return dated.select(
        *passthrough, reason.alias("reason"), "src", "sent_at", "recipients",
        *extra_headers.keys(),
    )


def fail_on_malformed(envelopes: DataFrame) -> DataFrame:
    """Envelopes unchanged, but evaluating a malformed one fails the job."""
    bad = F.col("reason").isin(*MALFORMED_REASONS)
    message = F.concat(F.lit("malformed message "), F.coalesce(F.col("record_key"), F.lit("?")),
                       F.lit(": "), F.col("reason"))
    # Every column passes through the check, behind a generator that later
    # filters cannot be pushed below, so no optimisation can skip it.
    row = F.struct(*[F.col(c) for c in envelopes.columns])
    checked = F.when(bad, F.raise_error(message).cast(row_type(envelopes))).otherwise(row)
    return envelopes.select(F.inline(F.array(checked)))


def row_type(df: DataFrame) -> str:
    return df.select(F.struct(*df.columns)).schema[0].dataType.simpleString()


def well_formed(envelopes: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Envelopes of well-formed messages.

    With ``on_malformed="fail"`` a malformed message fails the job instead of
    being skipped. Undecodable records are skipped either way.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")
    if on_malformed == "fail":
        envelopes = fail_on_malformed(envelopes)
    return envelopes.where(F.col("reason").isNull())


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Records that yield no well-formed message: ``record_key, ingested_at, reason``.

    ``ingested_at`` is left out where the archive does not record it.
    """
    kept = [c for c in ("record_key", "ingested_at", "reason") if c in envelopes.columns]
    return envelopes.where(F.col("reason").isNotNull()).select(*kept)
