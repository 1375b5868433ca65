"""Column expressions for reading raw mail.

Each function takes and returns Spark ``Column`` objects built from built-in
functions, so Catalyst can optimise them and whole-stage code generation can
compile them. None of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailnet.functions import patterns

MICROS_PER_DAY = 86_400_000_000
MAX_OFFSET_MINUTES = 18 * 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload: Column | str) -> Column:
    """Strict UTF-8 text of a binary payload, or null if it is null or invalid.

    One invalid byte, overlong form, encoded surrogate or truncated sequence
    anywhere makes the whole value null. Nothing is trimmed or normalised.
    """
    return F.try_validate_utf8(_col(payload).cast("string"))


def header_block(text: Column | str) -> Column:
    """The header block of a message, with every line ending turned into LF."""
    block = F.regexp_extract(_col(text), patterns.HEADER_BLOCK, 0)
    lf = F.lit("\n")
    return F.replace(F.replace(block, F.lit("\r\n"), lf), F.lit("\r"), lf)


def header_field(block: Column | str, name: str) -> Column:
    """Value of the first header ``name`` (any case) in an LF block, else null."""
    matches = F.regexp_extract_all(
        F.concat(F.lit("\n"), _col(block)), F.lit(patterns.header_field_pattern(name)), F.lit(1)
    )
    return F.get(matches, 0)


def strip_leading_whitespace(value: Column | str) -> Column:
    return F.ltrim(_col(value), F.lit(patterns.WHITESPACE))


def strip_whitespace(value: Column | str) -> Column:
    return F.btrim(_col(value), F.lit(patterns.WHITESPACE))


def mail_date_parts(date_raw: Column | str) -> Column:
    """Fields of a Date header value as an array of ten strings, or null.

    Leading white space is removed and the last six characters, a zone label
    such as `` (PDT)``, are cut. The rest must be a weekday abbreviation and a
    comma, the day, month abbreviation, four-digit year, ``h:m:s`` and an
    offset ``+hhmm``, ``+hh:mm`` or ``Z``. The array holds day, month, year,
    hour, minute, second, offset sign, offset hours, offset minutes and
    ``Z``, in that order; it is null when the value does not have this shape.
    """
    value = strip_leading_whitespace(date_raw)
    n = F.char_length(value)
    cut = F.when(n > 6, F.substring(value, F.lit(1), n - 6)).otherwise(F.lit(""))
    pat = patterns.MAIL_DATE
    fields = ";".join(f"${i}" for i in range(1, 11))
    return F.when(
        cut.rlike(pat), F.split(F.regexp_replace(cut, pat, fields), ";", -1)
    )


def instant_from_date_parts(parts: Column | str) -> Column:
    """Instant of the fields made by :func:`mail_date_parts`, or null.

    The local date and time minus the offset. Null when the parts are null,
    the calendar date does not exist, the year is 0 or the offset exceeds 18
    hours.
    """
    parts = _col(parts)

    def part(i: int) -> Column:
        return F.get(parts, i)

    matched = parts.isNotNull()
    day = part(0).cast("int")
    month = (
        (F.instr(F.lit("jan feb mar apr may jun jul aug sep oct nov dec"),
                 F.lower(part(1))) + 3) / 4
    ).cast("int")
    year = part(2).cast("int")
    sign = F.when(part(6) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(part(9) == "Z", F.lit(0)).otherwise(
        sign * (part(7).cast("int") * 60 + part(8).cast("int"))
    )
    # make_date only ever sees a real year and month, even for rows that
    # did not match, so it cannot fail under ANSI mode.
    ok = matched & (year >= 1)
    first_of_month = F.make_date(
        F.when(ok, year).otherwise(F.lit(2000)),
        F.when(ok, month).otherwise(F.lit(1)),
        F.lit(1),
    )
    local_seconds = (
        (F.unix_date(first_of_month).cast("long") + (day - 1).cast("long")) * 86_400
        + part(3).cast("long") * 3_600
        + part(4).cast("long") * 60
        + part(5).cast("long")
    )
    valid = (
        ok
        & (day <= F.dayofmonth(F.last_day(first_of_month)))
        & (F.abs(offset_minutes) <= MAX_OFFSET_MINUTES)
    )
    epoch_seconds = local_seconds - offset_minutes.cast("long") * 60
    return F.when(valid, F.timestamp_seconds(epoch_seconds))


def recipient_tokens(*values: Column | str) -> Column:
    """Trimmed recipient tokens of the given header values, in order.

    Non-null values are joined with commas and split at every comma, whatever
    quotes or brackets surround it. Each token loses its surrounding white
    space; empty tokens are dropped. Repeats and case are kept.
    """
    return F.filter(split_recipient_tokens(*values), lambda t: t != F.lit(""))


def split_recipient_tokens(*values: Column | str) -> Column:
    """Like :func:`recipient_tokens` but keeps empty tokens, for exploding."""
    joined = F.concat_ws(",", *[_col(v) for v in values])
    return F.transform(F.split(joined, ",", -1), strip_whitespace)


def is_valid_address(address: Column | str, domain: str) -> Column:
    """True if the whole string is a valid address in ``domain``."""
    return F.coalesce(_col(address).rlike(patterns.address_pattern(domain)), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(
        F.round(whole_days / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of an instant, written ``yyyy-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def instant(value) -> Column:
    """Literal instant from a time-zone-aware ``datetime``."""
    from mailnet.functions.bounds import to_epoch_micros

    return F.timestamp_micros(F.lit(to_epoch_micros(value)))
