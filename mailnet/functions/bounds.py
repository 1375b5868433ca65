"""Validation of time-range bounds given by callers."""

from __future__ import annotations

from datetime import datetime, timezone

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_aware(value: datetime | str) -> datetime:
    """A time-zone-aware ``datetime`` from a ``datetime`` or ISO-8601 text.

    A bound without a zone is rejected: Spark would silently read it in the
    session time zone, which need not be the zone the caller meant.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        raise TypeError(f"expected a datetime, got {type(value).__name__}")
    if value.tzinfo is None or value.tzinfo.utcoffset(value) is None:
        raise ValueError(f"time bound {value!r} has no time zone")
    return value


def to_epoch_micros(value: datetime | str) -> int:
    """Microseconds since the epoch of an aware instant."""
    delta = as_aware(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def check_range(start, end) -> tuple[datetime, datetime] | None:
    """Validated ``(start, end)``, or None when no range is given.

    Both bounds are inclusive. Giving only one of them is an error; use a
    far bound instead.
    """
    if start is None and end is None:
        return None
    if start is None or end is None:
        raise ValueError("give both bounds of a time range, or neither")
    return as_aware(start), as_aware(end)
