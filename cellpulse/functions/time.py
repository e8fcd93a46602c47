"""Event-time helpers: whole milliseconds and even-second slides."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sliding window: 5 s long, sliding by 2 s, ending on even epoch seconds.
WINDOW_SECONDS = 5
SLIDE_SECONDS = 2
# Entries leave a cell buffer once their whole seconds of age exceed 5, so they live 6000 ms.
LIFETIME_MS = 6000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millis(ts) -> Column:
    """Epoch milliseconds of a timestamp (truncated)."""
    return F.unix_millis(_c(ts))


def from_millis(ms) -> Column:
    return F.timestamp_millis(_c(ms))


def sliding_window(ts, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> Column:
    """window() whose ends fall on multiples of the slide (even epoch seconds by default)."""
    offset = length_s % slide_s
    if offset:
        return F.window(_c(ts), f"{length_s} seconds", f"{slide_s} seconds", f"{offset} seconds")
    return F.window(_c(ts), f"{length_s} seconds", f"{slide_s} seconds")


def slide_end(ts, slide_s: int = SLIDE_SECONDS) -> Column:
    """End E of the slide [E - slide, E) holding ts, E a multiple of the slide."""
    slide_ms = slide_s * 1000
    return from_millis((F.floor(millis(ts) / F.lit(slide_ms)) + 1) * F.lit(slide_ms))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    return from_millis(F.floor(millis(ts) / F.lit(3_600_000)) * F.lit(3_600_000))


def utc_day(ts) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(millis(ts) / F.lit(86_400_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """The timestamp that an ISO date and time names; without an offset it is in UTC."""
    at = datetime.fromisoformat(text)
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))
