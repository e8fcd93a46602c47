"""Helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import functions as F

# Words are runs of anything but the space and the control characters tab to carriage return.
# ``bytes.split()`` and ``bytes.lower()`` follow the same ASCII rules.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(text: str | None) -> bytes:
    """The UTF-8 bytes of a text; a null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def is_remainder(column: str, divisor: int, remainder: int):
    """Whether crc32 of the column's value as text leaves ``remainder``; the stable way to hold rows out."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % divisor == remainder
