"""Reading and writing the ledger's ISO time texts.

Times are stored as text in four forms: naive (read as UTC), with 'Z', with '+00:00' and with the
doubled suffix '+00:00Z'. Anything else, including empty text, reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Accepted shapes: date, 'T', time with optional fraction, then no zone, 'Z', '+00:00' or '+00:00Z'.
ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00|\+00:00Z)?$"
_ZONE_SUFFIX = r"(Z|\+00:00Z?)$"

# Output form: microseconds and a 'Z'.
Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_iso_utc(col: Column | str) -> Column:
    """Parse ledger time text to a timestamp; unreadable text gives null."""
    text = F.col(col) if isinstance(col, str) else col
    as_utc = F.concat(F.regexp_replace(text, _ZONE_SUFFIX, ""), F.lit("Z"))
    return F.when(text.rlike(ISO_UTC_TEXT), as_utc.try_cast(T.TimestampType()))


def format_utc_z(col: Column | str) -> Column:
    """Write a timestamp as yyyy-MM-ddTHH:mm:ss.ffffffZ (the session runs in UTC)."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_format(ts, Z_FORMAT)


def utc_literal(value) -> Column:
    """A timestamp literal from a datetime or ISO text such as '2025-07-01T00:00:00Z'."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.coalesce(parse_iso_utc(F.lit(value)), F.lit(value).try_cast(T.TimestampType()))
    return F.lit(value).cast(T.TimestampType())
