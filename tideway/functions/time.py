"""Time conversions between epoch milliseconds, timestamps and text.

Dates and clock text are computed from the epoch value itself, so they
are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp with millisecond precision (NULL stays NULL)."""
    return F.timestamp_millis(_c(ms))


def utc_clock_text(ms: Column | str) -> Column:
    """24-hour ``HH:mm:ss`` UTC clock text of an epoch-millisecond value."""
    second_of_day = F.floor(F.pmod(_c(ms), F.lit(DAY_MS)) / 1000).cast("int")
    return F.when(_c(ms).isNotNull(), F.format_string(
        "%02d:%02d:%02d", (second_of_day / 3600).cast("int"),
        F.pmod((second_of_day / 60).cast("int"), F.lit(60)), F.pmod(second_of_day, F.lit(60))))


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(DAY_MS)).cast("int"))
