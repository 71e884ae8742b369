"""Calendar arithmetic and payment-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the accepted spellings of a payment time; other text (such as 14/03/2025) is rejected.
PAYMENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?$"


def shift_months(ts: Column, months: int) -> Column:
    """Calendar shift of a timestamp that clamps to the month end and keeps the time."""
    return ts + F.make_ym_interval(F.lit(0), F.lit(months))


def days_between(start: Column, end: Column) -> Column:
    """Complete 24-hour days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def parse_payment_time(text: Column) -> Column:
    """Parse payment text to a zone-less timestamp; null when unreadable or impossible.

    Each accepted form is matched by shape first and then parsed strictly, so
    ``2025-02-30 10:00:00`` and ``14/03/2025`` give null rather than a guess. The
    session's time zone plays no part.
    """
    return F.when(text.rlike(PAYMENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))
