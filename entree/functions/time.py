"""Calendar bucketing of UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc_date(ts) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def month_start(ts) -> Column:
    """First day of the timestamp's UTC month, as a date (null stays null)."""
    return F.trunc(_utc_date(ts), "month")


def quarter_start(ts) -> Column:
    """First day of the timestamp's UTC calendar quarter, as a date."""
    return F.trunc(_utc_date(ts), "quarter")


def utc_date(ts) -> Column:
    """The timestamp's UTC calendar date."""
    return _utc_date(ts)
