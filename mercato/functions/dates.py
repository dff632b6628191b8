"""Date predicates written so that Parquet statistics can skip data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """A date from a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def half_open(col: str, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= col < end``; a plain range, so it is pushed to the scan."""
    c = F.col(col)
    return (c >= F.lit(as_date(start))) & (c < F.lit(as_date(end)))


def in_year(col: str, year: int) -> Column:
    """Same rows as ``year(col) = year``, in the range form the scan can use.

    ``year(col) = 2024`` is not pushed down to Parquet, so every row group is
    read; the equivalent half-open range is.
    """
    return half_open(col, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def closed_range(col: str, lo: str | dt.date, hi: str | dt.date) -> Column:
    """``lo <= col <= hi`` on a date column (both ends included)."""
    return F.col(col).between(F.lit(as_date(lo)), F.lit(as_date(hi)))
