"""Half-year reference dates of the RFM periods, as column expressions so that ``as_of``
can be a literal or a column (one snapshot date per row)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> Column:
    """A date literal from a ``date``, an ISO string or an existing column."""
    if isinstance(d, Column):
        return d.cast("date")
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.strftime("%Y-%m-%d")
    return F.lit(str(d)).cast("date")


def half_year_start(d, years_back: int = 0) -> Column:
    """1 January or 1 July of the half-year containing ``d``, ``years_back`` years earlier."""
    c = as_date(d)
    month = F.when(F.month(c) <= 6, F.lit(1)).otherwise(F.lit(7))
    return F.make_date(F.year(c) - F.lit(years_back), month, F.lit(1))


def five_start(d) -> Column:
    """Start of the five-year window: the half-year start five years back."""
    return half_year_start(d, 5)


def two_start(d) -> Column:
    """Start of the recent two-year window: the half-year start two years back."""
    return half_year_start(d, 2)


def half_year_starts(first: str, last: str) -> list[dt.date]:
    """Every 1 January and 1 July from ``first`` to ``last`` inclusive."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out = []
    for year in range(a.year, b.year + 1):
        for month in (1, 7):
            d = dt.date(year, month, 1)
            if a <= d <= b:
                out.append(d)
    return out
