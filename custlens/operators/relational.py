"""Order-aware aggregates and de-duplication that keep the line order of the extracts.

All of them are aggregates, not windows: Spark combines them map-side before the
shuffle, so a key that holds a large share of the lines still leaves each task only one
partial row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(c, order="line_no") -> Column:
    """The first non-null value of ``c`` in ``order``."""
    c = _col(c)
    return F.min_by(c, F.when(c.isNotNull(), _col(order)))


def last_non_null(c, order="line_no") -> Column:
    """The last non-null value of ``c`` in ``order``."""
    c = _col(c)
    return F.max_by(c, F.when(c.isNotNull(), _col(order)))


def first_value(c, order="line_no") -> Column:
    """The value of ``c`` on the first line in ``order``, even if it is null."""
    return F.min_by(_col(c), _col(order))


def sum_or_zero(c, dtype: str = "decimal(18,2)") -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(dtype)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "line_no") -> DataFrame:
    """The first whole row per key in ``order``; null keys compare equal."""
    cols = [c for c in df.columns]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select("_row.*")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last whole row per key when rows are ordered by the ``order`` columns."""
    cols = [c for c in df.columns]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(o) for o in order])).alias("_row")
    )
    return picked.select("_row.*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
