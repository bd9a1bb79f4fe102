"""Data-quality reports: line counts, nulls per required column and surplus duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quality_report(
    df: DataFrame,
    required: Sequence[str],
    by: Sequence[str] = ("country_code",),
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group of ``by`` and required column.

    ``rows`` counts the lines of the group, ``null_count`` the lines where the column is
    null (an empty string is not null) and ``duplicate_rows`` the lines minus the distinct
    lines, comparing the ``compare`` columns (default: all columns not in ``by``) with
    nulls equal to nulls. A required column that the frame lacks gets one row per group
    with ``null_count`` null and ``missing`` true.

    The work is one two-level aggregate: distinct rows with their multiplicity first,
    then per group, so duplicates and null counts come from the same shuffle. A row is known
    by a 128-bit hash and by which of its columns are null; only these are shuffled.
    """
    by = list(by)
    present = [c for c in required if c in df.columns]
    absent = [c for c in required if c not in df.columns]
    compare = [c for c in (compare or df.columns) if c not in by]

    # Hashes pass over nulls, so the places of the nulls belong to the key, 60 to a number.
    looked_at = list(dict.fromkeys([*compare, *present]))
    marks = [F.when(F.col(c).isNull(), F.lit(1 << i % 60)).otherwise(F.lit(0)).cast("bigint") for i, c in enumerate(looked_at)]
    nulls = [sum(marks[i + 1:i + 60], marks[i]).alias(f"_nulls_{i // 60}") for i in range(0, len(marks), 60)]
    hashes = [F.xxhash64(F.lit(seed), *compare).alias(f"_hash_{seed}") for seed in (1, 2)]
    distinct = df.select(*by, *hashes, *nulls).groupBy(*by, "_hash_1", "_hash_2", *[f"_nulls_{i}" for i in range(len(nulls))])
    distinct = distinct.agg(F.count(F.lit(1)).alias("_n"))

    def is_null(column: str) -> Column:
        place = looked_at.index(column)
        return F.col(f"_nulls_{place // 60}").bitwiseAND(F.lit(1 << place % 60)) != 0

    per_group = distinct.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(is_null(c), F.col("_n")).otherwise(0)).alias(f"_null_{i}")
          for i, c in enumerate(present)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").cast("bigint").alias("null_count"),
                 F.lit(False).alias("missing"))
        for i, c in enumerate(present)
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("bigint").alias("null_count"),
                 F.lit(True).alias("missing"))
        for c in absent
    ]
    if not entries:
        entries = [F.struct(F.lit(None).cast("string").alias("column_name"),
                            F.lit(None).cast("bigint").alias("null_count"), F.lit(False).alias("missing"))]
    return per_group.select(
        *by,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
        F.inline(F.array(*entries)),
    ).select(*by, "column_name", "rows", "null_count", "duplicate_rows", "missing")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns that the frame lacks (a schema check, no data is read)."""
    return [c for c in required if c not in df.columns]
