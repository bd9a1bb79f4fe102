"""Readers for the per-market extracts.

Two layouts are supported:

* **parquet** (the warehouse copy): one dataset per table, ``{root}/{table}.parquet`` or
  ``{root}/{table}``, all markets together, already carrying ``line_no`` and
  ``country_code``.
* **csv** (the nightly export): one ``;``-separated CP850 file per market and table, see
  :mod:`custlens.sources.csv`.

Columns are always selected by name and cast to the declared types, so extra columns are
ignored, a different column order is harmless, and a missing column is an error that
names the table and columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.schemas import EXTRACT_SCHEMAS, TABLES


class MissingColumnsError(ValueError):
    """An extract lacks columns that the job needs."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


@dataclass
class Extracts:
    """The six extracts of one or more markets. A table a job does not read may be None."""

    customer_addresses: DataFrame | None = None
    customer_transactions: DataFrame | None = None
    customer_emails: DataFrame | None = None
    advertising_contacts: DataFrame | None = None
    email_preferences: DataFrame | None = None
    customer_groups: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"extract {name} was not loaded")
        return df

    def map(self, fn) -> "Extracts":
        """Apply ``fn(name, df)`` to every loaded table."""
        return Extracts(**{
            f.name: (None if getattr(self, f.name) is None else fn(f.name, getattr(self, f.name)))
            for f in fields(self)
        })

    def for_markets(self, markets: Iterable[str]) -> "Extracts":
        """Only the lines of the given markets (a filter the scan receives)."""
        markets = sorted(set(markets))
        return self.map(lambda _, df: df.filter(F.col("country_code").isin(markets)))


def conform(df: DataFrame, table: str, needed: Iterable[str] | None = None) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to the declared types.

    ``needed`` names the columns that must be there (default: all); others may be absent
    and are null then.
    """
    schema = EXTRACT_SCHEMAS[table]
    present = set(df.columns)
    missing = [c for c in (schema.names if needed is None else needed) if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def extract_path(root: str, table: str) -> str:
    """Location of a table's parquet dataset under ``root``."""
    candidate = os.path.join(root, f"{table}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, table)


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One extract from its parquet dataset, conformed to the declared schema."""
    return conform(spark.read.parquet(extract_path(root, table)), table)


def read_extracts(spark: SparkSession, root: str, tables: Iterable[str] = TABLES) -> Extracts:
    """The named extracts (default: all six) from parquet datasets under ``root``."""
    return Extracts(**{t: read_extract(spark, root, t) for t in tables})
