"""The parquet tables that streaming jobs keep current.

Every micro-batch adds the rows it changed, with their full new values, under its own batch
number. A retried batch overwrites what it wrote before, and a reader takes the last row of
each key, so stops and restarts neither lose nor repeat anything. No stored row is read or
rewritten to take in a batch: its cost depends on the batch alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from custlens.operators.relational import keep_last

BATCH = "batch_id"


class LatestRows:
    """A table at ``path`` with one current row per ``key``: the last one in ``order``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: StructType, order: Sequence[str] = (BATCH,)):
        self.spark, self.path, self.key, self.schema, self.order = spark, path, list(key), schema, list(order)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that a micro-batch changed."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def changes(self) -> DataFrame:
        """All rows ever written, with their ``batch_id`` (none before the first write)."""
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """The current rows, or those that were current ``before`` a batch, among the rows
        that ``where`` selects."""
        rows = self.changes()
        rows = rows if before is None else rows.filter(F.col(BATCH) < before)
        rows = rows if where is None else rows.filter(where)
        return keep_last(rows, self.key, self.order).select(*self.schema.names)
