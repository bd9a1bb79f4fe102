"""Writers for market-partitioned outputs.

Outputs are partitioned by ``country_code`` and written with dynamic partition overwrite:
a run replaces the markets present in its data and leaves every other market's files in
place, so a rerun of one market never duplicates or drops another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlens.sources import csv as csv_io


def write_partitioned(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: str = "country_code",
) -> None:
    """Write ``df`` under ``path`` partitioned by market, replacing only its markets."""
    if fmt == "csv":
        df = csv_io.guard_encodable(df)
        writer = csv_io.csv_writer(df.write)
    elif fmt == "parquet":
        writer = df.write.format("parquet")
    else:
        raise ValueError(f"unsupported format {fmt}")
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .save(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read a market-partitioned output; the market column comes from the folder names.

    With the ``schema`` that was written, an output without rows can be read too, and a
    market called ``01`` stays text.
    """
    if fmt == "csv":
        return csv_io.csv_reader(spark.read).load(path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
