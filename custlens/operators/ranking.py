"""Positions of rows in a sort order within groups, computed without a per-group task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of a group
to one task, so one market holding half of all customers would be ranked by a single
task. Here the rows are range-partitioned on (group, order) across all tasks and sorted
within each partition; a row's position is its index inside its partition plus the
number of rows of its group in earlier partitions. The per-(partition, group) counts
form a table of at most partitions x groups rows, which is what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.session import shared_dir


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within its ``group`` when
    sorted by ``order``. ``order`` must be a total order within a group (add a unique
    column as the last tie-breaker) for the positions to be reproducible."""
    shared_dir(df.sparkSession)
    group = list(group)
    sort = [F.col(g) for g in group] + list(order)
    ordered = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_idx"),
    )
    # The partition ids and in-partition indexes are written out once, so the counts
    # and the rows below see the same assignment even if a stage is recomputed.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), ["_pid", *group])
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_idx", "_first", "_offset"
    )


def tile(position: Column, size: Column, tiles: int) -> Column:
    """The tile (1..``tiles``) of a 1-based position when ``size`` rows are cut into
    ``tiles`` consecutive groups, the first ``size % tiles`` of them one row larger."""
    q = F.floor(size / tiles)
    r = size % tiles
    big = r * (q + 1)
    return F.when(
        position <= big, F.ceil(position / (q + 1))
    ).otherwise(r + F.ceil((position - big) / q)).cast("int")
