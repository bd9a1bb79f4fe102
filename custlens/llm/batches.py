"""Batches of rows as pandas frames that keep whole numbers exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pd.DataFrame]
# Rows that a worker holds as Python objects at once. Workers are kept from job to job and
# seldom give memory back, so the largest frame counts for all that follow.
ROWS = 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(rows: DataFrame, run: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``rows.mapInPandas(run, schema)``, safe for integer columns that may hold nulls.

    ``mapInPandas`` hands such a column over as floating-point numbers, in which 64-bit ids
    lose their last digits as soon as one id of the batch is null. Here it holds Python
    integers and None instead. Frames have ``ROWS`` rows at most.

    An executor holds every batch several times outside its heap while it hands it over, so
    the session's Arrow batches get ``ROWS`` rows at most too; a smaller setting stays.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(ARROW_ROWS)) <= ROWS:
        conf.set(ARROW_ROWS, ROWS)
    result = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))
        for frame in run(part.to_pandas(integer_object_nulls=True) for part in parts):
            yield pa.RecordBatch.from_pandas(frame, result, preserve_index=False)

    return rows.mapInArrow(convert, schema)
