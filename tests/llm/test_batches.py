"""How rows are handed to Python workers."""

from custlens.llm.batches import ARROW_ROWS, ROWS, map_batches


def test_no_more_rows_are_handed_over_at_once_than_a_frame_has(spark):
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, 10_000)

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    try:
        rows = spark.range(0, 3500, 1, 1)
        assert map_batches(rows, lambda frames: frames, "id bigint").count() == 3500
        assert max(r["n"] for r in rows.mapInArrow(sizes, "n bigint").collect()) <= ROWS
        spark.conf.set(ARROW_ROWS, 10)
        map_batches(rows, lambda frames: frames, "id bigint")
        assert spark.conf.get(ARROW_ROWS) == "10"
    finally:
        spark.conf.set(ARROW_ROWS, before)
