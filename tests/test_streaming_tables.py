"""Streaming jobs: their final tables against batch SQL, and stops, retries and restarts."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck

from custlens.plans.orders import CUSTOMER_ANALYSIS_SQL
from custlens.schemas import EXTRACT_SCHEMAS
from custlens.session import shared_dir
from custlens.sources.extracts import read_extract
from custlens.streaming import backfill, jobs, reference_sql
from custlens.streaming.tables import LatestRows

BACKFILLS = [
    (backfill.transactions_dedup_ingest, reference_sql.TRANSACTIONS_DEDUP_INGEST_SQL),
    (backfill.stream_daily_net_sales, reference_sql.STREAM_DAILY_NET_SALES_SQL),
    (backfill.stream_daily_net_sales_on_time, reference_sql.STREAM_DAILY_NET_SALES_ON_TIME_SQL),
    (backfill.stream_customer_running_totals, reference_sql.STREAM_CUSTOMER_RUNNING_TOTALS_SQL),
    (backfill.stream_high_value_alerts, reference_sql.STREAM_HIGH_VALUE_ALERTS_SQL),
    (backfill.stream_last_advertising, reference_sql.STREAM_LAST_ADVERTISING_SQL),
    (backfill.customer_analysis_upsert, CUSTOMER_ANALYSIS_SQL),
]


def test_last_row_of_each_key_counts_and_a_retry_overwrites(spark, tmp_path):
    def rows(ids, value):
        return spark.createDataFrame([("F01", i, value) for i in ids], "country_code string, id long, value int")

    table = LatestRows(spark, str(tmp_path / "t"), ["country_code", "id"], rows([1], 1).schema)
    assert table.read().count() == 0
    for ids, value, batch in (([1, 2, None], 1, 0), ([2, 3, 4], 2, 1), ([2, 3], 3, 1)):
        table.write(rows(ids, value), batch)
    assert {r["id"]: r["value"] for r in table.read().collect()} == {None: 1, 1: 1, 2: 3, 3: 3}
    assert {r["id"]: r["value"] for r in table.read(before=1).collect()} == {None: 1, 1: 1, 2: 1}


@pytest.mark.parametrize("query, sql", BACKFILLS, ids=lambda x: getattr(x, "__name__", ""))
def test_backfilled_tables_match_batch_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duck(sf_small), sql)


def test_customers_are_aggregated_once_for_all_deliveries(spark, sf_small):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "custlens", "customers", "*")
    before = set(glob.glob(folder))
    backfill.customer_analysis_upsert(spark, sf_small)
    assert len(set(glob.glob(folder)) - before) == 1


def _land(spark, data_dir, landing, months, start_index):
    """Land the invoice lines of the given extraction months, in order, after earlier ones."""
    df = read_extract(spark, data_dir, "customer_transactions").withColumn(
        "arrival", F.date_format(F.to_date("extracted_at"), "yyyyMM"))
    df.filter(F.col("arrival").isin(months)).repartition("arrival").write.mode("append").partitionBy(
        "arrival").parquet(landing)
    base = 946684800
    for i, m in enumerate(sorted(months)):
        for f in glob.glob(os.path.join(landing, f"arrival={m}", "*.parquet")):
            os.utime(f, (base + start_index + i, base + start_index + i))


@pytest.mark.parametrize("job", ["totals", "dedup", "alerts"])
def test_restart_neither_loses_nor_repeats(spark, sf_small, tmp_path, job):
    months = sorted(r[0] for r in read_extract(spark, sf_small, "customer_transactions").select(
        F.date_format(F.to_date("extracted_at"), "yyyyMM")).distinct().collect())
    half = len(months) // 2
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")

    def run():
        lines = jobs.extract_stream(spark, landing, "customer_transactions", 5)
        if job == "totals":
            return jobs.run_customer_running_totals(spark, lines, out, ckpt).read()
        if job == "dedup":
            return jobs.run_dedup_ingest(spark, lines, out, ckpt).read()
        return jobs.read_alerts(jobs.run_high_value_alerts(spark, lines, out, ckpt))

    _land(spark, sf_small, landing, months[:half], 0)
    run()
    _land(spark, sf_small, landing, months[half:], half)
    final = run()
    sql = {
        "totals": reference_sql.STREAM_CUSTOMER_RUNNING_TOTALS_SQL,
        "dedup": reference_sql.TRANSACTIONS_DEDUP_INGEST_SQL,
        "alerts": reference_sql.STREAM_HIGH_VALUE_ALERTS_SQL,
    }[job]
    cols = {"dedup": jobs.INVOICE_COLUMNS}.get(job)
    assert_same(final.select(*cols) if cols else final, duck(sf_small), sql)


def test_days_become_final_once(spark, tmp_path):
    # Made-up invoice lines: (invoice date, time of extraction) in two deliveries.
    deliveries = [[("2024-01-01", 2), ("2024-01-20", 20)], [("2023-12-01", 21), ("2024-01-01", 22), ("2024-01-21", 31)]]
    schema = EXTRACT_SCHEMAS["customer_transactions"]
    for n, lines in enumerate(deliveries):
        data = [(i, "F01", f"{n}{i}", "o", "1234567890", day, 10, 0, 0, 0, dt.datetime(2024, 1, at)) for i, (day, at) in enumerate(lines)]
        frame = spark.createDataFrame(data, "a long, b string, c string, d string, e string, f string, g int, h int, i int, j int, k timestamp_ntz")
        frame.select(*[frame[c].cast(f.dataType).alias(f.name) for c, f in zip(frame.columns, schema.fields)]).write.parquet(str(tmp_path / f"in/{n}"))
        stream = jobs.extract_stream(spark, str(tmp_path / "in"), "customer_transactions")
        jobs.run_daily_net_sales_on_time(spark, stream, str(tmp_path / "out"), str(tmp_path / "state"))
    final = {(str(r["day"]), r["on_time_lines"], r["batch_id"]) for r in jobs.finalised_days(spark, str(tmp_path / "out")).collect()}
    assert final == {("2024-01-01", 1, 0), ("2023-12-01", 0, 1), ("2024-01-20", 1, 1), ("2024-01-21", 0, 1)}
    late = spark.read.parquet(str(tmp_path / "out" / "corrections"))
    assert sorted(str(r["transaction_date"]) for r in late.collect()) == ["2023-12-01", "2024-01-01", "2024-01-21"]
