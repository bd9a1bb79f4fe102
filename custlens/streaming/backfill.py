"""Bring a stored extract through the streaming jobs, as when a job is first set up.

The extract is handed over as it would have arrived: in a few deliveries by time of extraction
(invoice lines) or line number (advertising lines). The job runs after every delivery and
goes on from its checkpoint, so the order of arrival depends on no file times. Each function
returns the table that the job has built in the shared folder; later lines can be added to it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import work_path
from custlens.sources.extracts import read_extract, read_extracts
from custlens.streaming import jobs, upsert

DELIVERIES = 3
# A run takes all that has been delivered as one micro-batch.
ALL_FILES = 1_000_000
T = TypeVar("T")


def deliver(spark: SparkSession, data_dir: str, table: str, root: str, run: Callable[[DataFrame], T]) -> T:
    """Land the extract in ``DELIVERIES`` batches of about equal size, oldest lines first,
    and call ``run`` with the stream after each; returns the last result."""
    lines = read_extract(spark, data_dir, table)
    time = F.unix_micros(F.col("extracted_at").cast("timestamp")) if table == "customer_transactions" else F.col("line_no")
    time = F.coalesce(time, F.lit(0))
    cuts = lines.agg(F.percentile_approx(time, [i / DELIVERIES for i in range(1, DELIVERIES)], 1000)).first()[0] or []
    batch = sum(((time > cut).cast("int") for cut in cuts), F.lit(0))
    for i in range(DELIVERIES):
        lines.filter(batch == i).write.parquet(f"{root}/landing/delivery={i}")
        result = run(jobs.extract_stream(spark, f"{root}/landing", table, ALL_FILES))
    return result


def transactions_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "transactions_dedup_ingest")
    table = deliver(spark, data_dir, "customer_transactions", root, lambda lines: jobs.run_dedup_ingest(
        spark, lines, f"{root}/invoices", f"{root}/checkpoint"))
    return table.read().select(*jobs.INVOICE_COLUMNS)


def stream_daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "stream_daily_net_sales")
    return deliver(spark, data_dir, "customer_transactions", root, lambda lines: jobs.run_daily_net_sales(
        spark, lines, f"{root}/daily", f"{root}/checkpoint")).read()


def stream_daily_net_sales_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "stream_daily_net_sales_on_time")
    out = deliver(spark, data_dir, "customer_transactions", root, lambda lines: jobs.run_daily_net_sales_on_time(
        spark, lines, f"{root}/out", f"{root}/checkpoint"))
    return jobs.on_time_result(spark, out)


def stream_customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "stream_customer_running_totals")
    return deliver(spark, data_dir, "customer_transactions", root, lambda lines: jobs.run_customer_running_totals(
        spark, lines, f"{root}/totals", f"{root}/checkpoint")).read()


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "stream_high_value_alerts")
    return jobs.read_alerts(deliver(spark, data_dir, "customer_transactions", root, lambda lines: jobs.run_high_value_alerts(
        spark, lines, f"{root}/alerts", f"{root}/checkpoint")))


def stream_last_advertising(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "stream_last_advertising")
    table = deliver(spark, data_dir, "advertising_contacts", root, lambda contacts: jobs.run_last_advertising(
        spark, contacts, f"{root}/advertising", f"{root}/checkpoint"))
    return table.read().select("country_code", "customer_id", "last_advertising_date", "last_media_code", "contacts")


def customer_analysis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "customer_analysis_upsert")
    ex = read_extracts(spark, data_dir, ("customer_addresses", "advertising_contacts"))
    customers = upsert.stored_customers(ex)
    table = deliver(spark, data_dir, "customer_transactions", root, lambda lines: upsert.run_sales_table_upsert(
        spark, customers, lines, f"{root}/sales", f"{root}/checkpoint"))
    return upsert.stored_sales_table(table)
