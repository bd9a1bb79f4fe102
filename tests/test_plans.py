"""Physical plan checks: no Python evaluation or cartesian product in the core jobs, filters
and column pruning reach the parquet scan, and grouping stays in JVM aggregates."""

import pytest
from pyspark.sql import functions as F

from custlens.plans import orders, sales
from custlens.sources.extracts import read_extracts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_invoice_lines_are_neither_copied_nor_joined_raw(spark, sf_small):
    assert "Expand" not in plan_text(sales.net_sales_by_country_month_query(spark, sf_small))
    plan = sales.orphan_transactions_query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join LeftOuter"):].splitlines()[1:]
    assert next(line for line in below_join if "Project" not in line).strip(" :+-").startswith("Aggregate")


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = sales.net_sales_by_country_month_query(spark, sf_small)
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("customer_reference" in scan for scan in scans) and not any("line_no" in scan for scan in scans)


def test_market_filter_reaches_scan(spark, sf_small):
    ex = read_extracts(spark, sf_small, orders.READS).for_markets(["F01"])
    plan = plan_text(orders.customer_analysis(ex))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("EqualTo(country_code,F01)" in line for line in scans)


def test_top_k_uses_group_limit(spark, sf_small):
    df = sales.top_customers_by_net_sales_query(spark, sf_small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_orders_of_one_customer_are_joined_by_many_tasks(spark):
    # Made-up orders, nine tenths of them from one customer.
    customer = "CASE WHEN id % 10 > 0 THEN '0000000001' ELSE lpad(id, 10, '0') END AS customer_id"
    placed = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 'F01', 'F02') AS country_code", customer, "concat('AU', id) AS order_number", "DATE'2024-01-01' AS order_date", "1.00BD AS total_net_sales"
    )
    texts = ["salutation", "first_name", "last_name", "age_group", "city", "source_name", "channel_type", "last_advertising_media", "country"]
    dates = ["registration_date", "last_advertising_date"]
    customers = placed.groupBy("country_code", "customer_id").agg(
        *[F.max("order_number").alias(c) for c in texts], *[F.max("order_date").alias(c) for c in dates]
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = orders.order_rows(placed, customers)
        assert len(rows.collect()) == 40_000
        assert "SortMergeJoin(skew=true)" in plan_text(rows)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
