"""Fact tables derived from the invoice lines: orders, customer lifetimes, purchase days.

Each is a hash aggregate on its grain. Aggregating before any join keeps a customer that
holds a large share of the lines from concentrating raw lines in one task: partial
aggregates are combined on the map side and only one row per key and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.customers import KEY
from custlens.operators.relational import first_value, sum_or_zero

ORDER_KEY = ["country_code", "order_number"]


def order_facts(tx: DataFrame) -> DataFrame:
    """One row per (market, non-null order number) over cleaned lines with ``gross_amount``."""
    has_refund = F.coalesce(F.max(F.col("gross_amount") < 0), F.lit(False))
    out = (
        tx.filter(F.col("order_number").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            first_value("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("invoice_lines"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            sum_or_zero("net_sales").alias("net_sales"),
            has_refund.alias("has_refund"),
        )
    )
    return out.withColumn("fully_refunded", F.col("has_refund") & (F.col("net_sales") <= 0))


def customer_sales(tx: DataFrame) -> DataFrame:
    """Per customer id of the lines: net sales, invoice lines, refunds, purchases, orders."""
    purchase = F.col("transaction_date").isNotNull() & (F.col("gross_amount") > 0)
    per_order = (
        tx.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY, "order_number")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("net_sales").alias("_net"),
            F.count(F.when(F.col("gross_amount") < 0, 1)).alias("_refunds"),
            F.min(F.when(purchase, F.col("transaction_date"))).alias("_first"),
            F.max(F.when(purchase, F.col("transaction_date"))).alias("_last"),
        )
    )
    return per_order.groupBy(*KEY).agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count("order_number").alias("orders"),
        F.sum("_lines").cast("bigint").alias("invoice_lines"),
        F.sum("_refunds").cast("bigint").alias("refund_lines"),
        sum_or_zero("_net").alias("net_sales"),
    )


def purchase_days(tx: DataFrame, before=None) -> DataFrame:
    """Distinct purchase days (valid date, positive gross) per customer id.

    After this step a customer has at most one row per calendar day, so per-customer
    windows over it are bounded by the calendar rather than by the line count.
    """
    d = F.col("transaction_date")
    cond = d.isNotNull() & (F.col("gross_amount") > 0) & F.col("customer_id").isNotNull()
    if before is not None:
        cond = cond & (d < before)
    return tx.filter(cond).select(*KEY, d.alias("day")).distinct()
