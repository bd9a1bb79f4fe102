"""Figures of a sales dashboard for every combination of its dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import rules
from custlens.operators.customers import KEY
from custlens.operators.relational import sum_or_zero
from custlens.plans import orders, rfm
from custlens.sources.extracts import read_extracts

DIMENSIONS = ("country_code", "order_month", "channel_type", "customer_segment")
OF_CUSTOMER = tuple(d for d in DIMENSIONS if d != "order_month")


def sales_cube(facts: DataFrame) -> DataFrame:
    """Orders, buyers and net sales for each of the 16 subsets of ``DIMENSIONS``.

    ``facts`` has one row per order with the customer's key, the dimensions and
    ``total_net_sales``. Market, channel and segment belong to the customer, so a customer
    counts once in a cell without the month and once per month in a cell with it. Buyers can
    thus be added up from two small tables of cells instead of being counted anew, copy by
    copy, for every subset.
    """
    monthly = facts.groupBy(*KEY, "order_month", "channel_type", "customer_segment").agg(
        F.count(F.lit(1)).alias("orders"), sum_or_zero("total_net_sales").alias("net_sales")
    )
    ever = monthly.groupBy(*KEY, "channel_type", "customer_segment").agg(
        F.sum("orders").alias("orders"), sum_or_zero("net_sales").alias("net_sales")
    )

    def cells(rows: DataFrame, always: tuple[str, ...]) -> DataFrame:
        own = [d for d in DIMENSIONS if d in OF_CUSTOMER + always]
        small = rows.groupBy(*own).agg(
            F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("buyers"), sum_or_zero("net_sales").alias("net_sales")
        )
        sets = [[F.col(d) for d in own if d in kept + always] for n in range(4) for kept in combinations(OF_CUSTOMER, n)]
        name = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in own])
        grouped = small.groupingSets(sets, *own).agg(
            name.alias("grouped_by"), F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"), sum_or_zero("net_sales").alias("net_sales")
        )
        month = [] if always else [F.lit(None).cast("date").alias("order_month")]
        return grouped.select("*", *month).select("grouped_by", *DIMENSIONS, "orders", "buyers", "net_sales")

    # Without facts, the grand total is no combination that occurs.
    return cells(monthly, ("order_month",)).unionAll(cells(ever, ())).filter("orders is not null")


def sales_dashboard_cube_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Orders, buyers and net sales by market, month, channel and segment, with all subtotals."""
    ex = read_extracts(spark, data_dir, tuple(dict.fromkeys(orders.READS + rfm.READS)))
    segments = rfm.rfm_segments(ex, as_of).select(*KEY, "customer_segment")
    sales = orders.customer_analysis(ex, as_of).filter("order_id is not null")
    facts = sales.join(segments, KEY).withColumn("order_month", F.trunc("order_date", "month"))
    return sales_cube(facts)


SALES_DASHBOARD_CUBE_SQL = f"""WITH s AS ({orders.CUSTOMER_ANALYSIS_SQL}), r AS ({rfm.RFM_ANALYSIS_SQL}),
f AS (SELECT s.country_code, CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, s.channel_type,
             r.customer_segment, s.customer_id, s.total_net_sales
      FROM s JOIN r USING (country_code, customer_id) WHERE s.order_id IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
                 CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
                 CASE WHEN grouping(channel_type) = 0 THEN 'channel_type' END,
                 CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END) AS grouped_by,
       country_code, order_month, channel_type, customer_segment, count(*) AS orders,
       count(DISTINCT (f.country_code, customer_id)) AS buyers, CAST(sum(total_net_sales) AS DECIMAL(18,2)) AS net_sales
FROM f GROUP BY CUBE (country_code, order_month, channel_type, customer_segment)"""
