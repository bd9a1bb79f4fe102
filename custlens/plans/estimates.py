"""Approximate and sampled answers for quick looks at very large extracts.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are Spark's own aggregates: each task builds a fixed-size sketch per group
and only sketches are shuffled, so the cost does not grow with the number of distinct
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.cleaning import clean_transactions
from custlens.operators.customers import KEY
from custlens.sources.extracts import read_extract

QUANTILE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_buyers_by_month_query(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per market and month (relative error ``rsd``)."""
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"))
    return (
        tx.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("country_code", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))
    )


def approx_monetary_quantiles_query(
    spark: SparkSession, data_dir: str, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of buyers' lifetime net sales per market.

    The rank error is at most n / ``accuracy`` per market.
    """
    from custlens.plans.sales import customer_lifetime_summary_query

    buyers = customer_lifetime_summary_query(spark, data_dir).filter(F.col("invoice_lines") > 0)
    ps = list(probabilities)
    q = buyers.groupBy("country_code").agg(
        F.percentile_approx("net_sales", F.array(*[F.lit(p) for p in ps]), accuracy).alias("_q")
    )
    return q.select(
        "country_code",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("value"))),
    ).select("country_code", F.col("p").cast("double"), F.col("value").cast("decimal(18,2)"))


def approx_frequent_customers_query(spark: SparkSession, data_dir: str, report_share: float = 0.0045) -> DataFrame:
    """Customers holding at least ``report_share`` of all invoice lines, with their lines.

    All lines are counted per customer in one aggregate, which combines map-side, so a
    customer with a third of all lines costs one row per task.
    """
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions")).filter(
        F.col("customer_id").isNotNull()
    )
    total = tx.count()
    lines = tx.groupBy(*KEY).agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return lines.filter(F.col("approx_lines") >= F.lit(report_share * total))


def sampled_net_sales_estimate_query(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Yearly net sales per market estimated from a Bernoulli sample of invoice lines.

    The estimate scales the sampled sum by 1 / ``fraction``; ``std_error`` is the
    estimated standard error of that total, sqrt((1 - f) / f^2 * sum of squared sampled
    values), and a null net amount counts as 0.
    """
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions")).filter(
        F.col("transaction_date").isNotNull()
    )
    s = tx.sample(fraction=fraction, seed=seed)
    net = F.coalesce(F.col("net_sales"), F.lit(0)).cast("double")
    f = float(fraction)
    return (
        s.groupBy("country_code", F.year("transaction_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("sampled_lines"), F.sum(net).alias("_sum"), F.sum(net * net).alias("_sq"))
        .select(
            "country_code", "year", F.lit(f).alias("sample_fraction"), "sampled_lines",
            (F.col("sampled_lines") / f).alias("estimated_lines"),
            (F.col("_sum") / f).alias("estimated_net_sales"),
            F.sqrt(F.col("_sq") * (1 - f) / (f * f)).alias("std_error"),
        )
    )
