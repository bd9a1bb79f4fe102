"""Sales reports over invoices, customers and advertising.

Every report aggregates the invoice lines to the grain it needs (order, customer, day or
month) before joining customer attributes, so joins run on one row per key and the
invoice side never shuffles raw lines into a single customer's task. Windows only run
over per-market calendars or per-customer purchase days, whose size is bounded by the
number of days rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens import rules
from custlens.functions.cleaning import country_label
from custlens.functions.contact import trimmed_lower
from custlens.functions.periods import as_date, two_start
from custlens.operators.cleaning import (
    clean_addresses,
    clean_advertising,
    clean_transactions,
    clean_transactions_with_gross,
)
from custlens.operators.customers import KEY, address_profile, last_advertising
from custlens.operators.facts import customer_sales, order_facts, purchase_days
from custlens.operators.relational import sum_or_zero
from custlens.plans import sql_common as sq
from custlens.sources.extracts import read_extract


def _profile(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return address_profile(clean_addresses(read_extract(spark, data_dir, "customer_addresses"), as_of))


def _tx(spark: SparkSession, data_dir: str, pad_first: bool = False) -> DataFrame:
    return clean_transactions_with_gross(read_extract(spark, data_dir, "customer_transactions"), pad_first)


def _customers_with_sales(spark, data_dir, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Address customers with their lifetime invoice facts (nulls for no invoices)."""
    return _profile(spark, data_dir, as_of).join(customer_sales(_tx(spark, data_dir)), KEY, "left")


def net_sales_by_country_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, orders, buyers and net sales per market, all invoice lines counted.

    Orders and buyers are grouped in two aggregates of their own: two distinct counts in
    one would copy every invoice line for each of them.
    """
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"))
    tx = tx.filter(F.col("transaction_date").isNotNull()).withColumn("month", F.trunc("transaction_date", "month"))
    none = F.lit(0).cast("long")
    orders = tx.groupBy("country_code", "month", "order_number").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("net_sales").alias("net_sales")
    ).select("country_code", "month", "lines", F.col("order_number").isNotNull().cast("long").alias("orders"), none.alias("buyers"), "net_sales")
    buyers = tx.filter("customer_id is not null").select("country_code", "month", "customer_id").distinct().select(
        "country_code", "month", none.alias("lines"), none.alias("orders"), F.lit(1).cast("long").alias("buyers"),
        F.lit(0).cast("decimal(18,2)").alias("net_sales"),
    )
    months = orders.unionByName(buyers).groupBy("country_code", "month").agg(
        *[F.sum(c).alias(c) for c in ("lines", "orders", "buyers")], sum_or_zero("net_sales").alias("net_sales")
    )
    return months.select("country_code", "month", country_label("country_code").alias("country"), "lines", "orders", "buyers", "net_sales")


def _by_attribute(spark, data_dir, attrs: list[str], as_of=rules.DEFAULT_AS_OF, buyers: bool = True) -> DataFrame:
    cust = _customers_with_sales(spark, data_dir, as_of)
    aggs = [F.count(F.lit(1)).alias("customers")]
    if buyers:
        aggs.append(F.count("invoice_lines").alias("buyers"))
    aggs.append(sum_or_zero("net_sales").alias("net_sales"))
    return cust.groupBy("country_code", *attrs).agg(*aggs)


def sales_by_channel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, buyers and net sales per market, channel and acquisition source."""
    return _by_attribute(spark, data_dir, ["channel_type", "source_name"])


def sales_by_age_group_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers and net sales per market and age band on ``as_of``."""
    return _by_attribute(spark, data_dir, ["age_group"], as_of)


def sales_by_postal_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and net sales per market and postal region (first two characters)."""
    cust = _customers_with_sales(spark, data_dir).withColumn("postal_region", F.substring("postal_code", 1, 2))
    return cust.groupBy("country_code", "postal_region").agg(
        F.count(F.lit(1)).alias("customers"), sum_or_zero("net_sales").alias("net_sales")
    )


def customer_profile_mix_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Customers per market by decoded salutation, age band and channel of their first
    address line."""
    return _profile(spark, data_dir, as_of).groupBy("country_code", "salutation", "age_group", "channel_type").agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_lifetime_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address customer: first and last purchase, orders, lines, refunds, net sales."""
    cust = _profile(spark, data_dir).select(*KEY).join(customer_sales(_tx(spark, data_dir)), KEY, "left")
    return cust.select(
        *KEY, "first_purchase", "last_purchase",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("invoice_lines", F.lit(0)).cast("bigint").alias("invoice_lines"),
        F.coalesce("refund_lines", F.lit(0)).cast("bigint").alias("refund_lines"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(18,2)").alias("net_sales"),
    )


def top_customers_by_net_sales_query(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` address customers by lifetime net sales per market.

    ``row_number() <= top`` is planned with a partial group limit before the shuffle, so
    each task sends at most ``top`` rows per market.
    """
    cust = customer_lifetime_summary_query(spark, data_dir)
    w = Window.partitionBy("country_code").orderBy(F.desc("net_sales"), F.asc("customer_id"))
    return (
        cust.withColumn("sales_rank", F.row_number().over(w))
        .filter(F.col("sales_rank") <= top)
        .select("country_code", F.col("sales_rank").cast("int"), "customer_id", "net_sales", "orders")
    )


def order_facts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with customer, lines, dates, net sales and refund flags."""
    return order_facts(_tx(spark, data_dir)).select(
        "country_code", "order_number", "customer_id", "invoice_lines", "first_date", "last_date",
        "net_sales", "has_refund", "fully_refunded",
    )


def refund_analysis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: orders with refunds or refunded in full, refunded money, zero-value buyers."""
    tx = _tx(spark, data_dir)
    markets = tx.groupBy("country_code").agg(
        sum_or_zero(F.when(F.col("gross_amount") < 0, F.col("net_sales"))).alias("refund_net_sales")
    )
    orders = order_facts(tx).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("has_refund"), 1)).alias("orders_with_refund"),
        F.count(F.when(F.col("fully_refunded"), 1)).alias("fully_refunded_orders"),
    )
    zero = (
        _profile(spark, data_dir).select(*KEY)
        .join(customer_sales(tx), KEY)
        .groupBy("country_code")
        .agg(F.count(F.when(F.col("net_sales") == 0, 1)).alias("zero_value_buyers"))
    )
    return markets.join(orders, "country_code", "left").join(zero, "country_code", "left").select(
        "country_code",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("orders_with_refund", F.lit(0)).cast("bigint").alias("orders_with_refund"),
        F.coalesce("fully_refunded_orders", F.lit(0)).cast("bigint").alias("fully_refunded_orders"),
        "refund_net_sales",
        F.coalesce("zero_value_buyers", F.lit(0)).cast("bigint").alias("zero_value_buyers"),
    )


def late_arrival_report_query(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per market and invoice month: lines, late lines, their net sales, worst lateness."""
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"))
    lateness = F.datediff(F.to_date("extracted_at"), F.col("transaction_date"))
    late = lateness > late_after_days
    return (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy("country_code", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            sum_or_zero(F.when(late, F.col("net_sales"))).alias("late_net_sales"),
            F.max(lateness).cast("int").alias("max_lateness_days"),
        )
    )


def daily_calendar(daily: DataFrame, value_cols: dict) -> DataFrame:
    """Gap-free per-market calendar from each market's first to last day.

    ``daily`` has one row per (country_code, day); missing days get ``value_cols``'
    fill values. The calendar is generated per market from two dates, so its size is
    the number of days, independent of the data volume.
    """
    bounds = daily.groupBy("country_code").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    cal = bounds.select("country_code", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    out = cal.join(daily, ["country_code", "day"], "left")
    return out.select("country_code", "day", *[
        F.coalesce(F.col(c), F.lit(fill)).cast(daily.schema[c].dataType).alias(c) for c, fill in value_cols.items()
    ])


def rolling_net_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales per market with trailing 7- and 28-day totals."""
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"))
    daily = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy("country_code", F.col("transaction_date").alias("day"))
        .agg(sum_or_zero("net_sales").alias("net_sales"))
    )
    cal = daily_calendar(daily, {"net_sales": 0})
    w = Window.partitionBy("country_code").orderBy("day")
    return cal.select(
        "country_code", "day", "net_sales",
        F.sum("net_sales").over(w.rowsBetween(-6, 0)).cast("decimal(18,2)").alias("net_sales_7d"),
        F.sum("net_sales").over(w.rowsBetween(-27, 0)).cast("decimal(18,2)").alias("net_sales_28d"),
    )


def invoice_volume_anomalies_query(
    spark: SparkSession, data_dir: str, window_days: int = 28, sigmas: float = 3.0
) -> DataFrame:
    """Days whose line count per market exceeds the trailing mean by ``sigmas`` deviations."""
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"))
    daily = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy("country_code", F.col("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    cal = daily_calendar(daily, {"lines": 0})
    w = Window.partitionBy("country_code").orderBy("day").rowsBetween(-window_days, -1)
    scored = cal.select(
        "country_code", "day", "lines",
        F.avg(F.col("lines").cast("double")).over(w).alias("trailing_mean"),
        F.stddev_pop(F.col("lines").cast("double")).over(w).alias("trailing_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("lines").over(w).alias("_s"),
        F.sum(F.col("lines") * F.col("lines")).over(w).alias("_ss"),
    )
    # lines > mean + k * sd, decided in exact integer arithmetic when k is an integer:
    # n * lines - s > 0 and (n * lines - s)^2 > k^2 * (n * ss - s^2).
    excess = F.col("_n") * F.col("lines") - F.col("_s")
    spread = F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")
    if float(sigmas).is_integer():
        above = (excess > 0) & (excess.cast("decimal(38,0)") * excess > F.lit(int(sigmas) ** 2) * spread.cast("decimal(38,0)"))
    else:
        above = F.col("lines") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_sd")
    return scored.filter((F.col("_n") == window_days) & above).select(
        "country_code", "day", "lines", "trailing_mean", "trailing_sd"
    )


def yoy_net_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net sales per market and channel with the prior year and growth."""
    channel = _profile(spark, data_dir).select(*KEY, "channel_type")
    tx = _tx(spark, data_dir).filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
    per_customer_year = tx.groupBy(*KEY, F.year("transaction_date").alias("year")).agg(
        F.sum("net_sales").alias("_net"), F.count(F.lit(1)).alias("_lines")
    )
    yearly = (
        per_customer_year.join(channel, KEY)
        .groupBy("country_code", "channel_type", "year")
        .agg(sum_or_zero("_net").alias("net_sales"))
    )
    prior = yearly.select(
        "country_code", "channel_type", (F.col("year") + 1).alias("year"),
        F.col("net_sales").alias("prior_net_sales"),
    )
    out = yearly.join(prior, ["country_code", "channel_type", "year"], "left")
    growth = F.when(
        F.col("prior_net_sales").isNotNull() & (F.col("prior_net_sales") != 0),
        (F.col("net_sales") - F.col("prior_net_sales")).cast("double") / F.abs(F.col("prior_net_sales")).cast("double"),
    )
    return out.select("country_code", "channel_type", F.col("year").cast("int"), "net_sales",
                      "prior_net_sales", growth.alias("growth"))


def _purchases_of_address_customers(spark, data_dir, before=None) -> DataFrame:
    days = purchase_days(_tx(spark, data_dir), before)
    return days.join(_profile(spark, data_dir).select(*KEY), KEY, "left_semi")


def monthly_active_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returning buyers per market and month."""
    months = _purchases_of_address_customers(spark, data_dir).select(
        *KEY, F.trunc("day", "month").alias("month")
    ).distinct()
    first = months.groupBy(*KEY).agg(F.min("month").alias("_first"))
    return (
        months.join(first, KEY)
        .groupBy("country_code", "month")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count(F.when(F.col("month") == F.col("_first"), 1)).alias("new_buyers"),
        )
        .withColumn("returning_buyers", F.col("active") - F.col("new_buyers"))
    )


def repeat_purchase_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with two or more orders per market and registration year."""
    cust = _customers_with_sales(spark, data_dir).withColumn(
        "registration_year", F.year("registration_date").cast("int")
    )
    orders = F.coalesce(F.col("orders"), F.lit(0))
    out = cust.groupBy("country_code", "registration_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(orders >= 1, 1)).alias("buyers"),
        F.count(F.when(orders >= 2, 1)).alias("repeat_buyers"),
    )
    return out.withColumn(
        "repeat_rate",
        F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers")),
    )


def _quarter_number(c):
    return F.year(c) * 4 + F.quarter(c)


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly retention of buyer cohorts (quarter of first purchase) per market."""
    quarters = _purchases_of_address_customers(spark, data_dir).select(
        *KEY, F.trunc("day", "quarter").alias("quarter")
    ).distinct()
    cohort = quarters.groupBy(*KEY).agg(F.min("quarter").alias("cohort_quarter"))
    active = (
        quarters.join(cohort, KEY)
        .groupBy("country_code", "cohort_quarter", (_quarter_number(F.col("quarter")) - _quarter_number(F.col("cohort_quarter"))).alias("quarter_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohort.groupBy("country_code", "cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = quarters.groupBy("country_code").agg(F.max("quarter").alias("_last"))
    grid = sizes.join(last, "country_code").select(
        "country_code", "cohort_quarter", "cohort_size",
        F.explode(F.sequence(F.lit(0), _quarter_number(F.col("_last")) - _quarter_number(F.col("cohort_quarter")))).alias("quarter_offset"),
    )
    out = grid.join(active, ["country_code", "cohort_quarter", "quarter_offset"], "left")
    return out.select(
        "country_code", "cohort_quarter", F.col("quarter_offset").cast("int"), "cohort_size",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def _gaps(days: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("day")
    return days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))


def purchase_gap_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat buyer: purchase days, first and last, mean and longest gap."""
    g = _gaps(_purchases_of_address_customers(spark, data_dir))
    out = g.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return out.filter(F.col("purchase_days") >= 2).select(
        *KEY, "purchase_days", "first_purchase", "last_purchase",
        (F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


def away_shares(observations: DataFrame, group: str = "country_code") -> DataFrame:
    """Product-limit estimate of the share that has not come back, per ``group`` and ``days``.

    ``observations`` has ``days`` and ``ended``: whether the pause ended in a return after so
    many days, or had only lasted that long when it was last seen. Pauses still open count
    among those at risk for as long as they were seen. They are counted per length first, so the
    running totals go over a table bounded by the number of days.
    """
    lengths = observations.groupBy(group, "days").agg(F.count("*").alias("n"), F.count(F.when(F.col("ended"), 1)).alias("returned"))
    longer = Window.partitionBy(group).orderBy(F.desc("days"))
    ended = lengths.withColumn("at_risk", F.sum("n").over(longer)).filter("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("days"))
    return ended.select(group, F.col("days").cast("int").alias("days"), "at_risk", "returned", away.alias("away_share"))


def purchase_survival_curves_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Per market, the share of buyers still away so many days after a purchase."""
    day = as_date(as_of)
    gaps = _gaps(_purchases_of_address_customers(spark, data_dir, before=day))
    ended = gaps.filter(F.col("gap").isNotNull()).select("country_code", F.col("gap").alias("days"), F.lit(True).alias("ended"))
    last = gaps.groupBy(*KEY).agg(F.max("day").alias("day"))
    return away_shares(ended.unionAll(last.select("country_code", F.datediff(F.lit(day), "day"), F.lit(False))))


def reactivated_customers_query(
    spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, min_gap_days: int = 365
) -> DataFrame:
    """Customers whose latest return after a long pause falls in the recent two years."""
    day = as_date(as_of)
    g = _gaps(_purchases_of_address_customers(spark, data_dir, before=day))
    back = F.col("gap") >= min_gap_days
    react = g.groupBy(*KEY).agg(
        F.max_by("day", F.when(back, F.col("day"))).alias("reactivation_date"),
        F.max_by("gap", F.when(back, F.col("day"))).alias("gap_days"),
    ).filter(F.col("reactivation_date") >= two_start(day))
    since = g.join(react, KEY).groupBy(*KEY).agg(
        F.max("reactivation_date").alias("reactivation_date"),
        F.max("gap_days").alias("gap_days"),
        F.count(F.when(F.col("day") >= F.col("reactivation_date"), 1)).alias("purchases_since"),
    )
    return since.select(*KEY, "reactivation_date", F.col("gap_days").cast("int"), "purchases_since")


def time_to_first_purchase_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from registration to first purchase per market and channel.

    The median is exact: days are counted per value first (a table bounded by the
    range of day counts), then a running total per group finds the lower median.
    """
    cust = _customers_with_sales(spark, data_dir)
    measured = F.col("first_purchase").isNotNull() & F.col("registration_date").isNotNull() & (
        F.col("first_purchase") >= F.col("registration_date")
    )
    c = cust.withColumn("days", F.when(measured, F.datediff("first_purchase", "registration_date")))
    groups = ["country_code", "channel_type"]
    summary = c.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("first_purchase").alias("buyers"),
        F.count("days").alias("measured"),
        F.avg("days").alias("mean_days"),
    )
    hist = c.filter(F.col("days").isNotNull()).groupBy(*groups, "days").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*groups))
    )
    median = cum.filter(F.col("_cum") * 2 >= F.col("_total")).groupBy(*groups).agg(
        F.min("days").cast("int").alias("median_days")
    )
    return summary.join(median, groups, "left").select(
        *groups, "customers", "buyers", "measured", "mean_days", "median_days"
    )


def last_advertising_by_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertised customer: contacts, latest contact date and that contact's media."""
    adv = clean_advertising(read_extract(spark, data_dir, "advertising_contacts"))
    return last_advertising(adv, by="date").select(
        *KEY, "contacts", "last_advertising_date", F.col("last_advertising_media").alias("last_media_code")
    )


def media_reach_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly contacts and distinct customers reached per market and media channel."""
    adv = clean_advertising(read_extract(spark, data_dir, "advertising_contacts"))
    return (
        adv.filter(F.col("advertising_date").isNotNull())
        .groupBy("country_code", F.trunc("advertising_date", "month").alias("month"),
                 trimmed_lower("media_code").alias("media_code"))
        .agg(F.count(F.lit(1)).alias("contacts"), F.countDistinct("customer_id").alias("reached"))
    )


def last_touch_attribution_query(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    """Orders and net sales per market credited to the customer's latest contact in the
    ``lookback_days`` up to the order.

    An as-of join: contacts are reduced to one row per customer and contact day (the
    latest line of the day) and orders to their distinct first days; both are unioned,
    and a window per customer carries the last contact forward to each order day. A
    customer has at most two rows per calendar day in that window, however many lines it
    holds.
    """
    orders = order_facts(_tx(spark, data_dir)).filter(
        F.col("customer_id").isNotNull() & F.col("first_date").isNotNull()
    )
    adv = clean_advertising(read_extract(spark, data_dir, "advertising_contacts")).filter(
        F.col("advertising_date").isNotNull() & F.col("media_code").isNotNull()
    )
    contact_days = adv.groupBy(*KEY, F.col("advertising_date").alias("day")).agg(
        F.max_by(trimmed_lower("media_code"), F.col("line_no")).alias("_media")
    )
    order_days = orders.select(*KEY, F.col("first_date").alias("day")).distinct()
    timeline = contact_days.select(*KEY, "day", "_media", F.lit(0).alias("_kind")).unionByName(
        order_days.select(*KEY, "day", F.lit(None).cast("string").alias("_media"), F.lit(1).alias("_kind"))
    )
    upto = Window.partitionBy(*KEY).orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last_contact = F.last(F.when(F.col("_kind") == 0, F.struct("day", "_media")), ignorenulls=True).over(upto)
    touch = (
        timeline.withColumn("_last", last_contact)
        .filter(F.col("_kind") == 1)
        .select(
            *KEY,
            F.col("day").alias("first_date"),
            F.when(F.col("_last.day") >= F.date_sub("day", lookback_days), F.col("_last._media")).alias("media_code"),
        )
    )
    credited = orders.join(touch, [*KEY, "first_date"], "left")
    return credited.groupBy("country_code", "media_code").agg(
        F.count(F.lit(1)).alias("orders"), sum_or_zero("net_sales").alias("net_sales")
    )


def _sales_by_match(spark, data_dir) -> DataFrame:
    """Lines and net sales per market and customer number (cut from the padded reference),
    flagged when an address customer has that number. Lines are summed before the join, so
    a customer with very many of them is one row in it."""
    tx = clean_transactions(read_extract(spark, data_dir, "customer_transactions"), pad_first=True)
    totals = tx.groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("net_sales").alias("net_sales"))
    known = _profile(spark, data_dir).select(*KEY).withColumn("_known", F.lit(True))
    return totals.join(known, KEY, "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def orphan_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: invoice lines no address customer matches, and their net sales."""
    orphan = ~F.col("_known")
    return _sales_by_match(spark, data_dir).groupBy("country_code").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("lines"))), F.lit(0)).alias("orphan_lines"),
        F.count(F.when(orphan, F.col("customer_id"))).alias("orphan_customers"),
        sum_or_zero(F.when(orphan, F.col("net_sales"))).alias("orphan_net_sales"),
        F.sum("lines").alias("all_lines"),
    )


def sales_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: the sales table's total against matched and unmatched invoice sales."""
    from custlens.plans.orders import READS, customer_analysis
    from custlens.sources.extracts import read_extracts

    lines = _sales_by_match(spark, data_dir).groupBy("country_code").agg(
        sum_or_zero(F.when(F.col("_known"), F.col("net_sales"))).alias("matched_net_sales"),
        sum_or_zero(F.when(~F.col("_known"), F.col("net_sales"))).alias("unmatched_net_sales"),
    )
    table = customer_analysis(read_extracts(spark, data_dir, READS))
    out_sales = table.groupBy("country_code").agg(sum_or_zero("total_net_sales").alias("output_net_sales"))
    out = lines.join(out_sales, "country_code", "left").withColumn(
        "output_net_sales", F.coalesce("output_net_sales", F.lit(0)).cast("decimal(18,2)")
    )
    return out.select(
        "country_code", "matched_net_sales", "unmatched_net_sales", "output_net_sales",
        (F.col("output_net_sales") - F.col("matched_net_sales")).cast("decimal(18,2)").alias("difference"),
    )


# Reference SQL --------------------------------------------------------------------------

def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


_BASE = (sq.clean_addresses_cte(), sq.profile_cte(), sq.clean_transactions_cte())
_LIFETIME = """
    life AS (
      SELECT country_code, customer_id,
             min(transaction_date) FILTER (WHERE transaction_date IS NOT NULL AND gross_amount > 0) AS first_purchase,
             max(transaction_date) FILTER (WHERE transaction_date IS NOT NULL AND gross_amount > 0) AS last_purchase,
             count(DISTINCT order_number) AS orders, count(*) AS invoice_lines,
             count(*) FILTER (WHERE gross_amount < 0) AS refund_lines,
             coalesce(sum(net_sales), 0) AS net_sales
      FROM tx WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id)"""
_CUST = """
    cust AS (
      SELECT p.*, l.first_purchase, l.last_purchase, l.orders, l.invoice_lines, l.refund_lines, l.net_sales
      FROM profile p LEFT JOIN life l USING (country_code, customer_id))"""
_PURCHASE_DAYS = """
    pdays AS (
      SELECT DISTINCT t.country_code, t.customer_id, t.transaction_date AS day
      FROM tx t JOIN profile p USING (country_code, customer_id)
      WHERE t.transaction_date IS NOT NULL AND t.gross_amount > 0)"""

NET_SALES_BY_COUNTRY_MONTH_SQL = _with(sq.clean_transactions_cte()) + f"""
SELECT country_code, date_trunc('month', transaction_date)::DATE AS month, {sq.country('country_code')} AS country,
       count(*) AS lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM tx WHERE transaction_date IS NOT NULL GROUP BY ALL"""

SALES_BY_CHANNEL_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT country_code, channel_type, source_name, count(*) AS customers, count(invoice_lines) AS buyers,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM cust GROUP BY ALL"""

SALES_BY_AGE_GROUP_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT country_code, age_group, count(*) AS customers, count(invoice_lines) AS buyers,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM cust GROUP BY ALL"""

SALES_BY_POSTAL_REGION_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT country_code, substr(postal_code, 1, 2) AS postal_region, count(*) AS customers,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM cust GROUP BY ALL"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT country_code, customer_id, first_purchase, last_purchase, coalesce(orders, 0) AS orders,
       coalesce(invoice_lines, 0) AS invoice_lines, coalesce(refund_lines, 0) AS refund_lines,
       CAST(coalesce(net_sales, 0) AS DECIMAL(18,2)) AS net_sales
FROM cust"""

TOP_CUSTOMERS_BY_NET_SALES_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT * FROM (
  SELECT country_code,
         CAST(row_number() OVER (PARTITION BY country_code ORDER BY coalesce(net_sales, 0) DESC, customer_id) AS INTEGER) AS sales_rank,
         customer_id, CAST(coalesce(net_sales, 0) AS DECIMAL(18,2)) AS net_sales, coalesce(orders, 0) AS orders
  FROM cust) WHERE sales_rank <= 100"""

_ORDERS = """
    ofacts AS (
      SELECT country_code, order_number, arg_min_null(customer_id, line_no) AS customer_id,
             count(*) AS invoice_lines, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
             CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales,
             coalesce(bool_or(gross_amount < 0), false) AS has_refund
      FROM tx WHERE order_number IS NOT NULL GROUP BY country_code, order_number)"""

ORDER_FACTS_SQL = _with(sq.clean_transactions_cte(), _ORDERS) + """
SELECT country_code, order_number, customer_id, invoice_lines, first_date, last_date, net_sales, has_refund,
       has_refund AND net_sales <= 0 AS fully_refunded
FROM ofacts"""

REFUND_ANALYSIS_SQL = _with(*_BASE, _LIFETIME, _ORDERS) + """
SELECT m.country_code, coalesce(o.orders, 0) AS orders, coalesce(o.with_refund, 0) AS orders_with_refund,
       coalesce(o.full, 0) AS fully_refunded_orders, m.refund_net_sales, coalesce(z.zero, 0) AS zero_value_buyers
FROM (SELECT country_code, CAST(coalesce(sum(net_sales) FILTER (WHERE gross_amount < 0), 0) AS DECIMAL(18,2)) AS refund_net_sales
      FROM tx GROUP BY country_code) m
LEFT JOIN (SELECT country_code, count(*) AS orders, count(*) FILTER (WHERE has_refund) AS with_refund,
                  count(*) FILTER (WHERE has_refund AND net_sales <= 0) AS full
           FROM ofacts GROUP BY country_code) o USING (country_code)
LEFT JOIN (SELECT l.country_code, count(*) FILTER (WHERE l.net_sales = 0) AS zero
           FROM life l JOIN profile p USING (country_code, customer_id) GROUP BY l.country_code) z USING (country_code)"""

LATE_ARRIVAL_REPORT_SQL = _with(sq.clean_transactions_cte()) + """
SELECT country_code, date_trunc('month', transaction_date)::DATE AS month, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', transaction_date, extracted_at::DATE) > 7) AS late_lines,
       CAST(coalesce(sum(net_sales) FILTER (WHERE date_diff('day', transaction_date, extracted_at::DATE) > 7), 0) AS DECIMAL(18,2)) AS late_net_sales,
       CAST(max(date_diff('day', transaction_date, extracted_at::DATE)) AS INTEGER) AS max_lateness_days
FROM tx WHERE transaction_date IS NOT NULL GROUP BY ALL"""

_CALENDAR = """
    daily AS (
      SELECT country_code, transaction_date AS day, count(*) AS lines, coalesce(sum(net_sales), 0) AS net_sales
      FROM tx WHERE transaction_date IS NOT NULL GROUP BY ALL),
    cal AS (
      SELECT b.country_code, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS day
      FROM (SELECT country_code, min(day) AS lo, max(day) AS hi FROM daily GROUP BY country_code) b),
    filled AS (
      SELECT c.country_code, c.day, coalesce(d.lines, 0) AS lines, coalesce(d.net_sales, 0) AS net_sales
      FROM cal c LEFT JOIN daily d USING (country_code, day))"""

ROLLING_NET_SALES_SQL = _with(sq.clean_transactions_cte(), _CALENDAR) + """
SELECT country_code, day, CAST(net_sales AS DECIMAL(18,2)) AS net_sales,
       CAST(sum(net_sales) OVER (PARTITION BY country_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS net_sales_7d,
       CAST(sum(net_sales) OVER (PARTITION BY country_code ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS net_sales_28d
FROM filled"""

INVOICE_VOLUME_ANOMALIES_SQL = _with(sq.clean_transactions_cte(), _CALENDAR) + """
SELECT country_code, day, lines, m AS trailing_mean, sd AS trailing_sd FROM (
  SELECT country_code, day, lines,
         avg(lines) OVER w AS m, stddev_pop(lines) OVER w AS sd, count(*) OVER w AS n
  FROM filled
  WINDOW w AS (PARTITION BY country_code ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE n = 28 AND lines > m + 3 * sd"""

YOY_NET_SALES_SQL = _with(*_BASE) + """,
    y AS (
      SELECT t.country_code, p.channel_type, year(t.transaction_date) AS year,
             CAST(coalesce(sum(t.net_sales), 0) AS DECIMAL(18,2)) AS net_sales
      FROM tx t JOIN profile p USING (country_code, customer_id)
      WHERE t.transaction_date IS NOT NULL GROUP BY ALL)
SELECT a.country_code, a.channel_type, CAST(a.year AS INTEGER) AS year, a.net_sales, b.net_sales AS prior_net_sales,
       CASE WHEN b.net_sales IS NOT NULL AND b.net_sales <> 0
            THEN CAST(a.net_sales - b.net_sales AS DOUBLE) / abs(CAST(b.net_sales AS DOUBLE)) END AS growth
FROM y a LEFT JOIN y b ON a.country_code = b.country_code AND a.channel_type = b.channel_type AND b.year = a.year - 1"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with(*_BASE, _PURCHASE_DAYS) + """,
    m AS (SELECT DISTINCT country_code, customer_id, date_trunc('month', day)::DATE AS month FROM pdays),
    f AS (SELECT country_code, customer_id, min(month) AS first FROM m GROUP BY ALL)
SELECT country_code, month, count(*) AS active, count(*) FILTER (WHERE month = first) AS new_buyers,
       count(*) - count(*) FILTER (WHERE month = first) AS returning_buyers
FROM m JOIN f USING (country_code, customer_id) GROUP BY country_code, month"""

REPEAT_PURCHASE_RATE_SQL = _with(*_BASE, _LIFETIME, _CUST) + """
SELECT country_code, CAST(year(registration_date) AS INTEGER) AS registration_year, count(*) AS customers,
       count(*) FILTER (WHERE coalesce(orders, 0) >= 1) AS buyers,
       count(*) FILTER (WHERE coalesce(orders, 0) >= 2) AS repeat_buyers,
       CASE WHEN count(*) FILTER (WHERE coalesce(orders, 0) >= 1) > 0
            THEN count(*) FILTER (WHERE coalesce(orders, 0) >= 2) / count(*) FILTER (WHERE coalesce(orders, 0) >= 1) END AS repeat_rate
FROM cust GROUP BY ALL"""

COHORT_RETENTION_SQL = _with(*_BASE, _PURCHASE_DAYS) + """,
    q AS (SELECT DISTINCT country_code, customer_id, date_trunc('quarter', day)::DATE AS quarter FROM pdays),
    c AS (SELECT country_code, customer_id, min(quarter) AS cohort FROM q GROUP BY ALL),
    sizes AS (SELECT country_code, cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
    last AS (SELECT country_code, max(quarter) AS lastq FROM q GROUP BY ALL),
    grid AS (
      SELECT s.country_code, s.cohort, s.cohort_size,
             unnest(range(0, (year(l.lastq) * 4 + quarter(l.lastq)) - (year(s.cohort) * 4 + quarter(s.cohort)) + 1)) AS off
      FROM sizes s JOIN last l USING (country_code)),
    act AS (
      SELECT q.country_code, c.cohort,
             (year(q.quarter) * 4 + quarter(q.quarter)) - (year(c.cohort) * 4 + quarter(c.cohort)) AS off,
             count(*) AS active
      FROM q JOIN c USING (country_code, customer_id) GROUP BY ALL)
SELECT g.country_code, g.cohort AS cohort_quarter, CAST(g.off AS INTEGER) AS quarter_offset, g.cohort_size,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.country_code = g.country_code AND a.cohort = g.cohort AND a.off = g.off"""

PURCHASE_GAP_STATS_SQL = _with(*_BASE, _PURCHASE_DAYS) + """,
    g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY country_code, customer_id ORDER BY day), day) AS gap FROM pdays)
SELECT country_code, customer_id, count(*) AS purchase_days, min(day) AS first_purchase, max(day) AS last_purchase,
       date_diff('day', min(day), max(day)) / (count(*) - 1) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY ALL HAVING count(*) >= 2"""

PURCHASE_SURVIVAL_CURVES_SQL = _with(*_BASE, _PURCHASE_DAYS) + """,
    o AS (SELECT country_code, lead(day) OVER (PARTITION BY country_code, customer_id ORDER BY day) AS back, day
          FROM pdays WHERE day < DATE '2026-01-01'),
    l AS (SELECT country_code, back IS NOT NULL AS ended, date_diff('day', day, coalesce(back, DATE '2026-01-01')) AS days FROM o),
    r AS (SELECT country_code, days, count(*) AS returned FROM l WHERE ended GROUP BY ALL),
    a AS (SELECT r.country_code, r.days, r.returned, count(*) AS at_risk
          FROM r JOIN l ON l.country_code = r.country_code AND l.days >= r.days GROUP BY ALL)
SELECT country_code, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY country_code ORDER BY days) AS away_share
FROM a"""

REACTIVATED_CUSTOMERS_SQL = _with(*_BASE, _PURCHASE_DAYS) + """,
    g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY country_code, customer_id ORDER BY day), day) AS gap
          FROM pdays WHERE day < DATE '2026-01-01'),
    r AS (SELECT country_code, customer_id, max(day) AS reactivation_date, arg_max(gap, day) AS gap_days
          FROM g WHERE gap >= 365 GROUP BY ALL)
SELECT r.country_code, r.customer_id, r.reactivation_date, CAST(r.gap_days AS INTEGER) AS gap_days,
       count(*) FILTER (WHERE g.day >= r.reactivation_date) AS purchases_since
FROM r JOIN g USING (country_code, customer_id)
WHERE r.reactivation_date >= DATE '2024-01-01' GROUP BY ALL"""

TIME_TO_FIRST_PURCHASE_SQL = _with(*_BASE, _LIFETIME, _CUST) + """,
    d AS (SELECT *, CASE WHEN first_purchase IS NOT NULL AND registration_date IS NOT NULL AND first_purchase >= registration_date
                         THEN date_diff('day', registration_date, first_purchase) END AS days FROM cust)
SELECT country_code, channel_type, count(*) AS customers, count(first_purchase) AS buyers, count(days) AS measured,
       avg(days) AS mean_days, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM d GROUP BY ALL"""

LAST_ADVERTISING_BY_DATE_SQL = _with(sq.advertising_cte()) + """
SELECT country_code, customer_id, count(*) AS contacts, max(advertising_date) AS last_advertising_date,
       arg_max(media_code, (advertising_date, line_no)) FILTER (WHERE advertising_date IS NOT NULL AND media_code IS NOT NULL) AS last_media_code
FROM adv GROUP BY ALL"""

MEDIA_REACH_BY_MONTH_SQL = _with(sq.advertising_cte()) + """
SELECT country_code, date_trunc('month', advertising_date)::DATE AS month, lower(trim(media_code)) AS media_code,
       count(*) AS contacts, count(DISTINCT customer_id) AS reached
FROM adv WHERE advertising_date IS NOT NULL GROUP BY ALL"""

LAST_TOUCH_ATTRIBUTION_SQL = _with(sq.clean_transactions_cte(), _ORDERS, sq.advertising_cte()) + """,
    c AS (SELECT country_code, customer_id, advertising_date, line_no, lower(trim(media_code)) AS media
          FROM adv WHERE advertising_date IS NOT NULL AND media_code IS NOT NULL),
    o AS (SELECT * FROM ofacts WHERE customer_id IS NOT NULL AND first_date IS NOT NULL),
    t AS (SELECT o.country_code, o.order_number, o.net_sales,
                 arg_max(c.media, (c.advertising_date, c.line_no)) AS media_code
          FROM o LEFT JOIN c ON c.country_code = o.country_code AND c.customer_id = o.customer_id
            AND c.advertising_date BETWEEN o.first_date - INTERVAL 30 DAY AND o.first_date
          GROUP BY o.country_code, o.order_number, o.net_sales)
SELECT country_code, media_code, count(*) AS orders, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM t GROUP BY ALL"""

_MATCHED = _with(sq.clean_addresses_cte(), sq.profile_cte(), sq.clean_transactions_cte(pad_first=True, name="txp")) + """,
    m AS (SELECT t.*, p.customer_id IS NOT NULL AS known FROM txp t
          LEFT JOIN profile p ON p.country_code = t.country_code AND p.customer_id = t.customer_id)"""

ORPHAN_TRANSACTIONS_SQL = _MATCHED + """
SELECT country_code, count(*) FILTER (WHERE NOT known) AS orphan_lines,
       count(DISTINCT customer_id) FILTER (WHERE NOT known) AS orphan_customers,
       CAST(coalesce(sum(net_sales) FILTER (WHERE NOT known), 0) AS DECIMAL(18,2)) AS orphan_net_sales,
       count(*) AS all_lines
FROM m GROUP BY country_code"""

SALES_RECONCILIATION_SQL = _MATCHED + """
SELECT country_code,
       CAST(coalesce(sum(net_sales) FILTER (WHERE known), 0) AS DECIMAL(18,2)) AS matched_net_sales,
       CAST(coalesce(sum(net_sales) FILTER (WHERE NOT known), 0) AS DECIMAL(18,2)) AS unmatched_net_sales,
       CAST(coalesce(sum(net_sales) FILTER (WHERE known), 0) AS DECIMAL(18,2)) AS output_net_sales,
       CAST(0 AS DECIMAL(18,2)) AS difference
FROM m GROUP BY country_code"""

CUSTOMER_PROFILE_MIX_SQL = _with(sq.clean_addresses_cte(), sq.profile_cte()) + """
SELECT country_code, salutation, age_group, channel_type, count(*) AS customers
FROM profile GROUP BY ALL"""
