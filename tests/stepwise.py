"""The sales table and the segmentation built step by step from line-level joins.

These operators keep each step of the two flows as its own frame. Sales table: merge
the cleaned lines, roll up orders, roll up orderless lines, union both, project to the
published columns and keep the first row per key. Segmentation: merge address,
preference and invoice lines, compute lifetime and period metrics, attach them, score
and segment. The fused plans in :mod:`custlens.plans.orders` and
:mod:`custlens.plans.rfm` compute the same tables with aggregation before the joins;
this form exists to check that equivalence and for callers that need the intermediate
frames. With ``fanout`` the merge joins every address line to every email (or
preference) line and every invoice line, so its size is the product of those per
customer; use it on data where that product is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens import rules
from custlens.operators.cleaning import (
    clean_addresses,
    clean_advertising,
    clean_transactions,
    with_normalized_id,
)
from custlens.operators.customers import KEY, address_profile, last_advertising
from custlens.operators.relational import first_non_null, keep_first, sum_or_zero
from custlens.sources.extracts import Extracts

PROFILE = [
    "salutation", "first_name", "last_name", "age_group", "city", "registration_date",
    "source_name", "channel_type", "country",
]
PUBLISHED = [
    "country_code", "customer_id", "order_id", "salutation", "first_name", "last_name",
    "age_group", "city", "registration_date", "source_name", "channel_type", "order_date",
    "total_net_sales", "last_advertising_date", "last_advertising_media", "country",
]


def customer_merge(ex: Extracts, as_of=rules.DEFAULT_AS_OF, fanout: bool = True) -> DataFrame:
    """Address lines joined (left) to email lines, invoice lines and the last advertising
    contact, on the customer key; ``row_seq`` orders the merged rows by address line,
    email line and invoice line. Without ``fanout`` the customer's profile (one row) is
    joined instead of its address and email lines."""
    addresses = clean_addresses(ex.table("customer_addresses"), as_of).filter(F.col("customer_id").isNotNull())
    tx = clean_transactions(ex.table("customer_transactions"), pad_first=True).filter(
        F.col("customer_id").isNotNull()
    ).select(*KEY, "order_number", "transaction_date", "net_sales", F.col("line_no").alias("_tx_line"))
    adv = last_advertising(clean_advertising(ex.table("advertising_contacts"))).select(
        *KEY, "last_advertising_date", "last_advertising_media"
    )
    if fanout:
        left = addresses.select(*KEY, *PROFILE, F.col("line_no").alias("_addr_line"))
        emails = with_normalized_id(ex.table("customer_emails")).select(*KEY, F.col("line_no").alias("_email_line"))
        left = left.join(emails, KEY, "left")
    else:
        left = address_profile(addresses).select(
            *KEY, *PROFILE, F.col("first_line_no").alias("_addr_line")
        ).withColumn("_email_line", F.lit(None).cast("long"))
    merged = left.join(tx, KEY, "left").join(adv, KEY, "left")
    return merged.withColumn("row_seq", F.struct("_addr_line", "_email_line", "_tx_line")).drop(
        "_addr_line", "_email_line", "_tx_line"
    )


def _profile_aggs() -> list:
    return [first_non_null(c, "row_seq").alias(c) for c in PROFILE]


def order_rollup(merged: DataFrame) -> DataFrame:
    """Per customer and non-null order: first profile values, earliest invoice date,
    summed net sales and the advertising pair."""
    return (
        merged.filter(F.col("order_number").isNotNull())
        .groupBy(*KEY, "order_number")
        .agg(
            *_profile_aggs(),
            F.min("transaction_date").alias("order_date"),
            sum_or_zero("net_sales").alias("total_net_sales"),
            F.max("last_advertising_date").alias("last_advertising_date"),
            F.max("last_advertising_media").alias("last_advertising_media"),
        )
    )


def orderless_filter(merged: DataFrame) -> DataFrame:
    """Merged rows without an order number: customers without invoices and invoices
    without an order number."""
    return merged.filter(F.col("order_number").isNull())


def orderless_rollup(orderless: DataFrame) -> DataFrame:
    """Per customer over the orderless rows: first profile values and summed net sales;
    order, order date and advertising stay null."""
    return orderless.groupBy(*KEY).agg(*_profile_aggs(), sum_or_zero("net_sales").alias("total_net_sales"))


def union_orders(with_orders: DataFrame, orderless: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent on one side become null."""
    return with_orders.unionByName(orderless, allowMissingColumns=True)


def output_projection(rows: DataFrame) -> DataFrame:
    """The published columns and names of the sales table."""
    return rows.withColumnsRenamed({"order_number": "order_id"}).select(
        *[F.col(c) if c in rows.columns or c == "order_id" else F.lit(None).alias(c) for c in PUBLISHED]
    )


def sales_table_stepwise(ex: Extracts, as_of=rules.DEFAULT_AS_OF, fanout: bool = True) -> DataFrame:
    """Merge, roll up, union, project and keep the first row per (customer, order)."""
    merged = customer_merge(ex, as_of, fanout)
    rows = union_orders(order_rollup(merged), orderless_rollup(orderless_filter(merged)))
    out = output_projection(rows).withColumn("_seq", F.monotonically_increasing_id())
    return keep_first(out, ["country_code", "customer_id", "order_id"], "_seq").drop("_seq")


# Segmentation, step by step -----------------------------------------------------------

def rfm_merge(ex: Extracts, as_of=rules.DEFAULT_AS_OF, cutoff=None, fanout: bool = True) -> DataFrame:
    """Address lines joined (left) to the invoice lines dated up to ``cutoff`` and to the
    email preference lines; without ``fanout`` the customer's profile and first
    preference (one row each) are joined instead of the lines."""
    from custlens.functions.periods import as_date
    from custlens.operators.customers import first_email_type

    cut = as_date(as_of if cutoff is None else cutoff)
    addresses = clean_addresses(ex.table("customer_addresses"), as_of).filter(F.col("customer_id").isNotNull())
    tx = clean_transactions(ex.table("customer_transactions")).filter(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= cut)
    ).select(*KEY, "order_number", "transaction_date", "net_sales", F.col("line_no").alias("_tx_line"))
    prefs = with_normalized_id(ex.table("email_preferences"))
    if fanout:
        left = addresses.select(*KEY, "registration_date", F.col("line_no").alias("_addr_line")).join(
            prefs.select(*KEY, "email_type", F.col("line_no").alias("_pref_line")), KEY, "left"
        )
    else:
        left = address_profile(addresses).select(*KEY, "registration_date", F.col("first_line_no").alias("_addr_line"))
        left = left.join(first_email_type(prefs).select(*KEY, "email_type"), KEY, "left").withColumn(
            "_pref_line", F.lit(None).cast("long"))
    merged = left.join(tx, KEY, "left")
    return merged.withColumn("row_seq", F.struct("_addr_line", "_pref_line", "_tx_line")).drop(
        "_addr_line", "_pref_line", "_tx_line"
    )


def customer_metrics_stepwise(merged: DataFrame) -> DataFrame:
    """Lifetime distinct orders, net sales and last purchase, first preference and
    registration date per customer."""
    return merged.groupBy(*KEY).agg(
        first_non_null("email_type", "row_seq").alias("email_type"),
        first_non_null("registration_date", "row_seq").alias("registration_date"),
        F.countDistinct("order_number").alias("frequency"),
        sum_or_zero("net_sales").alias("monetary"),
        F.max("transaction_date").alias("recency"),
    )


def period_metrics(merged: DataFrame, lo, hi, prefix: str) -> DataFrame:
    """Distinct orders and net sales per customer over invoices dated in [lo, hi)."""
    d = F.col("transaction_date")
    inside = (d >= lo) & (d < hi)
    return merged.filter(inside).groupBy(*KEY).agg(
        F.countDistinct("order_number").alias(f"freq_{prefix}"),
        sum_or_zero("net_sales").alias(f"monetary_{prefix}"),
    )


def rfm_segments_stepwise(ex: Extracts, as_of=rules.DEFAULT_AS_OF, cutoff=None, fanout: bool = True) -> DataFrame:
    """Merge, compute lifetime and period metrics, attach them, score, segment and add
    the customer's first group."""
    from custlens.functions.periods import as_date, five_start, two_start
    from custlens.operators.customers import first_group
    from custlens.plans.rfm import SEGMENT_COLUMNS, add_scores, add_segment

    merged = rfm_merge(ex, as_of, cutoff, fanout)
    day = as_date(as_of)
    base = customer_metrics_stepwise(merged)
    older = period_metrics(merged, five_start(day), two_start(day), "3to5_years")
    recent = period_metrics(merged, two_start(day), day, "last_2_years")
    metrics = base.join(older, KEY, "left").join(recent, KEY, "left").select(
        *KEY, "email_type", "registration_date", "frequency", "monetary", "recency",
        F.coalesce("freq_3to5_years", F.lit(0)).cast("bigint").alias("freq_3to5_years"),
        F.coalesce("monetary_3to5_years", F.lit(0)).cast("decimal(18,2)").alias("monetary_3to5_years"),
        F.coalesce("freq_last_2_years", F.lit(0)).cast("bigint").alias("freq_last_2_years"),
        F.coalesce("monetary_last_2_years", F.lit(0)).cast("decimal(18,2)").alias("monetary_last_2_years"),
    )
    seg = add_segment(add_scores(metrics, as_of))
    groups = first_group(with_normalized_id(ex.table("customer_groups")))
    return seg.join(groups, KEY, "left").select(*SEGMENT_COLUMNS)
