"""Customer-grain reductions: one row per (country_code, customer_id).

A customer is identified by market and normalised customer number, since numbers repeat
across markets. Every function here is a single hash aggregate on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.relational import first_non_null, first_value, last_non_null

KEY = ["country_code", "customer_id"]


def address_profile(addresses_clean: DataFrame) -> DataFrame:
    """Profile of every address customer.

    Decoded columns (salutation, age band, source, channel, country) come from the
    customer's first line; the others are the first non-null value in line order.
    ``address_lines`` counts the customer's lines.
    """
    a = addresses_clean.filter(F.col("customer_id").isNotNull())
    first_line = ["salutation", "age_group", "source_name", "channel_type", "country"]
    first_nn = [
        "title", "first_name", "last_name", "postal_code", "city",
        "marketing_consent", "phone", "registration_date", "birth_date",
    ]
    return a.groupBy(*KEY).agg(
        *[first_value(c).alias(c) for c in first_line],
        *[first_non_null(c).alias(c) for c in first_nn],
        F.count(F.lit(1)).alias("address_lines"),
        F.min("line_no").alias("first_line_no"),
    )


def last_advertising(adv_clean: DataFrame, by: str = "line") -> DataFrame:
    """Latest valid contact date and a media code per customer.

    ``by="line"``: the last non-null media code in line order, which need not belong to
    the latest contact. ``by="date"``: the media code of the latest contact among lines
    with a valid date and a media code, ties broken by the later line.
    """
    if by == "line":
        media = last_non_null("media_code")
    elif by == "date":
        ok = F.col("advertising_date").isNotNull() & F.col("media_code").isNotNull()
        media = F.max_by("media_code", F.when(ok, F.struct("advertising_date", "line_no")))
    else:
        raise ValueError("by must be 'line' or 'date'")
    return (
        adv_clean.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.max("advertising_date").alias("last_advertising_date"),
            media.alias("last_advertising_media"),
            F.count(F.lit(1)).alias("contacts"),
        )
    )


def first_email_type(preferences: DataFrame) -> DataFrame:
    """First non-null email preference in line order, and the preference line count."""
    return (
        preferences.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            first_non_null("email_type").alias("email_type"),
            F.count(F.lit(1)).alias("preference_lines"),
        )
    )


def first_group(groups: DataFrame) -> DataFrame:
    """The group of the customer's first customer_groups line, even if null."""
    return (
        groups.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY)
        .agg(first_value("customer_group").alias("customer_group"))
    )


def email_line_counts(emails: DataFrame) -> DataFrame:
    """Email lines per customer."""
    return (
        emails.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("email_lines"))
    )
