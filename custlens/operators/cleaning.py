"""DataFrame -> DataFrame cleaning of each extract: one output row per input line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens import functions as fn
from custlens import rules
from custlens.functions.periods import as_date

KEY = ("country_code", "customer_id")


def clean_addresses(df: DataFrame, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Normalised id, decoded salutation, valid dates, age band, source and channel, country."""
    birth = fn.valid_date("birth_date")
    source = fn.source_name("source")
    return df.select(
        "line_no",
        "country_code",
        fn.normalize_customer_id("customer_id").alias("customer_id"),
        fn.salutation_text("salutation").alias("salutation"),
        "title",
        "first_name",
        "last_name",
        "postal_code",
        "city",
        "marketing_consent",
        "phone",
        source.alias("source_name"),
        fn.channel_type(source).alias("channel_type"),
        fn.valid_date("registration_date").alias("registration_date"),
        birth.alias("birth_date"),
        fn.age_group(birth, as_date(as_of)).alias("age_group"),
        fn.country_label("country_code").alias("country"),
    )


def clean_transactions(df: DataFrame, pad_first: bool = False) -> DataFrame:
    """Customer id cut from the reference, validated invoice date and net sales per line.

    ``pad_first`` zero-fills the reference like a customer id before the cut, as the
    customer-by-order sales table does; the RFM metrics cut the raw reference.
    """
    return df.select(
        "line_no",
        "country_code",
        "invoice_number",
        "order_number",
        fn.customer_id_from_reference("customer_reference", pad_first=pad_first).alias("customer_id"),
        fn.valid_date("transaction_date").alias("transaction_date"),
        fn.net_sales().alias("net_sales"),
        "extracted_at",
    )


def with_normalized_id(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """The extract with its customer id normalised like the address ids."""
    return df.withColumn(column, fn.normalize_customer_id(column))


def clean_advertising(df: DataFrame) -> DataFrame:
    """Advertising lines with normalised ids and validated contact dates."""
    return df.select(
        "line_no",
        "country_code",
        fn.normalize_customer_id("customer_id").alias("customer_id"),
        fn.valid_date("advertising_date").alias("advertising_date"),
        "media_code",
    )


def purchases(tx_clean: DataFrame) -> DataFrame:
    """Invoice lines that are purchases: a valid date and a positive gross amount.

    Works on cleaned lines that still carry ``gross_amount``.
    """
    return tx_clean.filter(F.col("transaction_date").isNotNull() & (F.col("gross_amount") > 0))


def clean_transactions_with_gross(df: DataFrame, pad_first: bool = False) -> DataFrame:
    """:func:`clean_transactions` plus the raw ``gross_amount``, for purchase and refund rules."""
    return df.select(
        "line_no",
        "country_code",
        "invoice_number",
        "order_number",
        fn.customer_id_from_reference("customer_reference", pad_first=pad_first).alias("customer_id"),
        fn.valid_date("transaction_date").alias("transaction_date"),
        "gross_amount",
        fn.net_sales().alias("net_sales"),
        "extracted_at",
    )
