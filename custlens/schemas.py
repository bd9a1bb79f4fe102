"""Declared schemas of the six per-market extracts.

Every extract carries ``line_no`` (position of the line in its source file) and
``country_code`` (the market). Text stays raw; dates arrive as text and are validated by
the cleaning functions, amounts are decimals.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_KEY = (("line_no", LongType()), ("country_code", StringType()))

EXTRACT_SCHEMAS: dict[str, StructType] = {
    "customer_addresses": _schema(
        *_KEY,
        ("customer_id", StringType()),
        ("salutation", StringType()),
        ("title", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("source", StringType()),
        ("postal_code", StringType()),
        ("city", StringType()),
        ("marketing_consent", StringType()),
        ("phone", StringType()),
        ("registration_date", StringType()),
        ("birth_date", StringType()),
    ),
    "customer_transactions": _schema(
        *_KEY,
        ("invoice_number", StringType()),
        ("order_number", StringType()),
        ("customer_reference", StringType()),
        ("transaction_date", StringType()),
        ("gross_amount", MONEY),
        ("tax1", MONEY),
        ("tax2", MONEY),
        ("tax3", MONEY),
        ("extracted_at", TimestampNTZType()),
    ),
    "customer_emails": _schema(
        *_KEY,
        ("customer_id", StringType()),
        ("email_address", StringType()),
        ("is_primary", StringType()),
    ),
    "advertising_contacts": _schema(
        *_KEY,
        ("customer_id", StringType()),
        ("advertising_date", StringType()),
        ("media_code", StringType()),
    ),
    "email_preferences": _schema(
        *_KEY,
        ("customer_id", StringType()),
        ("email_type", StringType()),
    ),
    "customer_groups": _schema(
        *_KEY,
        ("customer_id", StringType()),
        ("customer_group", StringType()),
    ),
}

TABLES: tuple[str, ...] = tuple(EXTRACT_SCHEMAS)


def required_columns(table: str) -> list[str]:
    """Columns of an extract that a job needs, i.e. all but the line position and market."""
    return [f.name for f in EXTRACT_SCHEMAS[table].fields if f.name not in ("line_no", "country_code")]


def delivered_columns(table: str) -> list[str]:
    """Columns of an extract's CSV files; the time of extraction is known to the warehouse only."""
    return [c for c in required_columns(table) if c != "extracted_at"]
