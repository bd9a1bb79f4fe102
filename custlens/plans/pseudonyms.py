"""Copies of the extracts for analysts and partners: customers can be joined, not identified."""

from __future__ import annotations

import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.cleaning import customer_id_from_reference, normalize_customer_id, valid_date
from custlens.schemas import TABLES
from custlens.session import work_path
from custlens.sources.extracts import Extracts, read_extracts

IDENTIFYING = ("customer_id", "customer_reference", "title", "first_name", "last_name", "phone", "email_address", "birth_date")


def customer_key(secret: str, market: Column, customer: Column) -> Column:
    """HMAC-SHA-256 of market and customer number under ``secret``; null for a null number.

    The secret travels inside the function's code. As a literal it would stand in query plans,
    and so in event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed(message: pd.Series) -> pd.Series:
        return message.map(lambda m: None if m is None else hmac.digest(key, m.encode(), "sha256").hex())

    return keyed(F.concat(F.coalesce(market, F.lit("")), F.lit("|"), customer))


def pseudonymised(lines: DataFrame, table: str, secret: str) -> DataFrame:
    """Every line of an extract with ``customer_key`` and, for addresses, ``birth_year`` in
    place of what identifies the customer."""
    customer = customer_id_from_reference("customer_reference") if table == "customer_transactions" else normalize_customer_id("customer_id")
    added = [customer_key(secret, F.col("country_code"), customer).alias("customer_key")]
    if "birth_date" in lines.columns:
        added.append(F.year(valid_date("birth_date")).alias("birth_year"))
    return lines.select(*added, *[c for c in lines.columns if c not in IDENTIFYING])


def write_pseudonymised(ex: Extracts, output_root: str, secret: str) -> DataFrame:
    """Write a copy of each of the six extracts under ``output_root`` and return the key of
    every line: ``table_name``, ``line_no``, ``country_code`` and ``customer_key``."""
    keys = []
    for table in TABLES:
        copy, path = pseudonymised(ex.table(table), table, secret), f"{output_root}/{table}.parquet"
        copy.write.mode("overwrite").parquet(path)
        written = copy.sparkSession.read.schema(copy.schema).parquet(path)
        keys.append(written.select(F.lit(table).alias("table_name"), "line_no", "country_code", "customer_key"))
    return reduce(DataFrame.unionAll, keys)


def pseudonymised_extracts_query(spark: SparkSession, data_dir: str, secret: str = "replace in production") -> DataFrame:
    """Pseudonymised copies of all extracts in the shared work folder, and their keys."""
    return write_pseudonymised(read_extracts(spark, data_dir), work_path(spark, "pseudonymised"), secret)
