"""The customer-by-order sales table.

One row per address customer and order, plus one row without an order for customers
that have no invoices or invoices without an order number. Columns: the customer's
profile, the order's first invoice date and net sales, and the customer's last
advertising contact.

Plan shape: invoices are aggregated to (customer, order) first, so the joins run at order
grain. The join of orders to customers is an inner join, which adaptive execution may
split when one customer (a counter-sales account, say) holds a large share of the
orders; customers without any invoice come from a separate anti join on the small
customer-key set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens import rules
from custlens.operators.cleaning import clean_addresses, clean_advertising, clean_transactions, with_normalized_id
from custlens.operators.customers import KEY, address_profile, email_line_counts, last_advertising
from custlens.operators.quality import quality_report
from custlens.operators.relational import sum_or_zero
from custlens.plans import sql_common as sq
from custlens.schemas import delivered_columns
from custlens.sources.extracts import Extracts, read_extracts
from custlens.sources.sinks import read_partitioned, write_partitioned
from custlens.session import stored, work_path

OUTPUT_COLUMNS = [
    "country_code", "customer_id", "order_id", "salutation", "first_name", "last_name",
    "age_group", "city", "registration_date", "source_name", "channel_type", "order_date",
    "total_net_sales", "last_advertising_date", "last_advertising_media", "country",
]

REQUIRED_OUTPUT = [
    "customer_id", "salutation", "first_name", "last_name", "age_group", "city",
    "total_net_sales", "country",
]

READS = ("customer_addresses", "customer_transactions", "advertising_contacts", "customer_emails")
# Columns that the job asks of each extract.
NEEDS = {t: delivered_columns(t) for t in READS}


def order_totals(tx_clean: DataFrame) -> DataFrame:
    """Per customer and order number (null included as its own group): first valid
    invoice date, net sales and invoice lines."""
    return (
        tx_clean.filter(F.col("customer_id").isNotNull())
        .groupBy(*KEY, "order_number")
        .agg(
            F.min("transaction_date").alias("order_date"),
            sum_or_zero("net_sales").alias("total_net_sales"),
            F.count(F.lit(1)).alias("invoice_lines"),
        )
    )


def customers_with_advertising(profile: DataFrame, advertising: DataFrame) -> DataFrame:
    """Customer profiles with their last advertising contact (one row per customer)."""
    return profile.join(
        advertising.select(*KEY, "last_advertising_date", "last_advertising_media"), KEY, "left"
    )


def order_rows(
    orders: DataFrame, customers: DataFrame, sales_factor: str | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Sales-table rows of the customers' order groups (the null order included); the
    order date and advertising columns stay null on the row without an order. ``carry``
    names further columns of ``orders`` to keep."""
    total = F.col("total_net_sales")
    if sales_factor:
        total = total * F.col(sales_factor)
    has_order = F.col("order_number").isNotNull()
    # With a key of its own, the join gets both sides shuffled for it alone. Only then does
    # adaptive execution split the orders of one customer; else one task would sort them all.
    orders, customers = (side.withColumn("_join_hash", F.xxhash64(*KEY)) for side in (orders, customers))
    return orders.join(customers, ["_join_hash", *KEY], "inner").select(
        *KEY,
        F.col("order_number").alias("order_id"),
        "salutation", "first_name", "last_name", "age_group", "city", "registration_date",
        "source_name", "channel_type",
        F.when(has_order, F.col("order_date")).alias("order_date"),
        total.cast("decimal(18,2)").alias("total_net_sales"),
        F.when(has_order, F.col("last_advertising_date")).alias("last_advertising_date"),
        F.when(has_order, F.col("last_advertising_media")).alias("last_advertising_media"),
        "country",
        *carry,
    )


def placeholder_rows(customers: DataFrame) -> DataFrame:
    """The row without an order and with 0 sales of customers that have no invoices."""
    return customers.select(
        *KEY,
        F.lit(None).cast("string").alias("order_id"),
        "salutation", "first_name", "last_name", "age_group", "city", "registration_date",
        "source_name", "channel_type",
        F.lit(None).cast("date").alias("order_date"),
        F.lit(0).cast("decimal(18,2)").alias("total_net_sales"),
        F.lit(None).cast("date").alias("last_advertising_date"),
        F.lit(None).cast("string").alias("last_advertising_media"),
        "country",
    )


def sales_table(
    profile: DataFrame,
    orders: DataFrame,
    advertising: DataFrame,
    sales_factor: str | None = None,
) -> DataFrame:
    """Assemble the sales table from customer profiles, order totals and last advertising.

    ``sales_factor`` names a column of ``profile`` that multiplies every order total.
    """
    customers = customers_with_advertising(profile, advertising)
    with_orders = order_rows(orders, customers, sales_factor)
    buyers = orders.select(*KEY).distinct()
    without_invoices = placeholder_rows(customers.join(buyers, KEY, "left_anti"))
    return with_orders.unionByName(without_invoices).select(*OUTPUT_COLUMNS)


def customer_analysis(ex: Extracts, as_of=rules.DEFAULT_AS_OF, email_fanout: bool = False) -> DataFrame:
    """The customer-by-order sales table.

    With ``email_fanout`` every invoice's net sales count (address lines) x max(1, email
    lines) times, as plain joins of the address, email and invoice lines would give.
    The factor is computed per customer instead of materialising the fan-out.
    """
    profile = address_profile(clean_addresses(ex.table("customer_addresses"), as_of))
    orders = order_totals(clean_transactions(ex.table("customer_transactions"), pad_first=True))
    advertising = last_advertising(clean_advertising(ex.table("advertising_contacts")))
    factor = None
    if email_fanout:
        emails = email_line_counts(with_normalized_id(ex.table("customer_emails")))
        profile = profile.join(emails, KEY, "left").withColumn(
            "_sales_factor",
            F.col("address_lines") * F.greatest(F.coalesce(F.col("email_lines"), F.lit(0)), F.lit(1)),
        )
        factor = "_sales_factor"
    return sales_table(profile, orders, advertising, factor)


def sales_summary(table: DataFrame) -> DataFrame:
    """Distinct customers and total net sales per market."""
    return table.groupBy("country_code").agg(
        F.countDistinct("customer_id").alias("customers"),
        sum_or_zero("total_net_sales").alias("total_net_sales"),
    )


def validate_output(table: DataFrame) -> DataFrame:
    """Quality report of the sales table per market over its required columns."""
    return quality_report(table, REQUIRED_OUTPUT, by=["country_code"])


@dataclass
class SalesTableRun:
    """What one run of the sales-table job produced."""

    path: str
    table: DataFrame
    quality: DataFrame
    summary: DataFrame


def run_customer_analysis(
    spark: SparkSession,
    ex: Extracts,
    output_path: str,
    as_of=rules.DEFAULT_AS_OF,
    fmt: str = "parquet",
    email_fanout: bool = False,
) -> SalesTableRun:
    """Build, write (partitioned by market, replacing only the markets in the data) and
    report on the sales table. The report and summary read the written table, so they
    describe exactly what was stored for the run's markets, and are written beside it as
    ``{output_path}_quality`` and ``{output_path}_summary``. CSV files keep neither types nor
    the difference between null and empty text, so with them the run's rows are also stored
    typed, and those are reported on and returned."""
    table = customer_analysis(ex, as_of, email_fanout=email_fanout)
    if fmt == "csv":
        table = stored(table, "sales_table")
    # The writer sorts each task's rows by market. In parts of a size that Spark keeps to,
    # that needs no more memory as the extracts grow, and none beside that of the joins. Spark
    # cannot divide what one task hands to one part, so even a single customer's rows go to all.
    write_partitioned(table.hint("rebalance", *KEY, "order_id"), output_path, fmt=fmt)
    written = table if fmt == "csv" else read_partitioned_table(spark, output_path, fmt, table.schema)
    markets = [r[0] for r in ex.customer_addresses.select("country_code").distinct().collect()]
    own = written.filter(F.col("country_code").isin(markets))
    reports = []
    for name, report in (("quality", validate_output(own)), ("summary", sales_summary(own))):
        write_partitioned(report, f"{output_path}_{name}")
        reports.append(read_partitioned(spark, f"{output_path}_{name}", schema=report.schema).select(report.columns))
    return SalesTableRun(output_path, written, *reports)


def read_partitioned_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """A market-partitioned output read back with its published column order."""
    return read_partitioned(spark, path, fmt, schema).select(*OUTPUT_COLUMNS)


def customer_analysis_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Run the sales-table job on the extracts under ``data_dir`` into the shared work
    folder and return the stored table."""
    ex = read_extracts(spark, data_dir, READS)
    run = run_customer_analysis(spark, ex, work_path(spark, "customer_analysis"), as_of)
    return run.table


def customer_analysis_email_fanout_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The sales table with the plain-join fan-out of email and address lines."""
    return customer_analysis(read_extracts(spark, data_dir, READS), as_of, email_fanout=True)


def _sales_table_sql(fanout: bool) -> str:
    factor = "p.address_lines * greatest(coalesce(e.email_lines, 0), 1)" if fanout else "1"
    return f"""
WITH {sq.clean_addresses_cte().strip()},
{sq.profile_cte().strip()},
{sq.clean_transactions_cte(pad_first=True).strip()},
{sq.advertising_cte().strip()},
{sq.last_advertising_cte().strip()},
em AS (
  SELECT country_code, {sq.norm_id('customer_id')} AS customer_id, count(*) AS email_lines
  FROM customer_emails GROUP BY ALL),
orders AS (
  SELECT country_code, customer_id, order_number, min(transaction_date) AS order_date,
         sum(net_sales) AS total
  FROM tx WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id, order_number)
SELECT p.country_code, p.customer_id, o.order_number AS order_id, p.salutation, p.first_name,
       p.last_name, p.age_group, p.city, p.registration_date, p.source_name, p.channel_type,
       CASE WHEN o.order_number IS NOT NULL THEN o.order_date END AS order_date,
       CAST(coalesce(o.total, 0) * {factor} AS DECIMAL(18,2)) AS total_net_sales,
       CASE WHEN o.order_number IS NOT NULL THEN a.last_advertising_date END AS last_advertising_date,
       CASE WHEN o.order_number IS NOT NULL THEN a.last_advertising_media END AS last_advertising_media,
       p.country
FROM profile p
LEFT JOIN orders o ON o.country_code = p.country_code AND o.customer_id = p.customer_id
LEFT JOIN lastadv a ON a.country_code = p.country_code AND a.customer_id = p.customer_id
LEFT JOIN em e ON e.country_code = p.country_code AND e.customer_id = p.customer_id
"""


CUSTOMER_ANALYSIS_SQL = _sales_table_sql(fanout=False)
CUSTOMER_ANALYSIS_EMAIL_FANOUT_SQL = _sales_table_sql(fanout=True)


def sales_summary_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct customers and total net sales per market of the sales table."""
    return sales_summary(customer_analysis(read_extracts(spark, data_dir, READS), as_of))


def sales_table_quality_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Quality report of the sales table per market: rows, nulls per required column and
    surplus duplicate rows."""
    return validate_output(customer_analysis(read_extracts(spark, data_dir, READS), as_of))


SALES_SUMMARY_SQL = f"""WITH t AS ({CUSTOMER_ANALYSIS_SQL})
SELECT country_code, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_net_sales), 0) AS DECIMAL(18,2)) AS total_net_sales
FROM t GROUP BY country_code"""
