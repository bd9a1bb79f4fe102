"""Contact data: chosen email per customer, reachability, the newsletter send list,
households of customers sharing contact details, and the wide customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import rules
from custlens.functions.cleaning import normalize_customer_id
from custlens.functions.contact import email_is_valid
from custlens.operators.cleaning import clean_addresses, clean_advertising, clean_transactions_with_gross
from custlens.operators.customers import KEY, address_profile, last_advertising
from custlens.operators.facts import customer_sales
from custlens.operators.graph import connected_components
from custlens.operators.relational import first_non_null
from custlens.plans import sql_common as sq
from custlens.session import work_path
from custlens.sources.extracts import read_extract, read_extracts
from custlens.sources.sinks import read_partitioned, write_partitioned


def _no_blanks(c) -> F.Column:
    return F.regexp_replace(c, r"\s", "")


def primary_email(emails: DataFrame) -> DataFrame:
    """One email per customer: the first flagged line in line order, else the first line
    with an address; surrounding blanks removed; with a well-formedness flag."""
    e = emails.withColumn("customer_id", normalize_customer_id("customer_id")).filter(
        F.col("customer_id").isNotNull()
    )
    flagged = F.coalesce(_no_blanks(F.col("is_primary")).isin("Y", "y"), F.lit(False))
    candidate = F.col("email_address").isNotNull()
    rank = F.when(candidate, F.struct((~flagged).alias("_not_flagged"), F.col("line_no")))
    chosen = e.groupBy(*KEY).agg(
        F.min_by(F.trim("email_address"), rank).alias("email_address"),
        F.count(F.lit(1)).alias("email_lines"),
        F.count(F.when(flagged, 1)).alias("primary_flags"),
    )
    return chosen.select(
        *KEY, "email_address", email_is_valid("email_address").alias("email_valid"),
        "email_lines", "primary_flags",
    )


def primary_email_selection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_email(read_extract(spark, data_dir, "customer_emails"))


def consent_flags(addresses_clean: DataFrame) -> DataFrame:
    """Per address customer: consent (first non-null consent text is Y) and a phone."""
    per = addresses_clean.filter(F.col("customer_id").isNotNull()).groupBy(*KEY).agg(
        first_non_null("marketing_consent").alias("_consent"),
        F.count("phone").alias("_phones"),
    )
    return per.select(
        *KEY,
        F.coalesce(F.upper(_no_blanks(F.col("_consent"))) == "Y", F.lit(False)).alias("consent"),
        (F.col("_phones") > 0).alias("has_phone"),
    )


def contactability_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: customers, consenting, with valid email, with phone, reachable."""
    addr = clean_addresses(read_extract(spark, data_dir, "customer_addresses"))
    emails = primary_email(read_extract(spark, data_dir, "customer_emails")).select(*KEY, "email_valid")
    c = consent_flags(addr).join(emails, KEY, "left").withColumn(
        "has_email", F.coalesce("email_valid", F.lit(False))
    )
    return c.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("consent"), 1)).alias("consenting"),
        F.count(F.when(F.col("has_email"), 1)).alias("with_email"),
        F.count(F.when(F.col("has_phone"), 1)).alias("with_phone"),
        F.count(F.when(F.col("consent") & (F.col("has_email") | F.col("has_phone")), 1)).alias("reachable"),
    )


def newsletter_audience(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Consenting customers with a valid address, a newsletter preference and a segment
    other than lost; one row per market and lower-cased address (smallest customer id)."""
    from custlens.plans.rfm import READS, rfm_segments

    addr = clean_addresses(read_extract(spark, data_dir, "customer_addresses"), as_of)
    profile = address_profile(addr).select(*KEY, "salutation", "first_name", "last_name")
    consent = consent_flags(addr).select(*KEY, "consent")
    emails = primary_email(read_extract(spark, data_dir, "customer_emails")).select(*KEY, "email_address", "email_valid")
    seg = rfm_segments(read_extracts(spark, data_dir, READS), as_of).select(*KEY, "customer_segment", "email_type")
    eligible = (
        profile.join(consent, KEY).join(emails, KEY).join(seg, KEY)
        .filter(
            F.col("consent") & F.col("email_valid")
            & (F.lower(_no_blanks(F.col("email_type"))) == "newsletter")
            & (F.col("customer_segment") != "12-Verlorene Kunden")
        )
        .withColumn("email_address", F.lower("email_address"))
    )
    row = F.struct("customer_id", "customer_segment", "salutation", "first_name", "last_name")
    picked = eligible.groupBy("country_code", "email_address").agg(F.min_by(row, F.col("customer_id")).alias("_r"))
    return picked.select(
        "country_code", "email_address", "_r.customer_id", "_r.customer_segment",
        "_r.salutation", "_r.first_name", "_r.last_name",
    )


def newsletter_audience_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Write the send list as one folder per market into the shared work folder and return it."""
    path = work_path(spark, "newsletter_audience")
    audience = newsletter_audience(spark, data_dir, as_of)
    write_partitioned(audience, path)
    return read_partitioned(spark, path, schema=audience.schema).select(
        "country_code", "email_address", "customer_id", "customer_segment", "salutation", "first_name", "last_name"
    )


def household_linking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households: connected components of customers sharing a phone or a valid email."""
    addr = clean_addresses(read_extract(spark, data_dir, "customer_addresses"))
    customers = addr.filter(F.col("customer_id").isNotNull()).select(*KEY).distinct()
    phones = addr.filter(F.col("phone").isNotNull() & F.col("customer_id").isNotNull()).select(
        *KEY, F.concat(F.lit("p:"), F.col("phone")).alias("value")
    )
    emails = (
        primary_email(read_extract(spark, data_dir, "customer_emails"))
        .filter(F.col("email_valid"))
        .join(customers, KEY, "left_semi")
        .select(*KEY, F.concat(F.lit("e:"), F.lower("email_address")).alias("value"))
    )
    edges = phones.unionByName(emails)
    comp = connected_components(edges, customers, group=["country_code"], entity="customer_id", value="value")
    sizes = comp.groupBy("country_code", "component").agg(F.count(F.lit(1)).alias("household_size"))
    return comp.join(sizes, ["country_code", "component"]).select(
        *KEY, F.col("component").alias("household_id"), "household_size"
    )


def customer_360(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """One wide row per address customer: profile, email, preference, group, purchases,
    last advertising and segment."""
    from custlens.plans.rfm import READS, rfm_segments

    ex = read_extracts(spark, data_dir, READS + ("customer_emails", "advertising_contacts"))
    profile = address_profile(clean_addresses(ex.table("customer_addresses"), as_of)).select(
        *KEY, "salutation", "first_name", "last_name", "city", "age_group", "source_name",
        "channel_type", "country",
    )
    emails = primary_email(ex.table("customer_emails")).select(*KEY, "email_address", "email_valid")
    seg = rfm_segments(ex, as_of).select(*KEY, "email_type", "customer_group", "recency_days", "customer_segment")
    sales = customer_sales(clean_transactions_with_gross(ex.table("customer_transactions"))).select(
        *KEY, "first_purchase", "last_purchase", "orders", "net_sales"
    )
    adv = last_advertising(clean_advertising(ex.table("advertising_contacts"))).select(
        *KEY, "last_advertising_date", "last_advertising_media"
    )
    out = profile.join(emails, KEY, "left").join(seg, KEY, "left").join(sales, KEY, "left").join(adv, KEY, "left")
    return out.select(
        *KEY, "salutation", "first_name", "last_name", "city", "age_group", "source_name", "channel_type",
        "country", "email_address", F.coalesce("email_valid", F.lit(False)).alias("email_valid"),
        "email_type", "customer_group", "first_purchase", "last_purchase",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("net_sales", F.lit(0)).cast("decimal(18,2)").alias("net_sales"),
        "last_advertising_date", "last_advertising_media", "recency_days", "customer_segment",
    )


CUSTOMER_360_COLUMNS = [
    "country_code", "customer_id", "salutation", "first_name", "last_name", "city", "age_group",
    "source_name", "channel_type", "country", "email_address", "email_valid", "email_type",
    "customer_group", "first_purchase", "last_purchase", "orders", "net_sales",
    "last_advertising_date", "last_advertising_media", "recency_days", "customer_segment",
]


def customer_360_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Write the wide customer table keyed by market and customer; return the stored table.

    Rows are clustered by customer within each market partition, so lookups by key read
    few row groups.
    """
    path = work_path(spark, "customer_360")
    table = customer_360(spark, data_dir, as_of).repartition("country_code", "customer_id").sortWithinPartitions(
        "country_code", "customer_id"
    )
    write_partitioned(table, path)
    return read_partitioned(spark, path, schema=table.schema).select(*CUSTOMER_360_COLUMNS)


# Reference SQL --------------------------------------------------------------------------

_PRIMARY_CTE = f"""
    pe AS (
      SELECT country_code, customer_id,
             arg_min(trim(email_address), (NOT flagged, line_no)) FILTER (WHERE email_address IS NOT NULL) AS email_address,
             count(*) AS email_lines, count(*) FILTER (WHERE flagged) AS primary_flags
      FROM (SELECT line_no, country_code, {sq.norm_id('customer_id')} AS customer_id, email_address,
                   coalesce(regexp_replace(is_primary, '\\s', '', 'g') IN ('Y', 'y'), false) AS flagged
            FROM customer_emails)
      GROUP BY ALL),
    pev AS (
      SELECT *, coalesce(
               length(email_address) - length(replace(email_address, '@', '')) = 1
               AND NOT regexp_matches(email_address, '\\s')
               AND NOT starts_with(email_address, '@')
               AND regexp_matches(split_part(email_address, '@', 2), '.\\..'), false) AS email_valid
      FROM pe)"""

PRIMARY_EMAIL_SELECTION_SQL = f"""WITH {_PRIMARY_CTE.strip()}
SELECT country_code, customer_id, email_address, email_valid, email_lines, primary_flags FROM pev"""

_CONSENT_CTE = """
    consent AS (
      SELECT country_code, customer_id,
             coalesce(upper(regexp_replace(arg_min(marketing_consent, line_no) FILTER (WHERE marketing_consent IS NOT NULL), '\\s', '', 'g')) = 'Y', false) AS consent,
             count(phone) > 0 AS has_phone
      FROM addr WHERE customer_id IS NOT NULL GROUP BY ALL)"""

CONTACTABILITY_REPORT_SQL = f"""WITH {sq.clean_addresses_cte().strip()}, {_CONSENT_CTE.strip()}, {_PRIMARY_CTE.strip()}
SELECT c.country_code, count(*) AS customers, count(*) FILTER (WHERE consent) AS consenting,
       count(*) FILTER (WHERE coalesce(e.email_valid, false)) AS with_email,
       count(*) FILTER (WHERE has_phone) AS with_phone,
       count(*) FILTER (WHERE consent AND (coalesce(e.email_valid, false) OR has_phone)) AS reachable
FROM consent c LEFT JOIN pev e USING (country_code, customer_id) GROUP BY c.country_code"""

NEWSLETTER_AUDIENCE_SQL = f"""WITH {sq.rfm_ctes()}, {_CONSENT_CTE.strip()}, {_PRIMARY_CTE.strip()},
    el AS (
      SELECT p.country_code, lower(e.email_address) AS email_address, p.customer_id, s.customer_segment,
             p.salutation, p.first_name, p.last_name
      FROM profile p JOIN consent c USING (country_code, customer_id) JOIN pev e USING (country_code, customer_id)
      JOIN seg s USING (country_code, customer_id)
      WHERE c.consent AND e.email_valid AND lower(regexp_replace(s.email_type, '\\s', '', 'g')) = 'newsletter'
        AND s.customer_segment <> '12-Verlorene Kunden')
SELECT country_code, email_address, arg_min(customer_id, customer_id) AS customer_id,
       arg_min(customer_segment, customer_id) AS customer_segment, arg_min_null(salutation, customer_id) AS salutation,
       arg_min_null(first_name, customer_id) AS first_name, arg_min_null(last_name, customer_id) AS last_name
FROM el GROUP BY country_code, email_address"""

CUSTOMER_360_SQL = f"""WITH {sq.rfm_ctes()}, {_PRIMARY_CTE.strip()}, {sq.advertising_cte().strip()}, {sq.last_advertising_cte().strip()},
    life AS (
      SELECT country_code, customer_id,
             min(transaction_date) FILTER (WHERE transaction_date IS NOT NULL AND gross_amount > 0) AS first_purchase,
             max(transaction_date) FILTER (WHERE transaction_date IS NOT NULL AND gross_amount > 0) AS last_purchase,
             count(DISTINCT order_number) AS orders, coalesce(sum(net_sales), 0) AS net_sales
      FROM tx WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT p.country_code, p.customer_id, p.salutation, p.first_name, p.last_name, p.city, p.age_group, p.source_name,
       p.channel_type, p.country, e.email_address, coalesce(e.email_valid, false) AS email_valid,
       s.email_type, s.customer_group, l.first_purchase, l.last_purchase, coalesce(l.orders, 0) AS orders,
       CAST(coalesce(l.net_sales, 0) AS DECIMAL(18,2)) AS net_sales, a.last_advertising_date, a.last_advertising_media,
       s.recency_days, s.customer_segment
FROM profile p LEFT JOIN pev e USING (country_code, customer_id) LEFT JOIN seg s USING (country_code, customer_id)
LEFT JOIN life l USING (country_code, customer_id) LEFT JOIN lastadv a USING (country_code, customer_id)"""


def household_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household of :func:`household_linking_query`: members, buyers, orders and
    lifetime net sales of its customers, so linked customers can be targeted as one."""
    from custlens.plans.sales import customer_lifetime_summary_query

    members = household_linking_query(spark, data_dir)
    life = customer_lifetime_summary_query(spark, data_dir)
    return (
        members.join(life, KEY, "left")
        .groupBy("country_code", "household_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("invoice_lines") > 0, 1)).alias("buyers"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(18,2)").alias("net_sales"),
        )
    )
