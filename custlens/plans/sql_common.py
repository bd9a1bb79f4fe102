"""SQL fragments shared by the reference SQL of the queries.

Each query module states what it returns as one SQL statement over the extracts
registered as views under their table names. The statements are written for DuckDB and
serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"


def norm_id(x: str) -> str:
    """Customer-id normalisation: drop one trailing .0, zero-fill to 10, never cut."""
    s = f"regexp_replace({x}, '\\.0$', '')"
    return (
        f"(CASE WHEN length({s}) >= 10 THEN {s} "
        f"WHEN substr({s}, 1, 1) IN ('+', '-') THEN substr({s}, 1, 1) || lpad(substr({s}, 2), 9, '0') "
        f"ELSE lpad({s}, 10, '0') END)"
    )


def valid_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND NOT starts_with({x}, '0000') THEN try_cast({x} AS DATE) END)"
    )


def salutation(x: str) -> str:
    code = f"regexp_replace(regexp_replace({x}, '^0+', ''), '\\.0$', '')"
    return (
        f"coalesce(CASE {code} WHEN '1' THEN 'Mr.' WHEN '2' THEN 'Ms.' WHEN '3' THEN 'Mr./Ms.' "
        f"WHEN '4' THEN 'Company' WHEN '5' THEN 'Company Address' WHEN '6' THEN 'Miss' "
        f"WHEN '7' THEN 'Family' WHEN 'X' THEN 'Diverse' END, '')"
    )


def source_name(x: str) -> str:
    low = f"lower({x})"
    return (
        f"coalesce(CASE WHEN contains({low}, 'offline') THEN 'Offline' "
        f"WHEN contains({low}, 'social') THEN 'Social Media' "
        f"WHEN contains({low}, 'newsletter') THEN 'Newsletter' "
        f"WHEN contains({low}, 'google') THEN 'Google' "
        f"WHEN contains({low}, 'amazon') THEN 'Amazon' ELSE '' END, '')"
    )


def channel(x: str) -> str:
    return (
        f"(CASE WHEN {x} IN ('Amazon', 'Google', 'Newsletter', 'Social Media') THEN 'Online' "
        f"WHEN {x} = 'Offline' THEN 'Offline' ELSE '' END)"
    )


def age_group(b: str, as_of: str = AS_OF) -> str:
    age = (
        f"(year({as_of}) - year({b}) - CASE WHEN month({as_of}) < month({b}) OR "
        f"(month({as_of}) = month({b}) AND day({as_of}) < day({b})) THEN 1 ELSE 0 END)"
    )
    return (
        f"(CASE WHEN {b} IS NULL THEN 'Unknown' WHEN {age} <= 18 THEN '0-18' "
        f"WHEN {age} <= 30 THEN '19-30' WHEN {age} <= 50 THEN '31-50' "
        f"WHEN {age} <= 65 THEN '51-65' ELSE '65+' END)"
    )


def country(x: str) -> str:
    return (
        f"(CASE {x} WHEN 'F01' THEN 'DE' WHEN 'F02' THEN 'FR' WHEN 'F03' THEN 'AT' "
        f"WHEN 'F04' THEN 'CH' ELSE {x} END)"
    )


def net_sales() -> str:
    return (
        "CAST(gross_amount - coalesce(tax1, 0) - coalesce(tax2, 0) - coalesce(tax3, 0) "
        "AS DECIMAL(18,2))"
    )


def clean_addresses_cte(as_of: str = AS_OF) -> str:
    return f"""
    addr AS (
      SELECT line_no, country_code, {norm_id('customer_id')} AS customer_id,
             {salutation('salutation')} AS salutation, title, first_name, last_name,
             postal_code, city, marketing_consent, phone,
             {source_name('source')} AS source_name,
             {channel(source_name('source'))} AS channel_type,
             {valid_date('registration_date')} AS registration_date,
             {valid_date('birth_date')} AS birth_date,
             {age_group(valid_date('birth_date'), as_of)} AS age_group,
             {country('country_code')} AS country
      FROM customer_addresses)"""


def clean_transactions_cte(pad_first: bool = False, name: str = "tx") -> str:
    ref = norm_id("customer_reference") if pad_first else "customer_reference"
    return f"""
    {name} AS (
      SELECT line_no, country_code, invoice_number, order_number,
             substr({ref}, 3, 10) AS customer_id,
             {valid_date('transaction_date')} AS transaction_date,
             gross_amount,
             {net_sales()} AS net_sales, extracted_at
      FROM customer_transactions)"""


def profile_cte(source: str = "addr") -> str:
    """One row per address customer: decoded columns of the first line, first non-null others."""
    return f"""
    profile AS (
      SELECT country_code, customer_id,
             arg_min_null(salutation, line_no) AS salutation,
             arg_min_null(age_group, line_no) AS age_group,
             arg_min_null(source_name, line_no) AS source_name,
             arg_min_null(channel_type, line_no) AS channel_type,
             arg_min_null(country, line_no) AS country,
             arg_min(first_name, line_no) FILTER (WHERE first_name IS NOT NULL) AS first_name,
             arg_min(last_name, line_no) FILTER (WHERE last_name IS NOT NULL) AS last_name,
             arg_min(city, line_no) FILTER (WHERE city IS NOT NULL) AS city,
             arg_min(postal_code, line_no) FILTER (WHERE postal_code IS NOT NULL) AS postal_code,
             arg_min(marketing_consent, line_no) FILTER (WHERE marketing_consent IS NOT NULL) AS marketing_consent,
             arg_min(registration_date, line_no) FILTER (WHERE registration_date IS NOT NULL) AS registration_date,
             count(*) AS address_lines
      FROM {source} WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id)"""


def advertising_cte() -> str:
    return f"""
    adv AS (
      SELECT line_no, country_code, {norm_id('customer_id')} AS customer_id,
             {valid_date('advertising_date')} AS advertising_date, media_code
      FROM advertising_contacts)"""


def last_advertising_cte() -> str:
    return """
    lastadv AS (
      SELECT country_code, customer_id, max(advertising_date) AS last_advertising_date,
             arg_max(media_code, line_no) FILTER (WHERE media_code IS NOT NULL) AS last_advertising_media
      FROM adv WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id)"""


def rfm_ctes(as_of: str = AS_OF, cutoff: str | None = None, fanout: bool = False) -> str:
    """CTEs ending in ``seg``: the RFM segmentation of every address customer."""
    cutoff = cutoff or as_of
    hy = f"make_date(year({as_of}), CASE WHEN month({as_of}) <= 6 THEN 1 ELSE 7 END, 1)"
    five = f"({hy} - INTERVAL 5 YEAR)::DATE"
    two = f"({hy} - INTERVAL 2 YEAR)::DATE"
    cutoff = two if cutoff == "two_start" else cutoff
    factor = "p.address_lines * greatest(coalesce(pr.preference_lines, 0), 1)" if fanout else "1"
    return f"""{clean_addresses_cte(as_of)},
    {profile_cte().strip()},
    {clean_transactions_cte().strip()},
    pref AS (
      SELECT country_code, customer_id,
             arg_min(email_type, line_no) FILTER (WHERE email_type IS NOT NULL) AS email_type,
             count(*) AS preference_lines
      FROM (SELECT line_no, country_code, {norm_id('customer_id')} AS customer_id, email_type
            FROM email_preferences)
      WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id),
    grp AS (
      SELECT country_code, customer_id, arg_min_null(customer_group, line_no) AS customer_group
      FROM (SELECT line_no, country_code, {norm_id('customer_id')} AS customer_id, customer_group
            FROM customer_groups)
      WHERE customer_id IS NOT NULL GROUP BY country_code, customer_id),
    counted AS (
      SELECT *, transaction_date >= {five} AND transaction_date < {two} AS older,
             transaction_date >= {two} AND transaction_date < {as_of} AS recent
      FROM tx WHERE transaction_date IS NOT NULL AND transaction_date <= {cutoff}
        AND customer_id IS NOT NULL),
    m AS (
      SELECT country_code, customer_id, count(DISTINCT order_number) AS frequency,
             sum(net_sales) AS monetary, max(transaction_date) AS recency,
             count(DISTINCT order_number) FILTER (WHERE older) AS f_old,
             sum(net_sales) FILTER (WHERE older) AS m_old,
             count(DISTINCT order_number) FILTER (WHERE recent) AS f_rec,
             sum(net_sales) FILTER (WHERE recent) AS m_rec
      FROM counted GROUP BY country_code, customer_id),
    metrics AS (
      SELECT p.country_code, p.customer_id, pr.email_type, p.registration_date,
             CAST(coalesce(m.frequency, 0) AS BIGINT) AS frequency,
             CAST(coalesce(m.monetary, 0) * {factor} AS DECIMAL(18,2)) AS monetary,
             m.recency,
             CAST(coalesce(m.f_old, 0) AS BIGINT) AS freq_3to5_years,
             CAST(coalesce(m.m_old, 0) * {factor} AS DECIMAL(18,2)) AS monetary_3to5_years,
             CAST(coalesce(m.f_rec, 0) AS BIGINT) AS freq_last_2_years,
             CAST(coalesce(m.m_rec, 0) * {factor} AS DECIMAL(18,2)) AS monetary_last_2_years
      FROM profile p LEFT JOIN pref pr USING (country_code, customer_id)
      LEFT JOIN m USING (country_code, customer_id)),
    w AS (
      SELECT *, CAST(round_even(0.5 * freq_3to5_years + freq_last_2_years, 0) AS BIGINT) AS freq_5_years,
             CAST(round_even(CAST(0.5 AS DECIMAL(3,2)) * monetary_3to5_years + monetary_last_2_years, 0)
                  AS DECIMAL(18,0)) AS monetary_5_years,
             CAST(coalesce(date_diff('day', recency, {as_of}), 9999) AS INTEGER) AS recency_days
      FROM metrics),
    s AS (
      SELECT *,
             CAST(CASE WHEN monetary_5_years < 100 THEN 1 WHEN monetary_5_years < 200 THEN 2
                  WHEN monetary_5_years < 500 THEN 3 WHEN monetary_5_years < 1000 THEN 4 ELSE 5 END AS INTEGER) AS m_score,
             CAST(CASE WHEN freq_5_years <= 1 THEN 1 WHEN freq_5_years <= 3 THEN 2
                  WHEN freq_5_years <= 6 THEN 3 WHEN freq_5_years <= 15 THEN 4 ELSE 5 END AS INTEGER) AS f_score,
             CAST(CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 90 THEN 4
                  WHEN recency_days <= 180 THEN 3 WHEN recency_days <= 365 THEN 2 ELSE 1 END AS INTEGER) AS r_score
      FROM w),
    sc AS (SELECT *, CAST(round_even((m_score + f_score) * 0.5, 0) AS INTEGER) AS mf_score FROM s),
    seg AS (
      SELECT sc.*,
             CASE WHEN monetary = 0 THEN '13-Interessenten'
                  WHEN mf_score IN (4, 5) AND r_score IN (4, 5) THEN '01-Champions'
                  WHEN mf_score IN (4, 5) AND r_score IN (2, 3) THEN '02-Treue Kunden'
                  WHEN mf_score = 5 AND r_score = 1 THEN '03-Nicht zu verlieren'
                  WHEN mf_score IN (2, 3) AND r_score IN (3, 4, 5) THEN '04-Potenziell loyale Kunden'
                  WHEN mf_score = 3 AND r_score = 2 THEN '05-Brauchen Aufmerksamkeit'
                  WHEN mf_score IN (3, 4) AND r_score = 1 THEN '06-Gefährdete Kunden'
                  WHEN mf_score = 1 AND r_score IN (4, 5) THEN '08-Reaktivierte Kunden'
                  WHEN mf_score = 1 AND r_score IN (2, 3) THEN '09-Vielversprechende Kunden'
                  WHEN mf_score = 2 AND r_score = 2 THEN '10-Abwandernde Kunden'
                  WHEN mf_score = 2 AND r_score = 1 THEN '11-Schlafende Kunden'
                  WHEN mf_score = 1 AND r_score = 1 THEN '12-Verlorene Kunden'
                  ELSE 'Nicht klassifiziert' END AS customer_segment,
             g.customer_group
      FROM sc LEFT JOIN grp g USING (country_code, customer_id))"""


METRIC_COLS = (
    "country_code, customer_id, email_type, registration_date, frequency, monetary, recency, "
    "freq_3to5_years, monetary_3to5_years, freq_last_2_years, monetary_last_2_years"
)
SCORE_COLS = METRIC_COLS + (
    ", freq_5_years, monetary_5_years, recency_days, m_score, f_score, r_score, mf_score"
)
SEGMENT_COLS = SCORE_COLS + ", customer_segment, customer_group"
