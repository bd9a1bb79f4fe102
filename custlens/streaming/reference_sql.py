"""Reference SQL of the streaming jobs' final tables: each equals a batch query over the
whole extract, which is what the streaming results are checked against."""

from __future__ import annotations

from custlens.plans import sql_common as sq

TRANSACTIONS_DEDUP_INGEST_SQL = """
SELECT country_code, invoice_number, line_no, order_number, customer_reference, transaction_date,
       gross_amount, tax1, tax2, tax3, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY country_code, invoice_number ORDER BY extracted_at DESC, line_no DESC) AS rn
      FROM customer_transactions) WHERE rn = 1"""

STREAM_DAILY_NET_SALES_SQL = f"""WITH {sq.clean_transactions_cte().strip()}
SELECT country_code, transaction_date AS day, count(*) AS lines,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales
FROM tx WHERE transaction_date IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_NET_SALES_ON_TIME_SQL = f"""WITH {sq.clean_transactions_cte().strip()},
    t AS (SELECT *, extracted_at::DATE > transaction_date + INTERVAL 7 DAY AS late FROM tx WHERE transaction_date IS NOT NULL)
SELECT country_code, transaction_date AS day, count(*) FILTER (WHERE NOT late) AS on_time_lines,
       CAST(coalesce(sum(net_sales) FILTER (WHERE NOT late), 0) AS DECIMAL(18,2)) AS on_time_net_sales,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(coalesce(sum(net_sales) FILTER (WHERE late), 0) AS DECIMAL(18,2)) AS late_net_sales
FROM t GROUP BY ALL"""

STREAM_CUSTOMER_RUNNING_TOTALS_SQL = f"""WITH {sq.clean_transactions_cte().strip()}
SELECT country_code, customer_id, count(*) AS lines, CAST(coalesce(sum(net_sales), 0) AS DECIMAL(18,2)) AS net_sales,
       max(transaction_date) AS last_purchase, max(extracted_at) AS last_extracted_at
FROM tx WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_HIGH_VALUE_ALERTS_SQL = f"""WITH {sq.clean_transactions_cte().strip()},
    r AS (SELECT country_code, customer_id, line_no, extracted_at,
                 sum(coalesce(net_sales, 0)) OVER (PARTITION BY country_code, customer_id ORDER BY extracted_at, line_no
                                                   ROWS UNBOUNDED PRECEDING) AS running
          FROM tx WHERE customer_id IS NOT NULL)
SELECT country_code, customer_id, arg_min(line_no, (extracted_at, line_no)) AS alert_line_no,
       min(extracted_at) AS alert_extracted_at, CAST(arg_min(running, (extracted_at, line_no)) AS DECIMAL(18,2)) AS running_net_sales
FROM r WHERE running >= 1000 GROUP BY ALL"""

STREAM_LAST_ADVERTISING_SQL = f"""WITH {sq.advertising_cte().strip()}
SELECT country_code, customer_id, max(advertising_date) AS last_advertising_date,
       arg_max(media_code, line_no) FILTER (WHERE media_code IS NOT NULL) AS last_media_code, count(*) AS contacts
FROM adv GROUP BY ALL"""
