"""Run the sales-table and segmentation jobs for every market in one go.

Before any data is processed, each market's inputs are checked: every table a flow
reads must have the flow's columns and at least one line of the market. A market that
fails the check fails that flow only. The good markets of each flow run as one job over
all of them (the market filter reaches the scans), and the outputs are written with
dynamic partition overwrite, so only those markets' partitions are replaced and a rerun
rewrites whole markets without duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import rules
from custlens.operators.relational import sum_or_zero
from custlens.plans import orders, rfm
from custlens.schemas import TABLES
from custlens.session import stored, work_path
from custlens.sources import csv_records
from custlens.sources.extracts import Extracts, conform, extract_path

log = logging.getLogger(__name__)

# Tables and columns that each flow needs.
FLOWS: dict[str, dict[str, Sequence[str]]] = {"customer_analysis": orders.NEEDS, "rfm_analysis": rfm.NEEDS}
MODES: dict[str, tuple[str, ...]] = {
    "complete": ("customer_analysis", "rfm_analysis"),
    "customer": ("customer_analysis",),
    "rfm": ("rfm_analysis",),
}
# For each flow and market: what keeps the flow from running, or None.
Faults = dict[str, dict[str, str | None]]


def check_markets(raw: dict[str, DataFrame], flows: Iterable[str]) -> Faults:
    """What each market of the address extract lacks for each flow.

    One job lists the markets of every table: (table, market) pairs, a few rows per table.
    """
    pairs = [df.select(F.lit(t).alias("table_name"), "country_code").distinct() for t, df in raw.items()]
    present: dict[str, set[str]] = {}
    for t, m in reduce(DataFrame.unionByName, pairs).filter(F.col("country_code").isNotNull()).collect():
        present.setdefault(t, set()).add(m)

    def fault(table: str, columns: Sequence[str], market: str) -> str | None:
        if market not in present.get(table, set()):
            return f"no lines of {table}"
        missing = [c for c in columns if c not in raw[table].columns]
        return f"{table} lacks {', '.join(missing)}" if missing else None

    return {
        flow: {
            m: "; ".join(filter(None, (fault(t, columns, m) for t, columns in FLOWS[flow].items()))) or None
            for m in sorted(present.get("customer_addresses", set()))
        }
        for flow in flows
    }


def run_flows(
    spark: SparkSession, tables: dict[str, DataFrame], faults: Faults, output_root: str, as_of, fmt: str = "parquet"
) -> DataFrame:
    """Run each flow of ``faults`` for its markets without a fault, and summarise.

    Returns one row per market and flow: status, output rows, distinct customers, total net
    sales (money for the segmentation) of the stored output, and the error of a failed one.
    """

    def run_flow(flow: str, good: list[str]) -> DataFrame:
        ex = Extracts(**{t: conform(tables[t], t, columns) for t, columns in FLOWS[flow].items()}).for_markets(good)
        run = orders.run_customer_analysis if flow == "customer_analysis" else rfm.run_rfm_analysis
        return run(spark, ex, f"{output_root}/{flow}", as_of, fmt=fmt).table.filter(F.col("country_code").isin(good))

    def run_alone(flow: str, markets: list[str]) -> list[DataFrame]:
        """The outputs of the markets whose own run succeeds; the others get their error."""
        done = []
        for market in markets:
            try:
                done.append(run_flow(flow, [market]))
            except Exception as e:
                log.warning("%s failed for market %s: %s", flow, market, e)
                faults[flow][market] = str(e).split("\n")[0]
        return done

    # The flows are independent jobs over the same inputs; submitting them together lets
    # the scheduler fill the cluster while one of them waits on a straggling stage. A
    # flow whose joint job fails runs again market by market, so only the bad ones fail.
    faults = {flow: dict(markets) for flow, markets in faults.items()}
    work = {flow: [m for m, fault in markets.items() if not fault] for flow, markets in faults.items()}
    with ThreadPoolExecutor(max_workers=len(faults)) as pool:
        futures = {flow: pool.submit(run_flow, flow, good) for flow, good in work.items() if good}
    summaries = [spark.createDataFrame([], "country_code string, flow string, rows_out bigint, customers bigint, total_net_sales decimal(18,2)")]
    for flow, future in futures.items():
        try:
            outputs = [future.result()]
        except Exception as e:
            log.warning("%s failed for all markets together, trying each alone: %s", flow, e)
            outputs = run_alone(flow, work[flow])
        money = "total_net_sales" if flow == "customer_analysis" else "monetary"
        for output in outputs:
            summaries.append(output.groupBy("country_code").agg(
                F.count(F.lit(1)).alias("rows_out"),
                F.countDistinct("customer_id").alias("customers"),
                sum_or_zero(money).alias("total_net_sales"),
            ).withColumn("flow", F.lit(flow)))
    rows = [(m, flow, "failed" if fault else "ok", fault) for flow, markets in faults.items() for m, fault in markets.items()]
    runs = spark.createDataFrame(rows, "country_code string, flow string, status string, error string")
    runs = runs.join(reduce(DataFrame.unionByName, summaries), ["country_code", "flow"], "left")
    total = F.when(F.col("status") == "ok", F.coalesce("total_net_sales", F.lit(0)))
    return runs.select(
        "country_code", "flow", "status",
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        total.cast("decimal(18,2)").alias("total_net_sales"),
        "error",
    )


def run_markets(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    output_root: str,
    mode: str = "complete",
    as_of=rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Check, run and summarise the flows of ``mode`` for every market of ``raw``."""
    return run_flows(spark, raw, check_markets(raw, MODES[mode]), output_root, as_of).drop("error")


def run_markets_from_csv(
    spark: SparkSession,
    records: DataFrame,
    output_root: str,
    mode: str = "complete",
    as_of=rules.DEFAULT_AS_OF,
) -> DataFrame:
    """The same from the records of the delivered CSV files; outputs are CSV files too.

    Files and headers are checked first, and a market that lacks something fails only the
    flows that need it. The summary's ``error`` says what is missing.
    """
    headers = csv_records.file_headers(records)
    faults = {flow: csv_records.missing_inputs(headers, FLOWS[flow]) for flow in MODES[mode]}
    for flow, markets in faults.items():
        for market, fault in markets.items():
            if fault:
                log.warning("%s cannot run for market %s: %s", flow, market, fault)
    needed = {t for flow in faults for t in FLOWS[flow]}
    # Both flows read the parsed extracts, so records are parsed once and stored.
    tables = {t: stored(csv_records.extract_from_records(records, headers, t), t) for t in sorted(needed)}
    return run_flows(spark, tables, faults, output_root, as_of, fmt="csv")


def multi_country_run_from_csv_query(
    spark: SparkSession, data_dir: str, mode: str = "complete", as_of=rules.DEFAULT_AS_OF
) -> DataFrame:
    """Both flows for every market from the delivered CSV files, with status and totals."""
    records = spark.read.parquet(extract_path(data_dir, "customer_extracts_csv"))
    return run_markets_from_csv(spark, records, work_path(spark, "markets_csv"), mode, as_of)


def customer_analysis_from_csv_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The customer-by-order sales table of all markets whose CSV files are complete."""
    records = spark.read.parquet(extract_path(data_dir, "customer_extracts_csv"))
    headers = csv_records.file_headers(records)
    faults = csv_records.missing_inputs(headers, orders.NEEDS)
    for market, fault in faults.items():
        if fault:
            log.warning("no sales table for market %s: %s", market, fault)
    tables = {t: stored(csv_records.extract_from_records(records, headers, t), t) for t in orders.READS}
    ex = Extracts(**tables).for_markets(m for m, fault in faults.items() if not fault)
    return orders.run_customer_analysis(spark, ex, work_path(spark, "customer_analysis_csv"), as_of, fmt="csv").table


def read_raw(spark: SparkSession, data_dir: str, tables=TABLES) -> dict[str, DataFrame]:
    """The extracts as delivered (no column selection), for checking before processing.

    A table that is not there is left out, which fails only the flows that need it.
    """
    found = {}
    for t in tables:
        try:
            found[t] = spark.read.parquet(extract_path(data_dir, t))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no table %s under %s", t, data_dir)
    return found


def multi_country_run_query(
    spark: SparkSession, data_dir: str, mode: str = "complete", as_of=rules.DEFAULT_AS_OF
) -> DataFrame:
    return run_markets(spark, read_raw(spark, data_dir), work_path(spark, "markets"), mode, as_of)


def _has_lines(tables: Iterable[str]) -> str:
    return " AND ".join(f"country_code IN (SELECT country_code FROM {t})" for t in tables)


MULTI_COUNTRY_RUN_SQL = f"""
WITH m AS (SELECT DISTINCT country_code FROM customer_addresses WHERE country_code IS NOT NULL),
flows AS (
  SELECT country_code, 'customer_analysis' AS flow, {_has_lines(FLOWS['customer_analysis'])} AS ok FROM m
  UNION ALL
  SELECT country_code, 'rfm_analysis' AS flow, {_has_lines(FLOWS['rfm_analysis'])} AS ok FROM m),
out AS (
  SELECT country_code, 'customer_analysis' AS flow, count(*) AS rows_out, count(DISTINCT customer_id) AS customers,
         sum(total_net_sales) AS total
  FROM ({orders.CUSTOMER_ANALYSIS_SQL}) GROUP BY country_code
  UNION ALL
  SELECT country_code, 'rfm_analysis' AS flow, count(*), count(DISTINCT customer_id), sum(monetary)
  FROM ({rfm.RFM_ANALYSIS_SQL}) GROUP BY country_code)
SELECT f.country_code, f.flow, CASE WHEN f.ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN f.ok THEN coalesce(o.rows_out, 0) ELSE 0 END AS rows_out,
       CASE WHEN f.ok THEN coalesce(o.customers, 0) ELSE 0 END AS customers,
       CASE WHEN f.ok THEN CAST(coalesce(o.total, 0) AS DECIMAL(18,2)) END AS total_net_sales
FROM flows f LEFT JOIN out o USING (country_code, flow)
"""
