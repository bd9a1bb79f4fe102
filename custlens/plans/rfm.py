"""RFM (recency, frequency, monetary) metrics, scores and segmentation per customer.

Metrics are computed in one pass over the invoices: first per (customer, order) with the
order's period flags, then per customer, so distinct-order counts need no ``Expand`` and
the second aggregate is combined map-side. The customer-grain results are then joined on
the shared key, which lets Spark reuse the hash partitioning of the aggregates.

Periods are half-year aligned: ``five_start`` and ``two_start`` are the start of
``as_of``'s half-year minus five and two years. Older period: [five_start, two_start);
recent period: [two_start, as_of). Invoices dated after ``cutoff`` (default ``as_of``)
are ignored everywhere.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens import rules
from custlens.functions.periods import as_date, five_start, half_year_starts, two_start
from custlens.functions.scoring import bin_score, mf_score, rfm_segment, simple_segment, weighted
from custlens.operators.cleaning import clean_addresses, clean_transactions, with_normalized_id
from custlens.operators.customers import KEY, address_profile, first_email_type, first_group
from custlens.operators.relational import sum_or_zero
from custlens.plans import sql_common as sq
from custlens.session import stored, work_path
from custlens.sources.extracts import Extracts, read_extracts
from custlens.sources.sinks import read_partitioned, write_partitioned

METRIC_COLUMNS = [
    "country_code", "customer_id", "email_type", "registration_date", "frequency", "monetary",
    "recency", "freq_3to5_years", "monetary_3to5_years", "freq_last_2_years",
    "monetary_last_2_years",
]
SCORE_COLUMNS = METRIC_COLUMNS + [
    "freq_5_years", "monetary_5_years", "recency_days", "m_score", "f_score", "r_score", "mf_score",
]
SEGMENT_COLUMNS = SCORE_COLUMNS + ["customer_segment", "customer_group"]

READS = ("customer_addresses", "customer_transactions", "email_preferences", "customer_groups")
# Columns that the job asks of each extract.
NEEDS = {
    "customer_addresses": ("customer_id", "registration_date", "source"),
    "customer_transactions": (
        "customer_reference", "order_number", "transaction_date", "gross_amount", "tax1", "tax2", "tax3",
    ),
    "email_preferences": ("customer_id", "email_type"),
    "customer_groups": ("customer_id", "customer_group"),
}


def period_order_metrics(tx_clean: DataFrame, as_of, cutoff=None) -> DataFrame:
    """Per customer: lifetime and per-period distinct orders and net sales, last date.

    ``as_of`` and ``cutoff`` may be literals or columns of ``tx_clean`` (one value per
    row, as a snapshot join produces); extra grouping keys can be carried in
    ``tx_clean`` through the ``_snapshot`` column when present.
    """
    d = F.col("transaction_date")
    as_of_c = as_date(as_of)
    cutoff_c = as_of_c if cutoff is None else as_date(cutoff)
    lo, mid = five_start(as_of_c), two_start(as_of_c)
    older = (d >= lo) & (d < mid)
    recent = (d >= mid) & (d < as_of_c)
    extra = ["_snapshot"] if "_snapshot" in tx_clean.columns else []
    counted = tx_clean.filter(d.isNotNull() & (d <= cutoff_c) & F.col("customer_id").isNotNull())
    per_order = counted.groupBy(*KEY, *extra, "order_number").agg(
        F.sum("net_sales").alias("_net"),
        F.sum(F.when(older, F.col("net_sales"))).alias("_net_older"),
        F.sum(F.when(recent, F.col("net_sales"))).alias("_net_recent"),
        F.max(d).alias("_last"),
        F.max(older.cast("int")).alias("_in_older"),
        F.max(recent.cast("int")).alias("_in_recent"),
    )
    has_order = F.col("order_number").isNotNull()
    return per_order.groupBy(*KEY, *extra).agg(
        F.count("order_number").alias("frequency"),
        sum_or_zero("_net").alias("monetary"),
        F.max("_last").alias("recency"),
        F.count(F.when(has_order & (F.col("_in_older") == 1), 1)).alias("freq_3to5_years"),
        sum_or_zero("_net_older").alias("monetary_3to5_years"),
        F.count(F.when(has_order & (F.col("_in_recent") == 1), 1)).alias("freq_last_2_years"),
        sum_or_zero("_net_recent").alias("monetary_last_2_years"),
    )


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


def customer_metrics(ex: Extracts, as_of=rules.DEFAULT_AS_OF, cutoff=None, fanout: bool = False) -> DataFrame:
    """RFM metrics of every address customer.

    With ``fanout`` the money columns are multiplied by (address lines) x max(1,
    preference lines), the result of joining address, preference and invoice lines
    plainly; the factor is applied per customer instead of materialising the join.
    """
    profile = address_profile(clean_addresses(ex.table("customer_addresses"), as_of)).select(
        *KEY, "registration_date", "address_lines"
    )
    prefs = first_email_type(with_normalized_id(ex.table("email_preferences")))
    metrics = period_order_metrics(clean_transactions(ex.table("customer_transactions")), as_of, cutoff)
    joined = profile.join(prefs, KEY, "left").join(metrics, KEY, "left")
    money = ["monetary", "monetary_3to5_years", "monetary_last_2_years"]
    factor = F.col("address_lines") * F.greatest(F.coalesce(F.col("preference_lines"), F.lit(0)), F.lit(1))
    out = []
    for c in METRIC_COLUMNS:
        if c in money:
            v = F.coalesce(F.col(c), F.lit(0))
            if fanout:
                v = v * factor
            out.append(v.cast("decimal(18,2)").alias(c))
        elif c.startswith("freq"):
            out.append(_zero(c, "bigint"))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_scores(metrics: DataFrame, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Weighted five-year values, recency in days and the fixed-edge scores."""
    f5 = weighted("freq_3to5_years", "freq_last_2_years", dtype="bigint")
    m5 = weighted("monetary_3to5_years", "monetary_last_2_years", dtype="decimal(18,0)")
    days = F.coalesce(F.datediff(as_date(as_of), F.col("recency")), F.lit(rules.NO_PURCHASE_DAYS)).cast("int")
    scored = metrics.select(
        "*",
        f5.alias("freq_5_years"),
        m5.alias("monetary_5_years"),
        days.alias("recency_days"),
    )
    scored = scored.select(
        "*",
        bin_score("monetary_5_years", rules.MONETARY_BINS).alias("m_score"),
        bin_score("freq_5_years", rules.FREQUENCY_BINS).alias("f_score"),
        bin_score("recency_days", rules.RECENCY_BINS).alias("r_score"),
    )
    return scored.withColumn("mf_score", mf_score("m_score", "f_score"))


def add_segment(scored: DataFrame) -> DataFrame:
    """The rule-based segment of each scored customer."""
    return scored.withColumn("customer_segment", rfm_segment("mf_score", "r_score", "monetary"))


def rfm_scores(ex: Extracts, as_of=rules.DEFAULT_AS_OF, cutoff=None, fanout: bool = False) -> DataFrame:
    return add_scores(customer_metrics(ex, as_of, cutoff, fanout), as_of).select(*SCORE_COLUMNS)


def rfm_segments(ex: Extracts, as_of=rules.DEFAULT_AS_OF, cutoff=None, fanout: bool = False) -> DataFrame:
    """Scores, segment and existing customer group of every address customer."""
    seg = add_segment(add_scores(customer_metrics(ex, as_of, cutoff, fanout), as_of))
    groups = first_group(with_normalized_id(ex.table("customer_groups")))
    return seg.join(groups, KEY, "left").select(*SEGMENT_COLUMNS)


def rfm_segments_as_written(ex: Extracts, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The segmentation with purchases cut at ``two_start`` and plain-join fan-out."""
    cutoff = two_start(as_date(as_of))
    return rfm_segments(ex, as_of, cutoff=cutoff, fanout=True)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per market and segment, largest first, with the market's customer total."""
    counts = segments.groupBy("country_code", "customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    # The market total is a window over the per-segment counts (markets x segments rows),
    # so the segmentation itself is computed once.
    total = F.sum("customers").over(Window.partitionBy("country_code"))
    return counts.withColumn("market_customers", total).orderBy(
        "country_code", F.desc("customers"), "customer_segment"
    )


@dataclass
class SegmentationRun:
    path: str
    table: DataFrame
    summary: DataFrame


def run_rfm_analysis(
    spark: SparkSession,
    ex: Extracts,
    output_path: str,
    as_of=rules.DEFAULT_AS_OF,
    cutoff=None,
    fmt: str = "parquet",
) -> SegmentationRun:
    """Build and write ``rfm_segments`` partitioned by market (replacing only the
    markets in the data) and write the summary of its markets by segment beside it, as
    ``{output_path}_summary``."""
    table = rfm_segments(ex, as_of, cutoff)
    if fmt == "csv":  # CSV files do not keep types, so the typed rows are stored as well
        table = stored(table, "rfm_segments")
    write_partitioned(table, output_path, fmt=fmt)
    written = table if fmt == "csv" else read_partitioned(spark, output_path, fmt, table.schema).select(*SEGMENT_COLUMNS)
    markets = [r[0] for r in ex.customer_addresses.select("country_code").distinct().collect()]
    summary = segment_distribution(written.filter(F.col("country_code").isin(markets)))
    write_partitioned(summary, f"{output_path}_summary")
    summary = read_partitioned(spark, f"{output_path}_summary", schema=summary.schema).select(summary.columns)
    return SegmentationRun(output_path, written, summary.orderBy("country_code", F.desc("customers"), "customer_segment"))


# Queries over a data folder -------------------------------------------------------------

def rfm_customer_metrics_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    ex = read_extracts(spark, data_dir, ("customer_addresses", "customer_transactions", "email_preferences"))
    return customer_metrics(ex, as_of, cutoff)


def rfm_scores_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    ex = read_extracts(spark, data_dir, ("customer_addresses", "customer_transactions", "email_preferences"))
    return rfm_scores(ex, as_of, cutoff)


def rfm_analysis_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Run the segmentation job into the shared work folder and return the stored table."""
    ex = read_extracts(spark, data_dir, READS)
    return run_rfm_analysis(spark, ex, work_path(spark, "rfm_segments"), as_of).table


def rfm_analysis_as_written_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    return rfm_segments_as_written(read_extracts(spark, data_dir, READS), as_of)


def simple_rfm_segments_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The six-label segmentation from each customer's fixed-edge scores."""
    scores = rfm_scores_query(spark, data_dir, as_of)
    return scores.select(
        *KEY, "r_score", "f_score", "m_score",
        simple_segment("r_score", "f_score", "m_score").alias("simple_segment"),
    )


def rfm_score_grid_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Customers and their money per market and (r, f, m) score cell."""
    scores = rfm_scores_query(spark, data_dir, as_of)
    return scores.groupBy("country_code", "r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_or_zero("monetary").alias("monetary"),
    )


def group_vs_segment_crosstab_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Existing customer groups against computed segments per market."""
    seg = rfm_segments(read_extracts(spark, data_dir, READS), as_of)
    return seg.groupBy("country_code", "customer_group", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_or_zero("monetary").alias("monetary"),
    )


def segment_by_channel_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Segment sizes and money per market and acquisition channel."""
    ex = read_extracts(spark, data_dir, READS)
    seg = rfm_segments(ex, as_of)
    channel = address_profile(clean_addresses(ex.table("customer_addresses"), as_of)).select(*KEY, "channel_type")
    return seg.join(channel, KEY).groupBy("country_code", "channel_type", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_or_zero("monetary").alias("monetary"),
    )


def contact_frequency_by_segment_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Advertising contacts of the year before ``as_of`` per market and segment."""
    ex = read_extracts(spark, data_dir, READS + ("advertising_contacts",))
    seg = rfm_segments(ex, as_of).select(*KEY, "customer_segment")
    from custlens.operators.cleaning import clean_advertising

    d = F.col("advertising_date")
    day = as_date(as_of)
    recent = (
        clean_advertising(ex.table("advertising_contacts"))
        .filter((d >= F.date_sub(day, 365)) & (d < day) & F.col("customer_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_contacts"))
    )
    return (
        seg.join(recent, KEY, "left")
        .groupBy("country_code", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_contacts").alias("contacted"),
            F.coalesce(F.sum("_contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        )
        .withColumn("contacts_per_customer", F.col("contacts") / F.col("customers"))
    )


def segment_migration_query(
    spark: SparkSession, data_dir: str, as_of_from="2025-07-01", as_of_to=rules.DEFAULT_AS_OF
) -> DataFrame:
    """Customers per market moving from one half-year's segment to the next.

    Both segmentations come from one pass over the invoices.
    """
    ex = read_extracts(spark, data_dir, ("customer_addresses", "customer_transactions"))
    moves = segment_changes(snapshot_metrics(ex, [as_of_from, as_of_to]))
    return (
        moves.groupBy("country_code", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("changed", F.col("from_segment") != F.col("to_segment"))
    )


# Reference SQL --------------------------------------------------------------------------

RFM_CUSTOMER_METRICS_SQL = f"WITH {sq.rfm_ctes()} SELECT {sq.METRIC_COLS} FROM seg"
RFM_SCORES_SQL = f"WITH {sq.rfm_ctes()} SELECT {sq.SCORE_COLS} FROM seg"
RFM_ANALYSIS_SQL = f"WITH {sq.rfm_ctes()} SELECT {sq.SEGMENT_COLS} FROM seg"
RFM_ANALYSIS_AS_WRITTEN_SQL = f"WITH {sq.rfm_ctes(cutoff='two_start', fanout=True)} SELECT {sq.SEGMENT_COLS} FROM seg"
SIMPLE_RFM_SEGMENTS_SQL = f"""WITH {sq.rfm_ctes()}
SELECT country_code, customer_id, r_score, f_score, m_score,
       CASE WHEN r_score IS NULL OR f_score IS NULL OR m_score IS NULL THEN 'Unknown'
            WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 2 AND f_score >= 2 THEN 'Potential Loyalists'
            WHEN r_score >= 3 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            ELSE 'Lost Customers' END AS simple_segment
FROM seg"""
RFM_SCORE_GRID_SQL = f"""WITH {sq.rfm_ctes()}
SELECT country_code, r_score, f_score, m_score, count(*) AS customers,
       CAST(coalesce(sum(monetary), 0) AS DECIMAL(18,2)) AS monetary
FROM seg GROUP BY ALL"""
GROUP_VS_SEGMENT_CROSSTAB_SQL = f"""WITH {sq.rfm_ctes()}
SELECT country_code, customer_group, customer_segment, count(*) AS customers,
       CAST(coalesce(sum(monetary), 0) AS DECIMAL(18,2)) AS monetary
FROM seg GROUP BY ALL"""
SEGMENT_BY_CHANNEL_SQL = f"""WITH {sq.rfm_ctes()}
SELECT seg.country_code, p.channel_type, seg.customer_segment, count(*) AS customers,
       CAST(coalesce(sum(seg.monetary), 0) AS DECIMAL(18,2)) AS monetary
FROM seg JOIN profile p USING (country_code, customer_id) GROUP BY ALL"""


def rfm_analysis_as_table(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The segmentation of the extracts under ``data_dir`` without writing it."""
    return rfm_segments(read_extracts(spark, data_dir, READS), as_of)


def quintile_scores(scores: DataFrame, tiles: int = 5) -> DataFrame:
    """Scores 1..``tiles`` by position within the market instead of fixed edges.

    Money and orders are sorted ascending, recency in days descending (so the most recent
    buyers score highest); ties go by customer id. Positions come from a distributed
    ranking, so a large market is spread over all tasks.
    """
    from custlens.operators.ranking import positions, tile

    sizes = scores.groupBy("country_code").agg(F.count(F.lit(1)).alias("_size"))
    specs = [
        ("q_m_score", "monetary_5_years", False),
        ("q_f_score", "freq_5_years", False),
        ("q_r_score", "recency_days", True),
    ]
    out = scores.select(*KEY)
    for name, column, descending in specs:
        value = F.col(column).desc() if descending else F.col(column).asc()
        p = positions(scores.select(*KEY, column), ["country_code"], [value, F.col("customer_id").asc()], "_pos")
        scored = p.join(sizes, "country_code").select(*KEY, tile(F.col("_pos"), F.col("_size"), tiles).alias(name))
        out = out.join(scored, KEY)
    return out.select(*KEY, "q_r_score", "q_f_score", "q_m_score")


def quintile_rfm_scores_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    # Stored, the scores are computed once for the three rankings.
    return quintile_scores(stored(rfm_scores_query(spark, data_dir, as_of), "rfm_scores"))


def snapshot_metrics(ex: Extracts, snapshots: list) -> DataFrame:
    """Every address customer once, with ``history``: an array of the RFM metrics at each
    snapshot date, with ``as_of`` and ``cutoff`` equal to that date.

    The limits of all snapshots' periods cut time into spans. Invoice lines are reduced to one
    row per customer and span for the money, and to the number of orders per customer that have
    lines in the same spans. The metrics of a snapshot add up the rows whose spans it covers, so
    no invoice is copied for each snapshot.
    """
    days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in snapshots]
    starts = {d: [dt.date(d.year - back, 1 if d.month <= 6 else 7, 1) for back in (5, 2)] for d in days}
    limits = sorted({x for d in days for x in (*starts[d], d, d + dt.timedelta(days=1))})
    parts = range(len(limits) // 60 + 1)

    def spans(first: dt.date | None, end: dt.date) -> list[Column]:
        """Marks of the spans from ``first`` up to ``end``, 60 to a number."""
        covered = range(limits.index(first) + 1 if first else 0, limits.index(end) + 1)
        return [F.lit(sum(1 << at % 60 for at in covered if at // 60 == part)).cast("bigint").alias(f"_{part}") for part in parts]

    tx = clean_transactions(ex.table("customer_transactions")).filter(
        F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    span = sum(((F.col("transaction_date") >= as_date(x)).cast("int") for x in limits), F.lit(0))
    tx = tx.select(*KEY, "order_number", "transaction_date", "net_sales", span.alias("_span"))

    def mark(part: int) -> Column:
        here = F.col("_span").between(part * 60, part * 60 + 59)
        return F.when(here, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_span") % 60)).otherwise(F.lit(0).cast("bigint"))

    names = [f"_{part}" for part in parts]
    money = tx.groupBy(*KEY, "_span").agg(F.sum("net_sales").cast("decimal(38,2)").alias("net"), F.max("transaction_date").alias("last"))
    money = money.select(*KEY, *[mark(part).alias(n) for part, n in enumerate(names)], F.lit(0).cast("bigint").alias("orders"), "net", "last")
    orders = tx.filter("order_number is not null").groupBy(*KEY, "order_number").agg(*[F.bit_or(mark(part)).alias(n) for part, n in enumerate(names)])
    orders = orders.groupBy(*KEY, *names).agg(F.count(F.lit(1)).alias("orders"))
    bought = money.unionByName(orders, allowMissingColumns=True).groupBy(*KEY).agg(
        F.collect_list(F.struct(*names, "orders", "net", "last")).alias("_bought")
    )
    periods = F.array(*[
        F.struct(
            as_date(d).alias("at"), F.struct(*spans(None, d + dt.timedelta(days=1))).alias("all"),
            F.struct(*spans(*starts[d])).alias("older"), F.struct(*spans(starts[d][1], d)).alias("recent"),
        )
        for d in days
    ])

    def metrics(period: Column) -> Column:
        def within(covered: str) -> Column:
            return F.filter("_bought", lambda row: reduce(or_, [row[n].bitwiseAND(period[covered][n]) != 0 for n in names]))

        def count(rows: Column) -> Column:
            return F.coalesce(F.aggregate(rows, F.lit(0).cast("bigint"), lambda n, row: n + row["orders"]), F.lit(0))

        def total(rows: Column) -> Column:
            zero = F.lit(0).cast("decimal(38,2)")
            summed = F.aggregate(rows, zero, lambda net, row: (net + F.coalesce(row["net"], zero)).cast("decimal(38,2)"))
            return F.coalesce(summed, zero).cast("decimal(18,2)")

        return F.struct(
            period["at"].alias("_snapshot"),
            F.array_max(F.transform(within("all"), lambda row: row["last"])).alias("recency"),
            count(within("all")).alias("frequency"), total(within("all")).alias("monetary"),
            count(within("older")).alias("freq_3to5_years"), total(within("older")).alias("monetary_3to5_years"),
            count(within("recent")).alias("freq_last_2_years"), total(within("recent")).alias("monetary_last_2_years"),
        )

    customers = with_normalized_id(ex.table("customer_addresses")).filter("customer_id is not null").select(*KEY).distinct()
    return customers.join(bought, KEY, "left").select(*KEY, F.transform(periods, metrics).alias("history"))


def snapshot_segments(ex: Extracts, snapshots: list) -> DataFrame:
    """Scores and segment of every address customer at each snapshot date, with
    ``as_of`` and ``cutoff`` equal to the snapshot date."""
    rows = snapshot_metrics(ex, snapshots).select(*KEY, F.inline_outer("history"))
    return add_segment(add_scores(rows, F.col("_snapshot"))).select(
        *KEY, F.col("_snapshot").alias("snapshot_date"), "r_score", "f_score", "m_score", "mf_score",
        "customer_segment", "monetary",
    )


def segment_changes(metrics: DataFrame) -> DataFrame:
    """Each customer's segments at every two neighbouring snapshots of its ``history``:
    ``from_segment``, ``to_segment`` and the ``snapshot_date`` of the latter."""
    steps = F.arrays_zip(
        F.slice("history", F.lit(1), F.size("history") - 1).alias("_from"), F.slice("history", F.lit(2), F.size("history") - 1).alias("_to")
    )
    rows = metrics.select(*KEY, F.inline_outer(steps).alias("_from", "_to"))
    rows = add_segment(add_scores(rows.select(*KEY, "_to", "_from.*"), F.col("_snapshot")))
    rows = rows.select(*KEY, F.col("customer_segment").alias("from_segment"), "_to.*")
    return add_segment(add_scores(rows, F.col("_snapshot"))).select(
        *KEY, F.col("_snapshot").alias("snapshot_date"), "from_segment", F.col("customer_segment").alias("to_segment")
    )


def rfm_snapshot_history_query(
    spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Scores and segment of every customer at every half-year start from ``first`` to ``last``."""
    ex = read_extracts(spark, data_dir, ("customer_addresses", "customer_transactions"))
    return snapshot_segments(ex, half_year_starts(first, last))


def segment_stability(changes: DataFrame) -> DataFrame:
    """Per market and snapshot from the second on: customers whose segment is that of the
    snapshot before."""
    counts = changes.groupBy("country_code", "snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("from_segment") == F.col("to_segment")).alias("unchanged")
    )
    return counts.withColumn("unchanged_share", F.col("unchanged") / F.col("customers"))


def rfm_segment_stability_query(
    spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Share of customers per market whose segment did not change, for every half-year."""
    ex = read_extracts(spark, data_dir, ("customer_addresses", "customer_transactions"))
    return segment_stability(segment_changes(snapshot_metrics(ex, half_year_starts(first, last))))


QUINTILE_RFM_SCORES_SQL = f"""WITH {sq.rfm_ctes()}
SELECT country_code, customer_id,
       CAST(ntile(5) OVER (PARTITION BY country_code ORDER BY recency_days DESC, customer_id) AS INTEGER) AS q_r_score,
       CAST(ntile(5) OVER (PARTITION BY country_code ORDER BY freq_5_years, customer_id) AS INTEGER) AS q_f_score,
       CAST(ntile(5) OVER (PARTITION BY country_code ORDER BY monetary_5_years, customer_id) AS INTEGER) AS q_m_score
FROM seg"""

CONTACT_FREQUENCY_BY_SEGMENT_SQL = f"""WITH {sq.rfm_ctes()}, {sq.advertising_cte().strip()},
    rc AS (SELECT country_code, customer_id, count(*) AS n FROM adv
           WHERE advertising_date >= DATE '2026-01-01' - INTERVAL 365 DAY AND advertising_date < DATE '2026-01-01'
           GROUP BY ALL)
SELECT s.country_code, s.customer_segment, count(*) AS customers, count(rc.n) AS contacted,
       coalesce(sum(rc.n), 0) AS contacts, coalesce(sum(rc.n), 0) / count(*) AS contacts_per_customer
FROM seg s LEFT JOIN rc USING (country_code, customer_id) GROUP BY ALL"""


def segment_summary_query(spark: SparkSession, data_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Customers per market and segment, largest first, with the market's customer total."""
    return segment_distribution(rfm_analysis_as_table(spark, data_dir, as_of))


SEGMENT_SUMMARY_SQL = f"""WITH {sq.rfm_ctes()}
SELECT country_code, customer_segment, count(*) AS customers,
       sum(count(*)) OVER (PARTITION BY country_code) AS market_customers
FROM seg GROUP BY country_code, customer_segment"""


def _segments_at(day: str) -> str:
    d = f"DATE '{day}'"
    return f"""(WITH {sq.rfm_ctes(as_of=d)}
      SELECT country_code, customer_id, r_score, f_score, m_score, mf_score, customer_segment, monetary,
             {d} AS snapshot_date FROM seg)"""


SEGMENT_MIGRATION_SQL = f"""
SELECT a.country_code, a.customer_segment AS from_segment, b.customer_segment AS to_segment,
       count(*) AS customers, a.customer_segment <> b.customer_segment AS changed
FROM {_segments_at('2025-07-01')} a JOIN {_segments_at('2026-01-01')} b USING (country_code, customer_id)
GROUP BY ALL"""


def _snapshot_history_sql() -> str:
    parts = [f"SELECT country_code, customer_id, snapshot_date, r_score, f_score, m_score, mf_score, "
             f"customer_segment, monetary FROM {_segments_at(d.isoformat())}"
             for d in half_year_starts("2019-01-01", "2026-01-01")]
    return "\nUNION ALL\n".join(parts)


RFM_SNAPSHOT_HISTORY_SQL = _snapshot_history_sql()

RFM_SEGMENT_STABILITY_SQL = f"""WITH h AS ({RFM_SNAPSHOT_HISTORY_SQL}),
p AS (SELECT *, lag(customer_segment) OVER (PARTITION BY country_code, customer_id ORDER BY snapshot_date) AS before FROM h)
SELECT country_code, snapshot_date, count(*) AS customers, count(*) FILTER (WHERE customer_segment = before) AS unchanged,
       count(*) FILTER (WHERE customer_segment = before) / count(*) AS unchanged_share
FROM p WHERE snapshot_date > DATE '2019-01-01' GROUP BY ALL"""
