"""Structured Streaming jobs over the invoice and advertising extracts.

Lines land as parquet files in a landing folder (one folder per arrival batch, e.g. an
extraction day); every job reads them with the declared extract schema, processes the
files in arrival order, and keeps its progress in a checkpoint folder, so a stopped job
resumes after its last committed micro-batch.

Exactly-once results come from two Spark mechanisms:

* stateful aggregations keep their state in the checkpointed state store and emit the
  new absolute values of the keys a batch changed; they are stored under the number of the
  batch, and a retried batch overwrites them;
* the file sink's commit log makes appended late-line corrections appear once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from custlens.functions.cleaning import normalize_customer_id, valid_date
from custlens.operators.cleaning import clean_transactions
from custlens.operators.relational import keep_last, last_non_null, sum_or_zero
from custlens.schemas import EXTRACT_SCHEMAS
from custlens.streaming.tables import LatestRows

MONEY = DecimalType(18, 2)


def extract_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of one extract's lines from parquet files landing under ``landing``.

    Files are taken oldest first, at most ``max_files_per_trigger`` per micro-batch. A file
    is read whatever its age: one that lands late with an old time is not skipped.
    """
    return (
        spark.readStream.schema(EXTRACT_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(f"{landing}/*/*.parquet")
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Deduplicated invoice table -------------------------------------------------------------

INVOICE_KEY = ["country_code", "invoice_number"]
INVOICE_ORDER = ["extracted_at", "line_no"]
INVOICE_COLUMNS = [
    "country_code", "invoice_number", "line_no", "order_number", "customer_reference",
    "transaction_date", "gross_amount", "tax1", "tax2", "tax3", "extracted_at",
]


def run_dedup_ingest(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str) -> LatestRows:
    """Store the invoice lines of each micro-batch, one per invoice. The table shows per
    invoice the line that is last in (extracted_at, line_no) order, whatever batch it came in."""
    schema = StructType([EXTRACT_SCHEMAS["customer_transactions"][c] for c in INVOICE_COLUMNS])
    table = LatestRows(spark, table_path, INVOICE_KEY, schema, INVOICE_ORDER)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(keep_last(batch.select(*INVOICE_COLUMNS), INVOICE_KEY, INVOICE_ORDER), batch_id)

    _run(lines.writeStream.foreachBatch(apply), checkpoint)
    return table


# Aggregates maintained by key -------------------------------------------------------------

def _maintain(spark, updates: DataFrame, key: list[str], schema: StructType, table_path: str, checkpoint: str) -> LatestRows:
    table = LatestRows(spark, table_path, key, schema)
    _run(updates.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)
    return table


DAILY_SCHEMA = StructType([
    StructField("country_code", StringType()), StructField("day", DateType()),
    StructField("lines", LongType()), StructField("net_sales", MONEY),
])


def run_daily_net_sales(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str) -> LatestRows:
    """Daily lines and net sales per market; a late line updates its past day."""
    t = clean_transactions(lines).filter(F.col("transaction_date").isNotNull())
    daily = t.groupBy("country_code", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("net_sales").alias("net_sales")
    )
    return _maintain(spark, daily, ["country_code", "day"], DAILY_SCHEMA, table_path, checkpoint)


TOTALS_SCHEMA = StructType([
    StructField("country_code", StringType()), StructField("customer_id", StringType()),
    StructField("lines", LongType()), StructField("net_sales", MONEY),
    StructField("last_purchase", DateType()), StructField("last_extracted_at", TimestampNTZType()),
])


def run_customer_running_totals(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str) -> LatestRows:
    """Per customer: invoice lines, net sales, latest valid date and latest extraction."""
    t = clean_transactions(lines).filter(F.col("customer_id").isNotNull())
    totals = t.groupBy("country_code", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("net_sales").alias("net_sales"),
        F.max("transaction_date").alias("last_purchase"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return _maintain(spark, totals, ["country_code", "customer_id"], TOTALS_SCHEMA, table_path, checkpoint)


ADVERTISING_SCHEMA = StructType([
    StructField("country_code", StringType()), StructField("customer_id", StringType()),
    StructField("last_advertising_date", DateType()), StructField("last_media_code", StringType()),
    StructField("contacts", LongType()),
])


def run_last_advertising(spark: SparkSession, contacts: DataFrame, table_path: str, checkpoint: str) -> LatestRows:
    """Per customer: latest valid contact date, last non-null media code in line order,
    and contact count, kept in the state store across micro-batches and restarts."""
    a = contacts.select(
        "line_no", "country_code", normalize_customer_id("customer_id").alias("customer_id"),
        valid_date("advertising_date").alias("advertising_date"), "media_code",
    )
    state = a.groupBy("country_code", "customer_id").agg(
        F.max("advertising_date").alias("last_advertising_date"),
        last_non_null("media_code").alias("last_media_code"),
        F.count(F.lit(1)).alias("contacts"),
    )
    return _maintain(spark, state, ["country_code", "customer_id"], ADVERTISING_SCHEMA, table_path, checkpoint)


# Alerts on running totals -------------------------------------------------------------------

ALERT_STATE_SCHEMA = StructType([
    StructField("country_code", StringType()), StructField("customer_id", StringType()),
    StructField("total_cents", LongType()), StructField("alert_line_no", LongType()),
    StructField("alert_extracted_at", TimestampNTZType()), StructField("alert_cents", LongType()),
])
CUSTOMER = ["country_code", "customer_id"]


def first_crossings(lines: DataFrame, prior: DataFrame, threshold_cents: int, chunk: str = "minute") -> DataFrame:
    """Per customer, the first line in (extracted_at, line_no) order at which
    ``prior_cents`` plus the running sum of ``cents`` reaches ``threshold_cents``.

    A segmented prefix sum that never puts one customer's lines into one task: lines
    are cut into chunks of one customer and one ``chunk`` of extraction time; each chunk
    is sorted on its own for its running sums, the chunk totals are summed per customer
    in chunk order (a customer has few chunks per batch), and only the first chunk whose
    offset plus running maximum reaches the threshold is searched for the line.
    ``prior`` has the customer key and ``prior_cents``; customers missing from it start
    at 0.
    """
    t = lines.withColumn("_chunk", F.date_trunc(chunk, "extracted_at"))
    in_chunk = Window.partitionBy(*CUSTOMER, "_chunk").orderBy("extracted_at", "line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    t = t.withColumn("_run", F.sum("cents").over(in_chunk))
    chunks = t.groupBy(*CUSTOMER, "_chunk").agg(F.sum("cents").alias("_sum"), F.max("_run").alias("_peak"))
    before = Window.partitionBy(*CUSTOMER).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.join(prior.select(*CUSTOMER, "prior_cents"), CUSTOMER, "left").withColumn(
        "_offset", F.coalesce(F.col("prior_cents"), F.lit(0)) + F.coalesce(F.sum("_sum").over(before), F.lit(0))
    )
    first_chunk = (
        chunks.filter(F.col("_offset") + F.col("_peak") >= threshold_cents)
        .groupBy(*CUSTOMER)
        .agg(F.min_by(F.struct("_chunk", "_offset"), F.col("_chunk")).alias("_c"))
        .select(*CUSTOMER, "_c._chunk", "_c._offset")
    )
    hit = t.join(first_chunk, [*CUSTOMER, "_chunk"]).filter(F.col("_offset") + F.col("_run") >= threshold_cents)
    return hit.groupBy(*CUSTOMER).agg(
        F.min_by(
            F.struct(
                F.col("line_no").alias("alert_line_no"),
                F.col("extracted_at").alias("alert_extracted_at"),
                (F.col("_offset") + F.col("_run")).alias("alert_cents"),
            ),
            F.struct("extracted_at", "line_no"),
        ).alias("_a")
    ).select(*CUSTOMER, "_a.*")


def run_high_value_alerts(
    spark: SparkSession, lines: DataFrame, state_path: str, checkpoint: str, threshold=1000
) -> LatestRows:
    """Alert once per customer, at the first line in stream order where its running net
    sales reach ``threshold``.

    The state of a customer (running total in cents and the alert) is stored after each
    micro-batch that has lines of that customer. A retried batch starts from the state before
    it and finds the same alert, so an alert is recorded once across retries and restarts.
    Within a batch, lines are ordered by (extracted_at, line_no); micro-batches follow
    arrival order.
    """
    t = clean_transactions(lines).filter(F.col("customer_id").isNotNull()).select(
        "country_code", "customer_id", "line_no", "extracted_at",
        (F.coalesce(F.col("net_sales"), F.lit(0)) * 100).cast("long").alias("cents"),
    )
    cents = int(round(float(threshold) * 100))
    table = LatestRows(spark, state_path, CUSTOMER, ALERT_STATE_SCHEMA)
    alert = ["alert_line_no", "alert_extracted_at", "alert_cents"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = table.read(before=batch_id)
        alerted = state.filter(F.col("alert_line_no").isNotNull()).select(*CUSTOMER)
        prior = state.withColumnRenamed("total_cents", "prior_cents")
        crossed = first_crossings(batch.join(alerted, CUSTOMER, "left_anti"), prior, cents)
        crossed = crossed.select(*CUSTOMER, F.struct(*alert).alias("_new"))
        sums = batch.groupBy(*CUSTOMER).agg(F.sum("cents").alias("_cents"))
        new = sums.join(prior, CUSTOMER, "left").join(crossed, CUSTOMER, "left")
        total = F.coalesce(F.col("prior_cents"), F.lit(0)) + F.col("_cents")
        table.write(new.select(*CUSTOMER, total.alias("total_cents"), *[F.coalesce(c, f"_new.{c}").alias(c) for c in alert]), batch_id)

    _run(t.writeStream.foreachBatch(apply), checkpoint)
    return table


def read_alerts(table: LatestRows) -> DataFrame:
    return table.read().filter(F.col("alert_line_no").isNotNull()).select(
        "country_code", "customer_id", "alert_line_no", "alert_extracted_at",
        _money_from_cents("alert_cents").alias("running_net_sales"),
    )


# On-time daily totals with finalisation ----------------------------------------------------

ON_TIME_SCHEMA = StructType([
    StructField("country_code", StringType()), StructField("day", DateType()),
    StructField("on_time_lines", LongType()), StructField("on_time_cents", LongType()),
    StructField("late_lines", LongType()), StructField("late_cents", LongType()),
    StructField("last_arrival", TimestampNTZType()),
])


def day_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, f"{root}/days", ["country_code", "day"], ON_TIME_SCHEMA)


def finalised_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose on-time total is final, with the ``batch_id`` that found it so."""
    table = LatestRows(spark, f"{root}/finalised", ["country_code", "day"], ON_TIME_SCHEMA)
    return table.changes()


def run_daily_net_sales_on_time(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    grace_days: int = 7,
) -> str:
    """Daily on-time and late net sales per market, finalising each day's on-time total.

    A line is on time when the date of its extraction is at most ``grace_days`` after its
    invoice date. The day totals are a streaming aggregation (combined map-side, state in
    the state store) whose changed rows are stored after each micro-batch. Lines arrive in
    extraction order, so once the latest extraction time seen has passed a day's deadline
    (invoice date + ``grace_days`` + 1) no on-time line for that day can still arrive, and
    the day is written to ``{root}/finalised`` under that batch. A day whose first line comes
    after its deadline is final at once, with an on-time total of 0.
    Late lines are written, line by line, to ``{root}/corrections``.
    """
    t = clean_transactions(lines).filter(F.col("transaction_date").isNotNull())
    late = F.to_date("extracted_at") > F.date_add("transaction_date", grace_days)
    tagged = t.select(
        "*", late.alias("late"), (F.coalesce(F.col("net_sales"), F.lit(0)) * 100).cast("long").alias("cents")
    )
    days = tagged.groupBy("country_code", F.col("transaction_date").alias("day")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("on_time_lines"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("cents"))), F.lit(0)).alias("on_time_cents"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("cents"))), F.lit(0)).alias("late_cents"),
        F.max("extracted_at").alias("last_arrival"),
    )
    table = day_table(spark, root)
    final = LatestRows(spark, f"{root}/finalised", ["country_code", "day"], ON_TIME_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        mark = table.changes().agg(F.max("last_arrival").alias("mark"))
        deadline = F.date_add("day", grace_days + 1).cast("timestamp_ntz")
        # One row, so it is sent to all tasks.
        passed = table.read().join(F.broadcast(mark), deadline <= F.col("mark"))
        final.write(passed.join(final.read(before=batch_id).select("country_code", "day"), ["country_code", "day"], "left_anti"), batch_id)

    _run(days.writeStream.outputMode("update").foreachBatch(apply), f"{checkpoint}/days")
    late_lines = tagged.filter(F.col("late")).select(
        "line_no", "country_code", "invoice_number", "transaction_date", "net_sales", "extracted_at"
    )
    _run(late_lines.writeStream.format("parquet").outputMode("append").option("path", f"{root}/corrections"),
         f"{checkpoint}/corrections")
    return root


def _money_from_cents(c: str):
    return (F.col(c).cast("decimal(20,0)") / 100).cast(MONEY)


def on_time_result(spark: SparkSession, root: str) -> DataFrame:
    """The day table in reporting units."""
    return day_table(spark, root).read().select(
        "country_code", "day", "on_time_lines", _money_from_cents("on_time_cents").alias("on_time_net_sales"),
        "late_lines", _money_from_cents("late_cents").alias("late_net_sales"),
    )
