"""Keep a stored customer-by-order sales table current as invoice batches arrive.

The invoice stream is aggregated to (customer, order) groups in the state store; each
micro-batch emits the new absolute totals of the groups its lines changed. Those rows,
joined with the customers' static profile and last advertising, are stored under the number
of the batch. A reader sees the last row of each (customer, order), and the no-invoice
placeholder row of those customers only who have no invoice yet. A retried micro-batch
writes the same rows again, so restarts neither lose nor repeat invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import rules
from custlens.operators.cleaning import clean_addresses, clean_advertising, clean_transactions
from custlens.operators.customers import KEY, address_profile, last_advertising
from custlens.plans.orders import (
    OUTPUT_COLUMNS,
    customers_with_advertising,
    order_rows,
    order_totals,
    placeholder_rows,
)
from custlens.session import stored
from custlens.sources.extracts import Extracts
from custlens.streaming.jobs import _run
from custlens.streaming.tables import LatestRows

_LINES = "_invoice_lines"


def stored_customers(ex: Extracts, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The customers' profile and last advertising, stored so that every micro-batch joins
    them without aggregating the address and advertising extracts again."""
    profile = address_profile(clean_addresses(ex.table("customer_addresses"), as_of))
    advertising = last_advertising(clean_advertising(ex.table("advertising_contacts")))
    return stored(customers_with_advertising(profile, advertising), "customers")


def run_sales_table_upsert(
    spark: SparkSession, customers: DataFrame, lines: DataFrame, table_path: str, checkpoint: str
) -> LatestRows:
    """Build the stored table once from ``stored_customers``, then merge every micro-batch of
    invoice lines into it by customer and order. Runs over the same address and advertising
    extracts can share the customers."""
    initial = placeholder_rows(customers).withColumn(_LINES, F.lit(0).cast("long")).select(*OUTPUT_COLUMNS, _LINES)
    table = LatestRows(spark, table_path, [*KEY, "order_id"], initial.schema)
    if table.changes().isEmpty():
        table.write(initial, -1)  # before the first micro-batch, which has number 0

    groups = order_totals(clean_transactions(lines, pad_first=True))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = order_rows(batch, customers, carry=("invoice_lines",)).withColumnRenamed("invoice_lines", _LINES)
        table.write(rows, batch_id)

    _run(groups.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table


def stored_sales_table(table: LatestRows) -> DataFrame:
    """One row per customer and order, and one per customer without an invoice."""
    # An order never loses its invoice lines again, so only orders have older rows to pass
    # over, and any row of an order tells that its customer has an invoice.
    has_invoice = F.col(_LINES) > 0
    waiting = table.changes().filter(~has_invoice)
    buyers = table.changes().filter(has_invoice).select(*KEY).distinct()
    waiting = waiting.join(buyers, KEY, "left_anti")
    return table.read(where=has_invoice).select(*OUTPUT_COLUMNS).unionByName(waiting.select(*OUTPUT_COLUMNS))
