"""Scores and segments at many dates. Customers and invoices are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlens.plans import rfm
from custlens.schemas import EXTRACT_SCHEMAS
from custlens.sources.extracts import Extracts


def frame(spark, table, rows):
    schema = EXTRACT_SCHEMAS[table]
    return spark.createDataFrame([tuple({"line_no": i, "country_code": "F01", **r}.get(c) for c in schema.names) for i, r in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def extracts(spark):
    lines = [
        (1, "A", "2015-03-01", 100), (1, "A", "2019-07-01", 50), (1, "A", "2021-12-31", 25), (1, "B", "2020-01-01", 400),
        (1, None, "2020-01-02", 7), (1, "B", "2020-01-01", -300), (2, "C", "2022-02-28", 900), (2, "D", "2022-02-30", 5), (4, "E", "2020-01-01", 5),
    ]  # Customer 3 bought nothing; customer 4 has no address.
    transactions = [
        {"customer_reference": f"FL{c:010}", "order_number": o, "transaction_date": d, "gross_amount": Decimal(g)} for c, o, d, g in lines
    ]
    return Extracts(
        customer_addresses=frame(spark, "customer_addresses", [{"customer_id": c} for c in ("1", "1", "0000000002", "3", None)]),
        customer_transactions=frame(spark, "customer_transactions", transactions),
        email_preferences=frame(spark, "email_preferences", []),
    )


@pytest.mark.parametrize("months", [range(1), range(0, 90, 18), range(0, 90, 3)])
def test_snapshots_equal_the_metrics_at_each_date(extracts, months):
    days = [dt.date(2015 + m // 12, m % 12 + 1, 1) for m in months]
    days = [*days, dt.date(2020, 1, 2), dt.date(2022, 2, 28)]
    found = rfm.snapshot_metrics(extracts, days).select("country_code", "customer_id", F.inline("history")).collect()
    columns = [c for c in rfm.METRIC_COLUMNS if c not in ("email_type", "registration_date")]
    checked = days if len(days) < 10 else days[::9]
    assert len(found) == 3 * len(days)
    for day in checked:
        expected = {tuple(r) for r in rfm.customer_metrics(extracts, day).select(columns).collect()}
        assert {tuple(r[c] for c in columns) for r in found if r["_snapshot"] == day} == expected


def test_nothing_is_shuffled_once_for_each_snapshot(extracts):
    """Rows are copied to the snapshots only after the last shuffle of customers and invoices."""
    days = ["2019-01-01", "2019-07-01", "2020-01-01"]
    plan = rfm.snapshot_segments(extracts, days)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan[plan.index("Exchange") :]


def test_segment_changes_pair_neighbouring_snapshots(extracts):
    days = ["2019-01-01", "2020-01-02", "2022-02-28"]
    segments = {(r["customer_id"], str(r["snapshot_date"])): r["customer_segment"] for r in rfm.snapshot_segments(extracts, days).collect()}
    changes = rfm.segment_changes(rfm.snapshot_metrics(extracts, days)).collect()
    assert len(changes) == 6 and any(r["from_segment"] != r["to_segment"] for r in changes)
    for r in changes:
        day = str(r["snapshot_date"])
        assert r["to_segment"] == segments[r["customer_id"], day]
        assert r["from_segment"] == segments[r["customer_id"], days[days.index(day) - 1]]
