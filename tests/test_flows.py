"""The sales-table and segmentation flows on small extracts built here, with odd rows:
period boundaries, fan-out, orderless invoices, orphan invoices, ids shared across
markets, refunds and null values."""

import datetime as dt
from decimal import Decimal

import pytest

from custlens.plans import orders, rfm
from custlens.schemas import EXTRACT_SCHEMAS
from custlens.sources.extracts import Extracts

D = Decimal


def frame(spark, table, rows):
    schema = EXTRACT_SCHEMAS[table]
    full = []
    for i, r in enumerate(rows, start=1):
        row = {f.name: None for f in schema.fields}
        row["line_no"] = i
        row.update(r)
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def tx(ref, date, gross, order="AU1", market="F01", tax1=D("0"), extracted="2024-01-02 03:00:00"):
    return {
        "country_code": market, "invoice_number": f"RG{ref}{date}{gross}", "order_number": order,
        "customer_reference": ref, "transaction_date": date, "gross_amount": gross, "tax1": tax1,
        "extracted_at": dt.datetime.fromisoformat(extracted),
    }


@pytest.fixture()
def small_extracts(spark):
    # Made-up customers and invoices for the test.
    addresses = frame(spark, "customer_addresses", [
        {"country_code": "F01", "customer_id": "1", "salutation": "02", "first_name": None, "last_name": "A",
         "city": "Köln", "source": "Google_OFFLINE", "registration_date": "2020-01-01", "birth_date": "1990-05-05"},
        {"country_code": "F01", "customer_id": "0000000001", "salutation": "1", "first_name": "Ann", "last_name": "B",
         "city": "Bonn", "registration_date": "2019-02-30", "birth_date": None},
        {"country_code": "F01", "customer_id": "2.0", "salutation": None, "last_name": "C"},
        {"country_code": "F02", "customer_id": "1", "salutation": "X", "last_name": "D"},
        {"country_code": "F01", "customer_id": "3", "last_name": "E"},
    ])
    transactions = frame(spark, "customer_transactions", [
        tx("KD0000000001", "2024-01-01", D("100.00"), "AU1", tax1=D("19.00")),
        tx("KD0000000001", "2024-01-05", D("-20.00"), "AU1"),
        tx("KD0000000001", "2023-12-31", D("50.00"), None),
        tx("KD1", "2024-02-01", D("10.00"), "AU2"),
        tx("KD0000000001", "2024-03-01", D("30.00"), "AU9", market="F02"),
        tx("KD0000000099", "2024-03-01", D("500.00"), "AU3"),
        tx("KD0000000002", "2021-02-29", D("5.00"), "AU4"),
        tx("KD0000000002", "2024-06-30", None, "AU5"),
    ])
    emails = frame(spark, "customer_emails", [
        {"country_code": "F01", "customer_id": "1", "email_address": "a@example.com", "is_primary": "Y"},
        {"country_code": "F01", "customer_id": "0000000001", "email_address": "b@example.com", "is_primary": "N"},
    ])
    advertising = frame(spark, "advertising_contacts", [
        {"country_code": "F01", "customer_id": "1", "advertising_date": "2023-06-10", "media_code": "tv"},
        {"country_code": "F01", "customer_id": "1", "advertising_date": "2023-01-05", "media_code": "mail"},
        {"country_code": "F01", "customer_id": "1", "advertising_date": "2023-03-01", "media_code": None},
    ])
    return Extracts(customer_addresses=addresses, customer_transactions=transactions,
                    customer_emails=emails, advertising_contacts=advertising)


def by_key(df):
    return {(r["country_code"], r["customer_id"], r["order_id"]): r for r in df.collect()}


def test_sales_table_rows(small_extracts):
    rows = by_key(orders.customer_analysis(small_extracts, as_of="2024-06-30"))
    assert set(rows) == {
        ("F01", "0000000001", "AU1"), ("F01", "0000000001", None),
        ("F01", "0000000002", "AU4"), ("F01", "0000000002", "AU5"),
        ("F01", "0000000003", None), ("F02", "0000000001", "AU9"),
    }
    au1 = rows[("F01", "0000000001", "AU1")]
    assert au1["total_net_sales"] == D("61.00")
    assert au1["order_date"] == dt.date(2024, 1, 1)
    assert au1["salutation"] == "Ms." and au1["first_name"] == "Ann" and au1["city"] == "Köln"
    assert au1["source_name"] == "Offline" and au1["channel_type"] == "Offline"
    assert au1["registration_date"] == dt.date(2020, 1, 1)
    assert au1["last_advertising_date"] == dt.date(2023, 6, 10) and au1["last_advertising_media"] == "mail"
    orderless = rows[("F01", "0000000001", None)]
    assert orderless["total_net_sales"] == D("50.00") and orderless["order_date"] is None
    assert orderless["last_advertising_date"] is None
    assert rows[("F01", "0000000003", None)]["total_net_sales"] == D("0.00")
    # The unpadded reference KD1 is zero-filled before the cut and names no customer.
    assert not any(k[1].endswith("KD1") for k in rows)
    assert rows[("F01", "0000000002", "AU4")]["order_date"] is None
    assert rows[("F01", "0000000002", "AU5")]["total_net_sales"] == D("0.00")
    assert rows[("F02", "0000000001", "AU9")]["total_net_sales"] == D("30.00")
    assert rows[("F02", "0000000001", "AU9")]["country"] == "FR"


def test_sales_table_fanout(small_extracts):
    plain = by_key(orders.customer_analysis(small_extracts, as_of="2024-06-30"))
    fan = by_key(orders.customer_analysis(small_extracts, as_of="2024-06-30", email_fanout=True))
    assert set(fan) == set(plain)
    # Two address lines and two email lines: every invoice counts four times.
    assert fan[("F01", "0000000001", "AU1")]["total_net_sales"] == 4 * plain[("F01", "0000000001", "AU1")]["total_net_sales"]
    assert fan[("F02", "0000000001", "AU9")]["total_net_sales"] == plain[("F02", "0000000001", "AU9")]["total_net_sales"]


def rfm_rows(ex, **kw):
    ex = Extracts(customer_addresses=ex.customer_addresses, customer_transactions=ex.customer_transactions,
                  email_preferences=ex.email_preferences, customer_groups=ex.customer_groups)
    return {(r["country_code"], r["customer_id"]): r for r in rfm.rfm_segments(ex, **kw).collect()}


@pytest.fixture()
def period_extracts(spark):
    # Made-up invoices on the period edges of as_of 2024-06-30: five_start 2019-01-01,
    # two_start 2022-01-01.
    addresses = frame(spark, "customer_addresses", [
        {"country_code": "F01", "customer_id": c, "last_name": c} for c in ("1", "2", "3", "4")
    ])
    transactions = frame(spark, "customer_transactions", [
        tx("KD0000000001", "2022-01-01", D("100.00"), "A"),
        tx("KD0000000001", "2019-01-01", D("60.00"), "B"),
        tx("KD0000000001", "2024-06-30", D("7.00"), "C"),
        tx("KD0000000001", "2018-12-31", D("1.00"), "D"),
        tx("KD0000000002", "2021-12-20", D("40.00"), "E"),
        tx("KD0000000002", "2022-02-01", D("40.00"), "E"),
        tx("KD0000000003", "2024-01-01", D("80.00"), "F"),
        tx("KD0000000003", "2024-01-05", D("-80.00"), "F"),
        tx("KD0000000004", "2024-07-01", D("999.00"), "G"),
    ])
    prefs = frame(spark, "email_preferences", [
        {"country_code": "F01", "customer_id": "1", "email_type": None},
        {"country_code": "F01", "customer_id": "1", "email_type": "newsletter"},
    ])
    groups = frame(spark, "customer_groups", [
        {"country_code": "F01", "customer_id": "2", "customer_group": None},
        {"country_code": "F01", "customer_id": "2", "customer_group": "Stammkunde"},
    ])
    return Extracts(customer_addresses=addresses, customer_transactions=transactions,
                    email_preferences=prefs, customer_groups=groups)


def test_rfm_periods_and_segments(period_extracts):
    rows = rfm_rows(period_extracts, as_of="2024-06-30")
    one = rows[("F01", "0000000001")]
    assert (one["frequency"], one["monetary"]) == (4, D("168.00"))
    assert (one["freq_3to5_years"], one["monetary_3to5_years"]) == (1, D("60.00"))
    assert (one["freq_last_2_years"], one["monetary_last_2_years"]) == (1, D("100.00"))
    assert one["recency"] == dt.date(2024, 6, 30) and one["recency_days"] == 0
    assert one["freq_5_years"] == 2 and one["monetary_5_years"] == D("130")
    assert (one["m_score"], one["f_score"], one["r_score"], one["mf_score"]) == (2, 2, 5, 2)
    assert one["customer_segment"] == "04-Potenziell loyale Kunden" and one["email_type"] == "newsletter"
    two = rows[("F01", "0000000002")]
    assert (two["freq_3to5_years"], two["freq_last_2_years"], two["frequency"]) == (1, 1, 1)
    assert two["customer_group"] is None
    three = rows[("F01", "0000000003")]
    assert three["monetary"] == D("0.00") and three["customer_segment"] == "13-Interessenten"
    four = rows[("F01", "0000000004")]
    assert four["frequency"] == 0 and four["recency_days"] == 9999 and four["customer_segment"] == "13-Interessenten"


def test_rfm_as_written_cuts_at_two_start(period_extracts):
    ex = Extracts(**{k: v for k, v in vars(period_extracts).items()})
    rows = {(r["country_code"], r["customer_id"]): r
            for r in rfm.rfm_segments_as_written(ex, as_of="2024-06-30").collect()}
    one = rows[("F01", "0000000001")]
    # Only the invoice dated exactly two_start is recent; the preference lines double money.
    assert (one["freq_last_2_years"], one["monetary_last_2_years"]) == (1, D("200.00"))
    assert one["frequency"] == 3 and one["monetary"] == D("322.00")
    assert one["r_score"] == 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("fanout", [False, True])
def test_fused_sales_table_equals_stepwise(spark, dataset, fanout):
    import os

    from paths import data_root
    from stepwise import sales_table_stepwise
    from custlens.sources.extracts import read_extracts

    ex = read_extracts(spark, os.path.join(data_root(), dataset), orders.READS)
    fused = orders.customer_analysis(ex, email_fanout=fanout)
    steps = sales_table_stepwise(ex, fanout=fanout)
    assert fused.columns == steps.columns
    a = sorted(map(tuple, fused.collect()), key=repr)
    b = sorted(map(tuple, steps.collect()), key=repr)
    assert a == b


def test_stepwise_on_small_extracts(small_extracts):
    from stepwise import sales_table_stepwise

    fused = orders.customer_analysis(small_extracts, as_of="2024-06-30", email_fanout=True)
    steps = sales_table_stepwise(small_extracts, as_of="2024-06-30", fanout=True)
    assert sorted(map(tuple, fused.collect()), key=repr) == sorted(map(tuple, steps.collect()), key=repr)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_fused_segmentation_equals_stepwise(spark, dataset):
    import os

    from paths import data_root
    from custlens.functions.periods import as_date, two_start
    from stepwise import rfm_segments_stepwise
    from custlens.sources.extracts import read_extracts

    ex = read_extracts(spark, os.path.join(data_root(), dataset), rfm.READS)
    cases = [
        (rfm.rfm_segments(ex), rfm_segments_stepwise(ex, fanout=False)),
        (rfm.rfm_segments_as_written(ex),
         rfm_segments_stepwise(ex, cutoff=two_start(as_date("2026-01-01")), fanout=True)),
    ]
    for fused, steps in cases:
        assert sorted(map(tuple, fused.collect()), key=repr) == sorted(map(tuple, steps.collect()), key=repr)


def test_segmentation_stepwise_on_period_edges(period_extracts):
    from stepwise import rfm_segments_stepwise

    fused = rfm.rfm_segments(period_extracts, as_of="2024-06-30")
    steps = rfm_segments_stepwise(period_extracts, as_of="2024-06-30", fanout=False)
    assert sorted(map(tuple, fused.collect()), key=repr) == sorted(map(tuple, steps.collect()), key=repr)
