"""Both flows from the records of CSV files; all records are made up for the tests."""

import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlens.plans import orders
from custlens.plans.markets import run_markets_from_csv
from custlens.plans.pseudonyms import pseudonymised
from custlens.sources import csv_records

ADDRESSES = "customer_id;salutation;title;first_name;last_name;source;postal_code;city;marketing_consent;phone;registration_date;birth_date"
FILES = {
    ("F01", "customer_addresses", "a0"): [ADDRESSES, '1;1;;"Jo ""J""";"Doe; & \n Co";web;"NA";Köln;Y;;2020-01-01', "2;2;; NA;None;web;;Graz;N;;;;surplus"],
    ("F01", "customer_addresses", "a1"): ["city;extra;" + ADDRESSES.replace(";city", ""), "Bern;x;3;1;;A;B;web;1;Y;;;"],
    ("F01", "customer_transactions", "t"): [
        "invoice_number;order_number;customer_reference;transaction_date;gross_amount;tax1;tax2;tax3", "i1;o1;000000000199;2023-01-05;12.50;2.50;0;",
    ],
    ("F01", "customer_emails", "e"): ["customer_id;email_address;is_primary"],
    ("F01", "advertising_data", "d"): ["customer_id;advertising_date;media_code", "1;2023-01-01;M1"],
    ("F01", "email_preferences", "p"): ["customer_id;email_type"],
    ("F01", "customer_groups", "g"): ["customer_id;customer_group", "1;A"],
    ("F02", "customer_addresses", "a0"): [ADDRESSES.replace("phone;", ""), "1;1;;X;Y;web;1;Z;Y;;"],
}


@pytest.fixture(scope="module")
def records(spark):
    lines = [(*file, record.encode("cp850")) for file, rows in FILES.items() for record in rows]
    rows = [(i, *line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, country_code string, extract string, file_name string, record binary").repartition(4)


def test_fields_by_name(records):
    headers = csv_records.file_headers(records)
    rows = csv_records.extract_from_records(records, headers, "customer_addresses").filter("country_code = 'F01'").orderBy("line_no").collect()
    assert [r["customer_id"] for r in rows] == ["1", "2", "3"]
    assert (rows[0]["first_name"], rows[0]["last_name"], rows[0]["postal_code"], rows[0]["city"]) == ('Jo "J"', "Doe; & \n Co", None, "Köln")
    assert (rows[1]["first_name"], rows[1]["last_name"], rows[1]["birth_date"]) == (" NA", None, None)
    assert (rows[2]["city"], rows[2]["postal_code"]) == ("Bern", "1")
    lines = csv_records.extract_from_records(records, headers, "customer_transactions").first()
    assert (lines["gross_amount"], lines["tax3"], lines["extracted_at"]) == (Decimal("12.50"), None, None)


def test_missing_inputs_name_the_fault(records):
    faults = csv_records.missing_inputs(csv_records.file_headers(records), orders.NEEDS)
    assert faults["F01"] is None
    assert "customer_addresses lacks phone" in faults["F02"] and "no file of customer_emails" in faults["F02"]


def test_flows_run_for_complete_markets(spark, records, tmp_path):
    got = {(r["country_code"], r["flow"]): r for r in run_markets_from_csv(spark, records, str(tmp_path)).collect()}
    assert {k: r["status"] for k, r in got.items()} == {
        ("F01", "customer_analysis"): "ok", ("F01", "rfm_analysis"): "ok", ("F02", "customer_analysis"): "failed", ("F02", "rfm_analysis"): "failed",
    }
    assert got["F01", "customer_analysis"]["rows_out"] == 3
    written = b"".join(f.read_bytes() for f in (tmp_path / "customer_analysis" / "country_code=F01").glob("*.csv"))
    assert written.startswith(b"customer_id;") and "Köln".encode("cp850") in written


def test_pseudonymised_lines(spark):
    rows = spark.createDataFrame(
        [(1, "F01", "7", "Ann", "1980-02-30"), (2, "F01", "0000000007.0", "Ann", "1980-02-03"), (3, "F02", "7", "Bo", None), (4, "F01", None, "Cy", None)],
        "line_no long, country_code string, customer_id string, first_name string, birth_date string",
    )
    one, same, other, none = pseudonymised(rows, "customer_addresses", "s").orderBy("line_no").collect()
    assert one["customer_key"] == same["customer_key"] != other["customer_key"] and none["customer_key"] is None
    assert (one["birth_year"], same["birth_year"]) == (None, 1980)
    assert set(one.asDict()) == {"customer_key", "birth_year", "line_no", "country_code"}
    hidden = pseudonymised(rows, "customer_addresses", "a secret made up for this test")
    plan = hidden._jdf.queryExecution().toString().lower()
    assert "made up for" not in plan and b"made up for".hex() not in plan
    assert one["customer_key"] == hmac.digest(b"s", b"F01|0000000007", "sha256").hex()
    assert pseudonymised(rows, "customer_addresses", "t").filter(F.col("line_no") == 1).first()["customer_key"] != one["customer_key"]
