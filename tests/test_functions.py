"""Unit tests of the column expressions on small frames built here, odd values included."""

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from custlens import functions as fn
from custlens import rules
from custlens.functions.periods import as_date, half_year_starts


def col_values(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_customer_id(spark):
    got = col_values(spark, ["123", "456.0", "7890", "12345", None, "XX0000001234", "-12", "1.05", "0000000007"],
                     fn.normalize_customer_id)
    assert got == ["0000000123", "0000000456", "0000007890", "0000012345", None, "XX0000001234",
                   "-000000012", "0000001.05", "0000000007"]


def test_customer_id_from_reference(spark):
    refs = ["XX0000001234", "XX0000001234ZZ", "XX1234", None, "KD0000002498-01"]
    assert col_values(spark, refs, fn.customer_id_from_reference) == [
        "0000001234", "0000001234", "1234", None, "0000002498"]
    assert col_values(spark, ["XX1234"], lambda c: fn.customer_id_from_reference(c, pad_first=True)) == ["00XX1234"]


def test_valid_date(spark):
    texts = ["2020-02-29", "2021-02-29", "2019-02-30", "31.12.2020", "0000-00-00", "2020-1-1", None,
             "1985-13-01", "0000-01-01", "2024-06-30 "]
    got = col_values(spark, texts, fn.valid_date)
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None, None, None]


def test_salutation(spark):
    codes = ["1", "2", "3", "4", "5", "6", "7", "X", "0", "1.0", "02", "01.0", "x", "9", "0.0", None]
    assert col_values(spark, codes, fn.salutation_text) == [
        "Mr.", "Ms.", "Mr./Ms.", "Company", "Company Address", "Miss", "Family", "Diverse", "",
        "Mr.", "Ms.", "Mr.", "", "", "", ""]


def test_sources_and_channels(spark):
    sources = ["amazon123", "google456", "newsletter789", "social_media", "offline_store",
               "Google_OFFLINE", "amazon-social", "awin", None, ""]
    names = col_values(spark, sources, fn.source_name)
    assert names == ["Amazon", "Google", "Newsletter", "Social Media", "Offline", "Offline",
                     "Social Media", "", "", ""]
    chans = col_values(spark, names, fn.channel_type)
    assert chans == ["Online", "Online", "Online", "Online", "Offline", "Offline", "Online", "", "", ""]


def test_age_groups(spark):
    as_of = as_date("2024-06-30")
    births = [dt.date(y, 1, 1) for y in (2000, 1990, 1980, 1970, 1960)] + [None]
    got = col_values(spark, births, lambda c: fn.age_group(c, as_of), "v date")
    assert got == ["19-30", "31-50", "31-50", "51-65", "51-65", "Unknown"]


def test_age_band_edges_and_leap_day(spark):
    def age(birth, on):
        return col_values(spark, [birth], lambda c: fn.age_from_birth(c, as_date(on)), "v date")[0]

    assert age(dt.date(2004, 2, 29), "2023-02-28") == 18
    assert age(dt.date(2004, 2, 29), "2023-03-01") == 19
    assert age(dt.date(2031, 5, 5), "2026-01-01") < 0
    as_of = as_date("2024-06-30")
    births = [dt.date(2024 - a, 6, 30) for a in (18, 19, 30, 31, 50, 51, 65, 66)] + [dt.date(2031, 5, 5)]
    got = col_values(spark, births, lambda c: fn.age_group(c, as_of), "v date")
    assert got == ["0-18", "19-30", "19-30", "31-50", "31-50", "51-65", "51-65", "65+", "0-18"]


def test_net_sales(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), Decimal("19"), Decimal("0"), Decimal("0")),
         (Decimal("200"), Decimal("38"), Decimal("0"), Decimal("0")),
         (Decimal("300"), Decimal("57"), Decimal("0"), Decimal("0")),
         (Decimal("100"), None, None, None),
         (None, Decimal("1"), None, None),
         (Decimal("-119"), Decimal("-19"), Decimal("0"), Decimal("0"))],
        "gross_amount decimal(18,2), tax1 decimal(18,2), tax2 decimal(18,2), tax3 decimal(18,2)",
    )
    got = [r[0] for r in df.select(fn.net_sales()).collect()]
    assert got == [Decimal("81.00"), Decimal("162.00"), Decimal("243.00"), Decimal("100.00"), None, Decimal("-100.00")]


def test_country_label(spark):
    assert col_values(spark, ["F01", "F02", "F03", "F04", "F05"], fn.country_label) == ["DE", "FR", "AT", "CH", "F05"]


def test_half_year_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    got = df.select(fn.five_start(F.col("d")), fn.two_start(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2019, 1, 1), dt.date(2022, 1, 1)), (dt.date(2019, 7, 1), dt.date(2022, 7, 1))]
    assert len(half_year_starts("2019-01-01", "2026-01-01")) == 15


def test_weighted_half_even(spark):
    df = spark.createDataFrame([(1, 0), (3, 0), (5, 0), (1, 1)], "o long, r long")
    assert [r[0] for r in df.select(fn.weighted("o", "r")).collect()] == [0, 2, 2, 2]


def test_score_edges(spark):
    money = [99, 100, 199, 200, 499, 500, 999, 1000, -5]
    assert col_values(spark, money, lambda c: fn.bin_score(c, rules.MONETARY_BINS), "v long") == [1, 2, 2, 3, 3, 4, 4, 5, 1]
    orders = [1, 2, 3, 4, 6, 7, 15, 16, 0]
    assert col_values(spark, orders, lambda c: fn.bin_score(c, rules.FREQUENCY_BINS), "v long") == [1, 2, 2, 3, 3, 4, 4, 5, 1]
    days = [30, 31, 90, 91, 180, 181, 365, 366, 9999, 0]
    assert col_values(spark, days, lambda c: fn.bin_score(c, rules.RECENCY_BINS), "v long") == [5, 4, 4, 3, 3, 2, 2, 1, 1, 5]


def test_mf_score_half_even(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (1, 1), (5, 5)], "m int, f int")
    assert [r[0] for r in pairs.select(fn.mf_score("m", "f")).collect()] == [2, 2, 4, 4, 1, 5]


def test_segment_grid(spark):
    expected = {
        5: ["03-Nicht zu verlieren", "02-Treue Kunden", "02-Treue Kunden", "01-Champions", "01-Champions"],
        4: ["06-Gefährdete Kunden", "02-Treue Kunden", "02-Treue Kunden", "01-Champions", "01-Champions"],
        3: ["06-Gefährdete Kunden", "05-Brauchen Aufmerksamkeit", "04-Potenziell loyale Kunden",
            "04-Potenziell loyale Kunden", "04-Potenziell loyale Kunden"],
        2: ["11-Schlafende Kunden", "10-Abwandernde Kunden", "04-Potenziell loyale Kunden",
            "04-Potenziell loyale Kunden", "04-Potenziell loyale Kunden"],
        1: ["12-Verlorene Kunden", "09-Vielversprechende Kunden", "09-Vielversprechende Kunden",
            "08-Reaktivierte Kunden", "08-Reaktivierte Kunden"],
    }
    cells = [(mf, r, Decimal("1.00")) for mf in range(1, 6) for r in range(1, 6)]
    cells += [(5, 5, Decimal("0.00")), (None, 3, Decimal("5.00"))]
    df = spark.createDataFrame(cells, "mf int, r int, m decimal(18,2)")
    got = [row[0] for row in df.select(fn.rfm_segment("mf", "r", "m")).collect()]
    want = [expected[mf][r - 1] for mf in range(1, 6) for r in range(1, 6)] + ["13-Interessenten", "Unknown"]
    assert got == want


def test_simple_segments_all_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = [row[0] for row in df.select(fn.simple_segment("r", "f", "m")).collect()]
    counts = {k: got.count(k) for k in set(got)}
    assert counts == {"Champions": 8, "Loyal Customers": 19, "Potential Loyalists": 53,
                      "New Customers": 15, "At Risk": 15, "Lost Customers": 15}
    five = spark.createDataFrame([(5, 5, 5), (4, 4, 4), (3, 3, 3), (2, 2, 2), (1, 1, 1), (None, 1, 1)], "r int, f int, m int")
    assert [r[0] for r in five.select(fn.simple_segment("r", "f", "m")).collect()] == [
        "Champions", "Champions", "Loyal Customers", "Potential Loyalists", "Lost Customers", "Unknown"]


def test_email_validity(spark):
    # Made-up addresses for the test.
    emails = ["a@b.c", "a@@b.c", "@b.c", "a@b", "a@.c", "a@b.", "a b@c.d", None, "x.y@example.com", "a@b..c"]
    assert col_values(spark, emails, fn.email_is_valid) == [True, False, False, False, False, False, False, False, True, True]


def test_null_to_empty(spark):
    assert col_values(spark, [None, "", " a "], fn.null_to_empty) == ["", "", " a "]
