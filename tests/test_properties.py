"""Checks of queries that have no exact SQL statement: against brute-force answers,
bounds, invariants and held-out quality."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paths import data_root
from sqlcheck import duck

from custlens.operators.quality import quality_report
from custlens.plans import contacts, estimates, markets, orders, rfm, sales
from custlens.sources.extracts import read_extract


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def exact_buyers(con):
    sql = """SELECT country_code, date_trunc('month', try_cast(transaction_date AS DATE))::DATE AS m,
                    count(DISTINCT substr(customer_reference, 3, 10))
             FROM customer_transactions
             WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_cast(transaction_date AS DATE) IS NOT NULL AND customer_reference IS NOT NULL
             GROUP BY ALL"""
    return {(a, b): c for a, b, c in con.execute(sql).fetchall()}


def test_approx_distinct_buyers_within_bound(spark, sf01):
    want = exact_buyers(duck(sf01))
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_buyers_by_month_query(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, exact in want.items():
        allowed = 5 if exact < 100 else 0.05 * exact
        assert abs(got[k] - exact) <= allowed, (k, got[k], exact)


def test_approx_frequent_customers_bounds(spark, sf01):
    tx = read_extract(spark, sf01, "customer_transactions").select(
        "country_code", F.substring("customer_reference", 3, 10).alias("customer_id")
    ).filter(F.col("customer_id").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in tx.groupBy("country_code", "customer_id").count().collect()}
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in estimates.approx_frequent_customers_query(spark, sf01).collect()}
    for k, c in counts.items():
        share = c / n
        if share >= 0.005:
            assert k in got
        if share < 0.004:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_approx_quantiles_rank_error(spark, sf01):
    life = sales.customer_lifetime_summary_query(spark, sf01).filter(F.col("invoice_lines") > 0)
    values = defaultdict(list)
    for m, v in life.select("country_code", "net_sales").collect():
        values[m].append(v)
    got = estimates.approx_monetary_quantiles_query(spark, sf01).collect()
    assert {r[0] for r in got} == set(values)
    for m, p, v in got:
        xs = sorted(values[m])
        n = len(xs)
        target = -(-int(p * n * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert ranks, (m, p, v)
        assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (m, p)


def test_sampled_estimate_is_close_on_whole_data(spark, sf01):
    est = {(r[0], r[1]): (r[5], r[6]) for r in estimates.sampled_net_sales_estimate_query(spark, sf01).collect()}
    con = duck(sf01)
    sales_total = {
        (a, b): float(c) for a, b, c in con.execute(
            """SELECT country_code, year(try_cast(transaction_date AS DATE)),
                      sum(coalesce(gross_amount - coalesce(tax1,0) - coalesce(tax2,0) - coalesce(tax3,0), 0))
               FROM customer_transactions
               WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_cast(transaction_date AS DATE) IS NOT NULL GROUP BY ALL""").fetchall()
    }
    big = [k for k in sales_total if abs(sales_total[k]) > 10000 and k in est]
    assert big
    within = sum(abs(est[k][0] - sales_total[k]) <= 4 * est[k][1] for k in big)
    assert within >= 0.9 * len(big)


def union_find_households(spark, data_dir):
    addr = read_extract(spark, data_dir, "customer_addresses")
    from custlens.functions.cleaning import normalize_customer_id

    rows = addr.select("country_code", normalize_customer_id("customer_id").alias("cid"), "phone").collect()
    emails = contacts.primary_email_selection_query(spark, data_dir).filter("email_valid").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    customers = {(m, c) for m, c, _ in rows if c is not None}
    for k in customers:
        parent[k] = k
    first = {}
    for m, c, phone in rows:
        if c is None or phone is None:
            continue
        key = (m, "p", phone)
        if key in first:
            union(first[key], (m, c))
        else:
            first[key] = (m, c)
    for r in emails:
        k = (r["country_code"], r["customer_id"])
        if k not in customers:
            continue
        key = (k[0], "e", r["email_address"].lower())
        if key in first:
            union(first[key], k)
        else:
            first[key] = k
    sizes = defaultdict(int)
    for k in customers:
        sizes[find(k)] += 1
    return {k: (find(k)[1], sizes[find(k)]) for k in customers}


def test_household_linking_matches_union_find(spark, sf01):
    want = union_find_households(spark, sf01)
    got = {(r[0], r[1]): (r[2], r[3]) for r in contacts.household_linking_query(spark, sf01).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_snapshot_history_matches_single_runs(spark, small):
    hist = rfm.rfm_snapshot_history_query(spark, small)
    assert hist.count() == 15 * rfm.rfm_scores_query(spark, small).count()
    from custlens.sources.extracts import read_extracts

    ex = read_extracts(spark, small, rfm.READS)
    for day in ("2019-07-01", "2026-01-01"):
        one = rfm.rfm_segments(ex, day, day).select(
            "country_code", "customer_id", "r_score", "f_score", "m_score", "mf_score", "customer_segment", "monetary")
        snap = hist.filter(F.col("snapshot_date") == day).drop("snapshot_date")
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, snap.collect()))


def test_segment_migration_matches_two_runs(spark, small):
    mig = rfm.segment_migration_query(spark, small)
    total = mig.agg(F.sum("customers")).collect()[0][0]
    assert total == rfm.rfm_scores_query(spark, small).count()
    assert mig.filter(F.col("changed") != (F.col("from_segment") != F.col("to_segment"))).count() == 0


def test_rows_that_differ_only_in_the_place_of_a_null_are_distinct(spark):
    rows = [("F01", "x", None), ("F01", None, "x"), ("F01", None, "x"), ("F01", None, None)]
    found = quality_report(spark.createDataFrame(rows, "country_code string, a string, b string"), ["a", "b", "c"]).collect()
    assert {tuple(r) for r in found} == {("F01", "a", 4, 3, 1, False), ("F01", "b", 4, 2, 1, False), ("F01", "c", 4, None, 1, True)}


def test_sales_reconciliation_difference_is_zero(spark, small):
    assert sales.sales_reconciliation_query(spark, small).filter("difference <> 0").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    from custlens.sources.extracts import Extracts, read_extracts

    ex = read_extracts(spark, small, orders.READS)
    shuffled = Extracts(**{k: (None if v is None else v.repartition(7, "line_no")) for k, v in vars(ex).items()})
    a = sorted(map(tuple, orders.customer_analysis(ex).collect()), key=repr)
    b = sorted(map(tuple, orders.customer_analysis(shuffled).collect()), key=repr)
    assert a == b


def test_multi_country_run_isolates_a_failed_market(spark, small, tmp_path):
    raw = markets.read_raw(spark, small)
    raw["customer_groups"] = raw["customer_groups"].filter(F.col("country_code") != "F02")
    out = {(r[0], r[1]): r for r in markets.run_markets(spark, raw, str(tmp_path / "run")).collect()}
    assert out[("F02", "rfm_analysis")]["status"] == "failed"
    assert out[("F02", "rfm_analysis")]["rows_out"] == 0
    assert out[("F02", "rfm_analysis")]["total_net_sales"] is None
    assert out[("F02", "customer_analysis")]["status"] == "ok"
    assert out[("F01", "rfm_analysis")]["status"] == "ok" and out[("F01", "rfm_analysis")]["rows_out"] > 0
    stored = spark.read.parquet(str(tmp_path / "run" / "rfm_analysis"))
    assert stored.filter("country_code = 'F02'").count() == 0
    again = markets.run_markets(spark, raw, str(tmp_path / "run"))
    assert again.count() == len(out)
    ca = spark.read.parquet(str(tmp_path / "run" / "customer_analysis"))
    assert ca.count() == ca.select("country_code", "customer_id", "order_id").distinct().count()


def test_multi_country_run_totals_match_flows(spark, small, tmp_path):
    run = markets.run_markets(spark, markets.read_raw(spark, small), str(tmp_path / "m"), mode="customer").collect()
    assert {r["flow"] for r in run} == {"customer_analysis"}
    table = orders.customer_analysis_query(spark, small)
    for r in run:
        if r["status"] == "ok":
            assert r["rows_out"] == table.filter(F.col("country_code") == r["country_code"]).count()


def test_multi_country_run_survives_a_failing_flow(spark, small, tmp_path):
    raw = markets.read_raw(spark, small)
    # A made-up defect: every preference value fails when the segmentation reads it.
    raw["email_preferences"] = raw["email_preferences"].withColumn("email_type", F.raise_error(F.lit("bad line")))
    out = {(r[0], r[1]): r for r in markets.run_markets(spark, raw, str(tmp_path / "run")).collect()}
    assert all(r["status"] == "failed" for (m, f), r in out.items() if f == "rfm_analysis")
    assert any(r["status"] == "ok" and r["rows_out"] > 0 for (m, f), r in out.items() if f == "customer_analysis")


def test_household_summary_adds_up(spark, sf01):
    summary = contacts.household_summary_query(spark, sf01)
    members = contacts.household_linking_query(spark, sf01)
    life = sales.customer_lifetime_summary_query(spark, sf01)
    assert summary.count() == members.select("country_code", "household_id").distinct().count()
    assert summary.agg(F.sum("members")).collect()[0][0] == members.count()
    assert summary.agg(F.sum("net_sales")).collect()[0][0] == life.agg(F.sum("net_sales")).collect()[0][0]
    sizes = {(r[0], r[1]): r[3] for r in members.collect()}
    for r in summary.collect():
        assert sizes[(r["country_code"], r["household_id"])] == r["members"]
