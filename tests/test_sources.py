"""Reading the CSV export and writing market-partitioned outputs."""

import os

import pytest
from pyspark.sql import functions as F
from custlens.sources.extracts import read_extract
from custlens.streaming.jobs import extract_stream
from paths import data_root
from custlens.plans import orders
from custlens.sources import csv as csv_io
from custlens.sources.extracts import MissingColumnsError, read_extracts
from custlens.sources.sinks import read_partitioned, write_partitioned


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode("cp850"))


def test_csv_extract_dialect(spark, tmp_path):
    root = str(tmp_path)
    # Made-up address lines; the columns come in another order than declared, plus one extra.
    write_file(
        os.path.join(root, "F01", "customer_addresses.csv"),
        "extra;customer_id;salutation;title;first_name;last_name;source;postal_code;city;"
        "marketing_consent;phone;registration_date;birth_date\n"
        'x;007;1;;"Anna";"a;b";google;01234;Köln;Y;NA;2020-01-01;2019-02-30\n'
        'y;8;2;;"Jo ""J"" Doe";B;;0007;Graz;N;;2020-02-03;\n',
    )
    df = csv_io.read_csv_extract(spark, root, "customer_addresses", ["F01"]).orderBy("line_no")
    rows = df.collect()
    assert [r["customer_id"] for r in rows] == ["007", "8"]
    assert rows[0]["city"] == "Köln" and rows[0]["last_name"] == "a;b"
    assert rows[0]["phone"] is None
    assert rows[1]["first_name"] == 'Jo "J" Doe' and rows[1]["postal_code"] == "0007"
    assert rows[0]["country_code"] == "F01"
    assert rows[0]["line_no"] < rows[1]["line_no"]


def test_csv_missing_column_raises(spark, tmp_path):
    root = str(tmp_path)
    write_file(os.path.join(root, "F01", "email_preferences.csv"), "customer_id\n1\n")
    with pytest.raises(MissingColumnsError):
        csv_io.read_csv_extract(spark, root, "email_preferences", ["F01"])


def test_csv_sink_round_trip_and_encoding(spark, tmp_path):
    df = spark.createDataFrame(
        [("F01", "1", "06-Gefährdete Kunden", ""), ("F02", "2", None, "x")],
        "country_code string, customer_id string, segment string, note string",
    )
    path = str(tmp_path / "out")
    write_partitioned(df, path, fmt="csv")
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(path, "country_code=F01")) for f in fs
             if f.endswith(".csv")]
    raw = b"".join(open(f, "rb").read() for f in files)
    assert "Gefährdete".encode("cp850") in raw and b"\x84" in raw
    back = read_partitioned(spark, path, "csv").orderBy("customer_id").collect()
    assert back[0]["segment"] == "06-Gefährdete Kunden"


def test_csv_sink_refuses_unencodable_text(spark, tmp_path):
    df = spark.createDataFrame([("F01", "price in €")], "country_code string, note string")
    with pytest.raises(Exception):
        write_partitioned(df, str(tmp_path / "bad"), fmt="csv")


def test_partitioned_write_replaces_only_its_markets(spark, tmp_path, sf_small):
    path = str(tmp_path / "sales")
    ex = read_extracts(spark, sf_small, orders.READS)
    orders.run_customer_analysis(spark, ex, path)
    before = read_partitioned(spark, path).groupBy("country_code").count().collect()
    one = ex.for_markets(["F01"])
    orders.run_customer_analysis(spark, one, path)
    after = read_partitioned(spark, path).groupBy("country_code").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_run_reports_quality_and_summary(spark, tmp_path, sf_small):
    ex = read_extracts(spark, sf_small, orders.READS)
    run = orders.run_customer_analysis(spark, ex, str(tmp_path / "s"))
    q = run.quality.filter("column_name = 'customer_id'").collect()
    assert q and all(r["null_count"] == 0 and r["duplicate_rows"] == 0 for r in q)
    s = {r["country_code"]: r for r in run.summary.collect()}
    total = run.table.groupBy("country_code").agg(F.sum("total_net_sales").alias("t")).collect()
    for r in total:
        assert s[r["country_code"]]["total_net_sales"] == r["t"]


def test_output_without_rows_and_numeric_market_names(spark, tmp_path):
    rows = spark.createDataFrame([("01", "a")], "country_code string, customer_id string")
    write_partitioned(rows, str(tmp_path / "one"))
    assert read_partitioned(spark, str(tmp_path / "one"), schema=rows.schema).first()["country_code"] == "01"
    write_partitioned(rows.limit(0), str(tmp_path / "none"))
    assert read_partitioned(spark, str(tmp_path / "none"), schema=rows.schema).count() == 0


def test_late_file_with_an_old_time_is_read(spark, tmp_path):
    lines = read_extract(spark, os.path.join(data_root(), "sf0.001"), "advertising_contacts").limit(5)
    for name in ("a", "b"):
        lines.coalesce(1).write.parquet(str(tmp_path / "in" / name))
    for old in (tmp_path / "in" / "b").glob("*.parquet"):
        os.utime(old, (1_600_000_000, 1_600_000_000))
    stream = extract_stream(spark, str(tmp_path / "in"), "advertising_contacts", max_files_per_trigger=1)
    run = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
    run.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_part_files_with_another_column_order_fail(spark, tmp_path):
    # Made-up customer groups in two part files.
    folder = os.path.join(str(tmp_path), "customer_groups", "customer_groups_F01.csv")
    write_file(os.path.join(folder, "1.csv"), "customer_id;customer_group\n1;A\n")
    write_file(os.path.join(folder, "2.csv"), "customer_id;customer_group\n2;B\n")
    assert csv_io.read_csv_extract(spark, str(tmp_path), "customer_groups", ["F01"], needed=["customer_id"]).count() == 2
    write_file(os.path.join(folder, "3.csv"), "customer_group;customer_id\nC;3\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_io.read_csv_extract(spark, str(tmp_path), "customer_groups", ["F01"], needed=["customer_id"]).collect()


def test_the_sales_table_is_written_in_parts_by_size(spark, sf_small, tmp_path, monkeypatch):
    plans = []

    def write(df, path, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write_partitioned(df, path, **options)

    monkeypatch.setattr(orders, "write_partitioned", write)
    orders.run_customer_analysis(spark, read_extracts(spark, sf_small, orders.READS), str(tmp_path / "sales"))
    assert plans[0].startswith("RebalancePartitions [country_code")


def test_rows_of_one_market_are_written_by_many_tasks(spark, sf_small, tmp_path, monkeypatch):
    tasks = []

    def write(df, path, **options):
        at = df.filter("country_code = 'F01'").select(F.spark_partition_id().alias("task"))
        tasks.append(at.distinct().count())
        write_partitioned(df, path, **options)

    monkeypatch.setattr(orders, "write_partitioned", write)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        orders.run_customer_analysis(spark, read_extracts(spark, sf_small, orders.READS), str(tmp_path / "sales"))
    finally:
        spark.conf.set(merged, before)
    assert tasks[0] == int(spark.conf.get("spark.sql.shuffle.partitions"))
