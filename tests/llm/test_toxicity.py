"""Toxicity on held-out labels, also where endings make every telling word rare."""

import os

from pyspark.sql import functions as F

from custlens.llm import toxicity
from paths import data_root


def test_held_out_documents_of_every_language(spark):
    tables = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    documents, labels = tables
    rows = documents.select("doc_id", "text", "lang").join(labels, "doc_id").withColumn("part", F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(4)))
    chain = toxicity.fit_chain(rows.filter("part > 0"), ["quality", "toxic"])
    found = toxicity.score(rows.filter("part = 0").select("text", "lang", F.col("toxic").alias("is_toxic")), chain).toPandas()
    flagged = found["p_toxic"] >= 0.2
    assert flagged[found["is_toxic"] == 1].mean() >= 0.85
    assert flagged[found["is_toxic"] == 0].mean() <= 0.03
    for _, rows in found.groupby("lang"):
        assert (rows["p_toxic"][rows["is_toxic"] == 1] >= 0.2).mean() >= 0.7


def test_odd_rows(spark):
    rows = [(i, f"{'nasty' if i % 2 else 'kind'} text {i}", i % 2) for i in range(60)] + [(61, None, 0), (62, "", 0), (62, "", 0)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, toxic int, features int")
    chain = toxicity.fit_chain(docs, ["toxic"])
    found = toxicity.score(docs, chain).collect()
    assert len(found) == len(rows) and all((r["p_toxic"] > 0.5) == (r["doc_id"] % 2 == 1 and r["doc_id"] < 60) for r in found)
    assert toxicity.score(docs.limit(0), toxicity.fit_chain(docs.limit(0), ["toxic"])).count() == 0
