"""Training sequences from raw documents: the stages in order, each over all that is left.

``run`` writes every stage's result to the session's shared folder and reads it again, so a
stage that fails costs no earlier one. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import decontamination, language_id, minhash_dedup, packing, surrogates
from custlens.llm.tokenizing import tokenizer_definition
from custlens.session import stored


def clear_names(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix to all columns that no stage reads, so that none has the name of
    a column that an operator adds."""
    return docs.toDF(*(c if c in ("doc_id", "text", "lang") else f"own_{c}" for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    found = stored(language_id.identify(clear_names(docs), language_id.profiles(docs), keep_text=True), "identified")
    return language_id.without_foreign(found).drop("lang_pred", "score").toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id all stay."""
    found = minhash_dedup.near_duplicates(docs).filter("doc_id is not null")
    found = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    # Few documents go or have an id twice, so the texts of the others need no shuffle.
    repeated = stored(found.filter("not kept or n > 1").select("doc_id", "kept"), "repeated_documents")
    one = docs.join(repeated.filter("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(one).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = stored(decontamination.contaminated(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    new = surrogates.with_surrogates(clear_names(docs), key=b"replace in production").drop("n_replaced").toDF(*docs.columns)
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.packed_pieces(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
