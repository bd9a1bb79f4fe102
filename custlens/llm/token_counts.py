"""Token counts of documents, with a cache table keyed by content and tokenizer digests.

A text is known by the digest of its bytes. Digests are joined to the counts stored
earlier for the same tokenizer; of the digests not found, one document each is encoded and
its count appended to the cache, so neither copies within a run nor texts seen in earlier
runs are encoded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.tokenizing import encoder, tokenizer_definition
from custlens.session import work_path

CACHE = "tokenizer string, digest binary, n_tokens bigint"


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest`` and ``n_tokens`` stored for a tokenizer version; an absent cache is made."""
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache)
    rows = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
    # Runs that overlap in time can both have stored a text.
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def encode_counts(texts: DataFrame, definition: str) -> DataFrame:
    """``digest`` and ``n_tokens`` for rows of ``digest`` and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = encoder(definition).encode(part["text"].tolist())
                yield pd.DataFrame({"digest": part["digest"], "n_tokens": [len(x) // 4 for x in ids]})

    return texts.select("digest", "text").mapInPandas(run, "digest binary, n_tokens bigint")


def token_counts(docs: DataFrame, definition: str, cache: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    ``definition`` is the content of a tokenizer file and ``cache`` the folder of the cache
    table. Counts are those of the whole text without added tokens; a null text counts as
    an empty one. Rows may repeat and ids may be null: every row gets its count.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    wanted = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    misses = wanted.join(cached_counts(spark, cache, version), "digest", "left_anti")
    # One document per digest brings the text; the hint spares the texts a sort.
    chosen = misses.select(F.col("digest").alias("wanted"), F.col("doc_id").alias("chosen")).hint("shuffle_hash")
    first = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")) & (F.col("digest") == F.col("wanted")), "left_semi")
    # A row repeated in full, id and text, brings its text twice.
    counted = encode_counts(first, definition).dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version))
    counted.select("tokenizer", "digest", "n_tokens").write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    counts = sizes.join(cached_counts(spark, cache, version), "digest")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token counts of all documents, starting from an empty cache."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, tokenizer_definition("byte_bpe_50k.json"), work_path(spark, "token_cache"))
