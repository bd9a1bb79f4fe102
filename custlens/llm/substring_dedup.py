"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is larger than
at all places nearby. Ends depend on the bytes around them only, so a passage is cut the
same way wherever it stands, and text put in front of it does not shift its chunks. Chunks
are compared by digest; neighbouring chunks that other documents have too form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.llm.hashing import span_hashes
from custlens.session import stored

GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
# Bytes on either side that an end's hash exceeds: chunks have about twice this length.
REACH = 20
# Bytes of a text worked off at once.
PIECE = 1 << 20
# A text of its own: different ones can stand under one id.
TEXT = ["doc_id", "text_hash"]


def chunk_ends(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Ends of the chunks of a text, its length included. No chunk is shorter than ``reach``
    except the last one."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    around = np.pad(rolled, reach)
    before = np.lib.stride_tricks.sliding_window_view(around[:-1], reach)[: len(data)].max(axis=1)
    after = np.lib.stride_tricks.sliding_window_view(around[reach + 1 :], reach)
    after = np.append(after.max(axis=1), np.zeros(len(data) - len(after), np.uint32))
    ends = np.flatnonzero((rolled > before) & (rolled >= after)) + 1
    ends = ends[(ends >= reach) & (ends < len(data))]
    return np.append(ends, len(data))


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def document_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the text's chunks: ``digests`` and ``ends`` (in bytes)."""

    def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        digests, ends, at = [], [], 0
        while at < len(text):
            piece = np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)
            cuts = chunk_ends(piece)
            if at + len(piece) < len(text) and len(cuts) > 1:
                cuts = cuts[:-1]  # the last chunk may go on in the next piece
            digests.append(span_hashes(piece, np.append(0, cuts[:-1]), cuts))
            ends.append(cuts + at)
            at += int(cuts[-1])
        return np.concatenate(digests).view(np.int64), np.concatenate(ends)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chunks(t) for t in batch["text"]]
            yield batch[["doc_id", "text_hash"]].assign(**{"digests": [d for d, _ in found], "ends": [e for _, e in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.filter("doc_id is not null and text <> ''").select("doc_id", text_hash(), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, f"doc_id {kind}, text_hash bigint, digests array<bigint>, ends array<int>")


def repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Passages that stand in several documents: ``doc_id``, ``text_hash``, ``start`` and ``end``
    (bytes of the UTF-8 text), ``first_doc_id`` (smallest id with a part of it) and ``is_copy``.

    All of a copy stands in documents with smaller ids, and the smallest of them has it as a
    passage that is none; where the two meet, a shared stretch is two passages. A passage is
    made of whole chunks, so it can lack some bytes at both ends of what is really shared;
    stretches shorter than ``min_bytes`` (common short lines) do not count. Rows without an
    id or text have none. Rows that share an id count as one document, whose texts are no copies
    of each other, but each text has its own passages.
    """
    chunks = stored(document_chunks(docs), "document_chunks")
    rows = chunks.select(*TEXT, F.posexplode("digests").alias("i", "digest"), "ends").select(
        *TEXT, "digest", F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(0).alias("start"), F.get("ends", "i").alias("end")
    )
    ids = chunks.select("doc_id", F.explode("digests").alias("digest"))
    shared = ids.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Stored first, so that the join can split a chunk that very many documents have.
    shared = stored(shared.filter("first < last").drop("last"), "shared_chunks")
    found = rows.join(shared, "digest").select(*TEXT, "start", "end", "first").distinct()
    found = found.withColumn("is_copy", F.col("doc_id") > F.col("first"))
    order = Window.partitionBy(*TEXT).orderBy("start", "end")
    apart = F.col("start") > F.lag("end", 1, -1).over(order)
    turn = apart | (F.col("is_copy") != F.lag("is_copy").over(order))
    found = found.withColumns({"apart": apart.cast("int"), "turn": turn.cast("int")})
    found = found.withColumns({"stretch": F.sum("apart").over(order), "passage": F.sum("turn").over(order)})
    passages = found.groupBy(*TEXT, "stretch", "passage", "is_copy").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_doc_id")
    )
    stretch = Window.partitionBy(*TEXT, "stretch")
    passages = passages.withColumn("bytes", F.max("end").over(stretch) - F.min("start").over(stretch))
    return passages.filter(F.col("bytes") >= min_bytes).select(*TEXT, "start", "end", "first_doc_id", "is_copy")


def without_copies(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages that are copies cut out of ``text``; columns called ``_cuts`` or
    ``text_hash`` are left out."""
    docs = docs.drop("_cuts", "text_hash")
    spans = passages.filter("is_copy").groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    columns = docs.columns

    def character(data: bytes, at: int, step: int) -> int:
        """The nearest place from ``at`` on where a character starts, so that none is split."""
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at += step
        return at

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch["text"], batch["_cuts"]):
                if text is not None and cuts is not None:
                    data, at, left = text.encode(), 0, []
                    for cut in cuts:
                        left.append(data[at : character(data, cut["start"], 1)])
                        at = max(at, character(data, cut["end"], -1))
                    text = (b"".join(left) + data[at:]).decode(errors="ignore")
                texts.append(text)
            yield batch[columns].assign(text=texts)

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return map_batches(docs.select("*", text_hash()).join(spans, TEXT, "left").select(*columns, "_cuts"), run, schema)


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents: ``doc_id``, ``text`` without the passages that are copies, and the
    ``passages`` that the whole text shares with other documents (null if none)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = stored(repeated_passages(docs), "repeated_passages")
    passages = F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id", "is_copy"))).alias("passages")
    passages = found.groupBy(*TEXT).agg(passages)
    # The hash is taken of the whole text, before anything is cut.
    left = without_copies(docs.select("*", text_hash().alias("whole_text")), found)
    return left.withColumnRenamed("whole_text", "text_hash").join(passages, TEXT, "left").drop("text_hash")
