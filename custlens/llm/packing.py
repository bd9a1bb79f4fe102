"""Packing of tokenized documents into training windows by best-fit decreasing.

A document longer than the window is first cut into full windows and a rest. Pieces are
dealt into groups of many windows, and each group is packed on its own: pieces go from the
longest to the shortest into the open window with the least room that still takes them. A
segment tree over the remaining capacities finds that window in a number of steps that
depends on the window size only. Groups hold a bounded number of tokens, so their number
and not their size grows with the corpus; each leaves a few windows partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.llm.tokenizing import encoder, tokenizer_definition
from custlens.session import stored

WINDOW = 4096
# Windows that one task packs together, on average.
GROUP_WINDOWS = 2000


class OpenWindows:
    """Windows by the room left in them, found by tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node //= 2

    def put(self, room: int, window: int, used: int) -> None:
        if room:
            self.windows[room].append((window, used))
            self.change(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, window, used) of the tightest window with enough room."""
        node = self.leaves + length
        if not self.counts[node]:
            while node > 1 and (node % 2 or not self.counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self.change(room, -1)
        return room, *self.windows[room].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no piece may exceed the window."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, opened = (window, opened, 0), opened + 1
        room, numbers[i], offsets[i] = found
        rooms.put(room - length, found[1], found[2] + length)
    return numbers, offsets


def token_pieces(docs: DataFrame, definition: str, end_token: int, window: int = WINDOW) -> DataFrame:
    """Each document's token ids, closed by ``end_token`` and cut to at most ``window``:
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit numbers). A null text is an empty one, which is the end token alone."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [
                    (doc, start // 4, len(ids[start : start + 4 * window]) // 4, len(ids) // 4, ids[start : start + 4 * window])
                    for doc, ids in zip(part["doc_id"], (x + end for x in encoder(definition).encode(part["text"].tolist())))
                    for start in range(0, len(ids), 4 * window)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, run, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in windows.

    ``pieces`` has ``length`` (1 to ``window``) and is read twice, so it should be stored.
    Offsets within a sequence are gapless from 0. An empty table gives an empty one.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (window * GROUP_WINDOWS)) or 1
    columns = pieces.columns

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in columns])
        numbers, offsets = best_fit(rows["length"].to_numpy(), window)
        sequences = rows["group"].to_numpy() * (1 << 32) + numbers
        return rows.select(columns).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return dealt.groupBy("group").applyInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def packed_pieces(docs: DataFrame, definition: str, end_token: int = 2) -> DataFrame:
    """Places of all pieces of all documents, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, definition, end_token)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "token_pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, each document closed by id 2."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_definition("word_bpe_49k.json"))
