"""Documents that hold passages of benchmark items, also edited ones.

1. **Seeds.** Every run of ``SEED_WORDS`` words of an item is a seed, common phrases too: in
   an edited copy they can be all that is left intact.
2. **Join.** Places in documents where seeds lie close together become passages, which are
   joined to the items by their seeds. A Bloom filter of fixed size spares the join the runs
   of words that no item has.
3. **Alignment.** A Smith-Waterman alignment of the item's words with the passage scores how
   much of the item is there, whatever words were replaced, added or left out. Passages that
   lack too many of the item's words to reach the threshold are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.llm.hashing import mix, shingle_hashes, texts_of, word_hashes
from custlens.session import stored

SEED_WORDS = 3
# Alignment points for equal words, different words and words on one side only.
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS, FILTER_HASHES = 1 << 22, 4


def filter_slots(values: np.ndarray) -> np.ndarray:
    return np.stack([mix(values, 100 + i) % np.uint64(FILTER_BITS) for i in range(FILTER_HASHES)], axis=-1).astype(np.int64)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bloom filter of the column ``seed``: at most ``FILTER_BITS`` slots reach the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slot": np.unique(filter_slots(batch["seed"].to_numpy().view(np.uint64)))})

    slots = seeds.select("seed").mapInPandas(run, "slot bigint").distinct().toPandas()["slot"]
    found = np.zeros(FILTER_BITS, dtype=bool)
    found[slots.to_numpy(dtype=np.int64)] = True
    return np.packbits(found)


def in_filter(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    hit = np.ones(len(values), dtype=bool)
    for slots in filter_slots(values).T:
        hit &= (packed[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)
    return hit


def item_words(items: DataFrame) -> DataFrame:
    """``item_id``, its word hashes ``words`` (binary) and ``seeds``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = list(texts_of(*word_hashes(batch["text"].tolist())))
            seeds = [np.unique(shingle_hashes(w, SEED_WORDS)).view(np.int64) for w in words]
            yield pd.DataFrame({"item_id": batch["item_id"].array, "words": [w.tobytes() for w in words], "seeds": seeds})

    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.filter("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, f"item_id {kind}, words binary, seeds array<bigint>")


def seeded_passages(docs: DataFrame, packed: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around seeds: ``doc_id``, ``start`` (in words), ``words``,
    ``seeds``. ``reach`` words around each seed belong to its passage; passages that would
    overlap are one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, words in zip(batch["doc_id"], texts_of(*word_hashes(batch["text"].tolist()))):
                runs = shingle_hashes(words, SEED_WORDS)
                places = np.flatnonzero(in_filter(packed, runs))
                for group in np.split(places, np.flatnonzero(np.diff(places) > 2 * reach) + 1):
                    if len(group):
                        start = max(0, int(group[0]) - reach)
                        stretch = words[start : int(group[-1]) + SEED_WORDS + reach]
                        found.append((doc, start, stretch.tobytes(), np.unique(runs[group]).view(np.int64)))
            yield pd.DataFrame(found, columns=["doc_id", "start", "words", "seeds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(rows, run, f"doc_id {kind}, start bigint, words binary, seeds array<bigint>")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score as a share of a full match, and the index of the last word."""
    steps = np.arange(len(passage)) * -GAP
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best, last = 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        # Skipped passage words: the best earlier cell less one gap for each word between.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        above[1:] = row
        if row.max() > best:
            best, last = int(row.max()), int(row.argmax())
    return best / (MATCH * len(item)), last


def aligned(pairs: DataFrame, threshold: float) -> DataFrame:
    def score(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
        # No alignment scores more than the share of the item's words that the passage has.
        return align(item, passage) if np.isin(item, passage).mean() >= threshold else (-1.0, 0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [score(np.frombuffer(i, np.uint64), np.frombuffer(w, np.uint64)) for i, w in zip(batch["item"], batch["words"])]
            out = batch[["doc_id", "item_id"]].assign(score=[s for s, _ in scores], last_word=batch["start"] + [e for _, e in scores])
            yield out[out["score"] >= threshold]

    ids = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))
    return pairs.select("doc_id", "item_id", "start", "words", "item").mapInPandas(run, f"{ids}, score double, last_word bigint")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``,
    ``score`` (share of a full match, ``threshold`` to 1) and ``last_word`` (index of the
    word where the best passage ends).

    Rows of ``docs`` or ``items`` with a null id or without words find nothing. Repeated
    rows give one pair, the best. Either table may be empty. An item of fewer than
    ``SEED_WORDS`` words is found only where it is the whole document: as a part of a text, so
    few words are no sign of a copy.
    """
    words = stored(item_words(items), "benchmark_items")
    longest = words.agg(F.max(F.length("words"))).first()[0] or 0
    seeds = words.select("item_id", F.explode("seeds").alias("seed")).distinct()
    passages = stored(seeded_passages(docs, seed_filter(seeds), longest // 8), "seeded_passages")
    pairs = passages.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed")
    pairs = pairs.select("doc_id", "start", "item_id").distinct()
    pairs = pairs.join(passages.drop("seeds"), ["doc_id", "start"]).join(words.select("item_id", F.col("words").alias("item")), "item_id")
    best = F.max(F.struct("score", "last_word")).alias("best")
    return aligned(pairs, threshold).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    tables = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(*tables)
