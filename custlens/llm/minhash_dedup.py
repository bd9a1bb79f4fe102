"""Near-duplicate documents by fast similarity sketching, banding and exact confirmation.

1. **Sketch.** The distinct word shingles of a document are thrown into the sketch's bins
   by one hash function per round; a bin keeps the smallest (round, hash) it sees. Rounds
   repeat until no bin is empty, and from the middle on each round fills one given bin, so
   every coordinate is filled even for a document of one shingle. Two documents agree in a
   coordinate with the probability of their Jaccard similarity, and the share of equal
   coordinates is concentrated around it.
2. **Bands.** Documents that agree in all coordinates of a band are candidates. Exact copies
   are set aside first by a digest of their whole shingle set, so a group of copies takes
   part as one document. Each member of a band is linked to the band's smallest document
   only, never to all others.
3. **Confirmation.** Candidates connected through bands form clusters. Within a cluster all
   full shingle sets are compared exactly. A large cluster is cut into blocks and every pair
   of blocks is a task of its own; a task returns only the links that join its groups.

Confirmed links are then followed to their connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.llm.hashing import mix, shingle_hashes, texts_of, word_hashes
from custlens.operators.graph import smallest_in_component
from custlens.session import stored

EMPTY = np.uint64((1 << 64) - 1)
BINS, BAND_SIZE = 256, 6
# Shingles that one side of a comparison task holds at most, on average.
BLOCK_SHINGLES = 1_000_000


def sketch(shingles: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates for each (non-empty) set of shingle hashes."""
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    values = np.concatenate(shingles) if shingles else np.zeros(0, np.uint64)
    out = np.full(len(shingles) * bins, EMPTY)
    for turn in range(2 * bins):
        x = mix(values, turn + 1)
        place = (x >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.full(len(x), turn - bins)
        value = np.uint64(turn << 40) | x & np.uint64((1 << 40) - 1)
        np.minimum.at(out, owner * bins + place.astype(np.int64), value)
        open_sets = (out.reshape(-1, bins) == EMPTY).any(axis=1)
        if not open_sets.any():
            break
        if not open_sets.all():
            left = open_sets[owner]
            owner, values = owner[left], values[left]
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray, size: int = BAND_SIZE) -> np.ndarray:
    """One 64-bit key for each whole band of ``size`` coordinates of each sketch."""
    bands = sketches.shape[1] // size
    keys = np.zeros((len(sketches), bands), dtype=np.uint64)
    for j in range(size):
        keys = mix(keys ^ sketches[:, j : bands * size : size])
    return mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


def shingle_sets(texts: list[bytes | None], k: int) -> list[np.ndarray]:
    return [np.unique(shingle_hashes(words, k)) for words in texts_of(*word_hashes(texts))]


def document_sketches(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set, and its band ``keys``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = shingle_sets(part["text"].tolist(), k)
                filled = [s for s in sets if len(s)]
                keys = iter(band_keys(sketch(filled)))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array,
                    "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "keys": [next(keys) if len(s) else [] for s in sets],
                })

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, n_shingles bigint, digest binary, keys array<bigint>")


def joining_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of the required similarity that join groups of ``sets``, found by comparing
    all pairs from different sides (all pairs if there is one side)."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    side = side[order]
    two_sides = side.min() != side.max()
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    marked = np.zeros(codes.max() + 1, dtype=np.uint8)
    group = np.arange(len(order))
    links = []
    for i in range(len(order) - 1):
        # A set larger than this shares too little with set i whatever it holds.
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        others = np.arange(i + 1, last)
        if not len(others) or (group[others] == group[i]).all():
            continue
        own = codes[starts[i] : ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[starts[i + 1] : ends[last - 1]]], starts[others] - starts[i + 1], dtype=np.int64)
        marked[own] = 0
        near = 100 * shared >= percent * (sizes[i] + sizes[others] - shared)
        if two_sides:
            near &= side[others] != side[i]
        for j in others[near]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((order[i], order[j]))
    return links


def confirmed_links(docs: DataFrame, clusters: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the documents of each cluster as all pairs would.

    ``clusters`` has ``doc_id``, ``n_shingles`` and ``cluster``.
    """
    clusters = stored(clusters, "clusters")
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n_shingles").alias("work")
    )
    tasks = max(1, (sizes.agg(F.sum(F.col("blocks") * F.col("work"))).first()[0] or 0) // BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Stored, the table has a known size: while it is small, no text is shuffled for it.
    placed = stored(clusters.join(sizes, "cluster").select("doc_id", "cluster", "blocks", block.alias("block")), "placed_documents")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(batch["text"].tolist(), k)]
            yield batch.drop(columns="text").assign(shingles=shingles)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby(["cluster", "low", "high"], sort=False):
            ids = group["doc_id"].tolist()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            if len(sets) > 1 and (group["low"].iloc[0] == group["high"].iloc[0] or group["block"].nunique() > 1):
                found += [(ids[i], ids[j]) for i, j in joining_links(sets, group["block"].to_numpy(), percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(placed, "doc_id")
    texts = texts.select("doc_id", "cluster", "blocks", "block", "text")
    sets = map_batches(texts, shingle, f"doc_id {kind}, cluster {kind}, blocks int, block int, shingles binary")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "cluster", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    task = F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(tasks))
    return pairs.groupBy(task.alias("task")).applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``k``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, followed through links.

    ``docs`` has ``doc_id`` (any orderable type) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (the document is that smallest one). Texts that are
    null or without words have no shingles and are linked with nothing. Rows that share an
    id count as one document, so texts under one id are in one group. A row without an id
    has its shingles counted, a null component, and is kept.
    """
    sketches = stored(document_sketches(docs, k), "document_sketches")
    alike = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    alike = stored(alike, "document_groups")
    firsts = alike.select(F.col("first").alias("doc_id")).distinct()
    keys = sketches.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    near = keys.join(shared, "key").filter("doc_id <> first").select("doc_id", "first").distinct()
    clusters = smallest_in_component(near, "doc_id", "first").select(
        F.col("vertex").alias("doc_id"), F.col("component").alias("cluster")
    )
    counts = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    links = confirmed_links(docs, clusters.join(counts, "doc_id"), k, percent)
    # A copy hangs on its group's first document; only an id with several texts links groups.
    several = sketches.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low <> high")
    several = sketches.join(several, "doc_id", "left_semi").join(alike, "digest").select("doc_id", "first")
    found = smallest_in_component(links.unionAll(several))
    first = F.when(F.col("n_shingles") > 0, F.col("first"))
    out = sketches.join(alike, "digest", "left").select("doc_id", "n_shingles", first.alias("vertex"))
    out = out.join(found, "vertex", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "vertex", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), k=4)
