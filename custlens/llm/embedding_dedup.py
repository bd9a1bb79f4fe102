"""Near-duplicate vectors by sorted passes over random projections.

In each pass a vector's key is the signs of its products with random directions. Vectors at
a small angle share most signs, so sorting by key puts many of them close together, and each
vector is compared with a bounded number of neighbours in that order. The number of passes
follows from the recall asked for and from how crowded the order is, which a first pass
measures: where many vectors point one way, a window covers little of them and more passes are
needed. Directions are taken from the mean of all vectors, which parts such crowds. Links of all passes are united
to components. Within a component, all vectors are then compared block by block, which
counts every link of a large group although a window sees only part of it.

Equal vectors are set aside first and take part once, with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.graph import smallest_in_component
from custlens.session import stored

NEIGHBOURS = 128
BITS = 62
# Vectors that one side of a comparison within a component holds, on average.
BLOCK = 2000


def units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def mean_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean unit vector for each length of vectors. One row per task reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch["embedding"].groupby(batch["embedding"].map(len)):
                sums[size] = sums.get(size, 0) + np.append(units(rows).sum(axis=0), len(rows))
        yield pd.DataFrame({"size": list(sums), "sums": list(sums.values())})

    found = vectors.select("embedding").mapInPandas(run, "size int, sums array<double>").toPandas()
    totals = {size: np.sum(rows.to_list(), axis=0) for size, rows in found["sums"].groupby(found["size"])}
    return {size: total[:-1] / total[-1] for size, total in totals.items()}


def sort_keys(vectors: DataFrame, means: dict[int, np.ndarray], passes: int) -> DataFrame:
    """One row per vector and pass, with the vector's ``size`` and its ``key`` in the pass."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                directions = np.random.default_rng(size).standard_normal((passes * BITS, size)).T
                signs = ((units(rows["embedding"]) - means[size]) @ directions > 0).reshape(len(rows), passes, BITS)
                yield rows.assign(size=size, keys=list(signs @ (1 << np.arange(BITS, dtype=np.int64)[::-1])))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    keyed = vectors.mapInPandas(run, f"{schema}, size int, keys array<bigint>")
    return keyed.select("size", F.posexplode("keys").alias("turn", "key"), "vec_id", "embedding")


def passes_needed(keyed: DataFrame, means: dict[int, np.ndarray], vectors: int, similarity: float, recall: float) -> int:
    """Passes after which a pair at ``similarity`` has met with probability ``recall``, on average.

    A pair meets in a pass if it shares more of the first bits of the key than a vector shares
    with the one ``NEIGHBOURS`` places further on in the order of ``keyed``, a first pass. Each bit
    parts it with a probability that depends on its angle as seen from the mean. Where the
    two compared are near themselves, the whole window is one group and its pairs are found.
    """
    apart = math.sqrt(2 - 2 * similarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            for size, group in rows.groupby("size"):
                keys, directions = group["key"].to_numpy(), units(group["embedding"])
                near = (directions[NEIGHBOURS:] * directions[:-NEIGHBOURS]).sum(axis=1) >= similarity
                bits = np.array([BITS + 1 - int(x).bit_length() for x in keys[NEIGHBOURS:] ^ keys[:-NEIGHBOURS]])
                angle = 2 * np.arcsin(np.minimum(0.98, apart / 2 / np.linalg.norm(directions[NEIGHBOURS:] - means[size], axis=1)))
                halvings = np.where(near, 0, bits * -np.log2(1 - angle / math.pi))
                yield pd.DataFrame({"quarters": np.ceil(4 * halvings).astype(int)})
            last = rows.iloc[-NEIGHBOURS:]

    order = ["size", "key", "vec_id"]
    shared = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, "quarters int").groupBy("quarters").count().toPandas()
    met = 0.5 ** (shared["quarters"].to_numpy(dtype=float) / 4)
    share, passes = shared["count"].to_numpy(dtype=float) / max(1, vectors), 1
    while (share * (1 - met) ** passes).sum() > 1 - recall:
        passes += 1
    return passes


def window_links(keyed: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the near vectors of each window."""

    def compare(ids: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        near = rows @ rows.T >= similarity
        np.fill_diagonal(near, True)
        label, old = np.arange(len(ids)), None
        while old is None or (label != old).any():
            old, label = label, np.where(near, label, len(ids)).min(axis=1)
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: dict[tuple[int, int], pd.DataFrame] = {}
        for batch in batches:
            for key, rows in batch.groupby(["size", "turn"]):
                rows = pd.concat([last[key], rows]) if key in last else rows
                ids, vectors = rows["vec_id"].to_numpy(), units(rows["embedding"])
                for at in range(0, len(ids), NEIGHBOURS):
                    yield compare(ids[at : at + 2 * NEIGHBOURS], vectors[at : at + 2 * NEIGHBOURS])
                last = {key: rows.iloc[-NEIGHBOURS:]}

    kind = keyed.schema["vec_id"].dataType.simpleString()
    order = ["size", "turn", "key", "vec_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, f"a {kind}, b {kind}").distinct()


def link_counts(vectors: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """``vec_id`` and ``near``: how many other vectors of its component are near it."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = stored(sizes, "component_sizes")
    tasks = -(-(sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // BLOCK) or 1
    placed = components.join(sizes, "component").select(
        F.col("vertex").alias("vec_id"), "component", "blocks", F.pmod(F.xxhash64("vertex"), "blocks").cast("int").alias("block")
    )
    rows = vectors.join(placed, "vec_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), group in rows.groupby(["component", "low", "high"]):
            one, two = group[group["block"] == low], group[group["block"] == high]
            if len(one) and len(two):
                near = units(one["embedding"]) @ units(two["embedding"]).T >= similarity
                if low == high:
                    np.fill_diagonal(near, False)
                else:
                    found.append(pd.DataFrame({"vec_id": two["vec_id"], "near": one["n"].to_numpy() @ near}))
                found.append(pd.DataFrame({"vec_id": one["vec_id"], "near": near @ two["n"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "near": []})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    task = F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)).alias("task")
    counts = rows.drop("blocks", "other").groupBy(task).applyInPandas(count, f"vec_id {kind}, near bigint")
    return counts.groupBy("vec_id").agg(F.sum("near").alias("near"))


def near_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Groups of vectors whose cosine is at least ``similarity``, followed through links.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns one row
    per row: ``vec_id``, ``n_links`` (other rows near it), ``component_id`` (the smallest id
    reachable) and ``kept`` (the vector is that one). Vectors that are null, empty or zero
    or have null or non-finite components, and those without an id, are linked with nothing;
    vectors of different length neither. A row repeated in full counts as another vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"))
    found = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    found = stored(found.select("vec_id", "n", "embedding"), "distinct_vectors")
    vectors, means = found.select("vec_id", "embedding"), mean_directions(found)
    passes = passes_needed(sort_keys(vectors, means, 1), means, found.count(), similarity, recall)
    components = smallest_in_component(window_links(sort_keys(vectors, means, passes), similarity))
    near = link_counts(found, components, similarity)
    groups = found.select(F.col("vec_id").alias("first"), "n", "embedding")
    near = groups.join(near.withColumnRenamed("vec_id", "first"), "first", "left")
    near = near.join(components.withColumnRenamed("vertex", "first"), "first", "left")
    linked = rows.filter("usable").join(near, "embedding").select(
        "vec_id", (F.col("n") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all vectors at a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
