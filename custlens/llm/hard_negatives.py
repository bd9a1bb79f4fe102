"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors are compared with all rows, block by block. The anchors of a block form a minimum
spanning tree. Once a row's score at an anchor is known, its score at a child of that anchor
differs by at most the length of the edge times the norm of the row. These bounds pass most
rows over; only those whose bounds reach into the window asked for are scored.

Components become whole numbers, so scores are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.session import stored

# Rows that one side of a comparison holds, on average.
BLOCK = 4096
# Whole-number components are held within this size, so that sums of products stay exact.
LARGEST = 1 << 20


def usable_rows(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """Rows that can be compared, with whole-number ``vector`` and a number of their own."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.filter(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return rows.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label", whole.alias("vector"), F.size("embedding").alias("size"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree from row 0: the order of a walk, each row's parent and its distance.

    The walk is depth first and leaves the largest branch of a row for last, so that the rows
    whose children are still to come are few: at most the logarithm of all.
    """
    n, squares = len(vectors), (vectors**2).sum(axis=1)
    parent, edge, outside = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    added, at = [], 0
    for _ in range(n):
        added.append(at)
        outside[at] = False
        gap = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = outside & (gap < edge)
        edge[closer], parent[closer] = gap[closer], at
        at = int(np.where(outside, edge, np.inf).argmin())
    below, children = np.ones(n, int), [[] for _ in range(n)]
    for row in reversed(added[1:]):
        below[parent[row]] += below[row]
        children[parent[row]].append(row)
    order, waiting = [], [0]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=lambda row: -below[row])
    edge[0] = 0
    return np.array(order), parent, np.sqrt(edge)


def with_trees(anchors: DataFrame, blocks: int) -> DataFrame:
    """``anchors`` in blocks, each with its ``place`` in the walk and its ``parent``'s place."""

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        order, parent, edge = spanning_tree(np.stack(rows["vector"].to_list()).astype(np.float64))
        place = np.empty(len(rows), int)
        place[order] = np.arange(len(rows))
        return rows.assign(place=place, parent=np.where(parent < 0, -1, place[parent]), edge=edge)

    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    schema = ", ".join(f"{c} {t}" for c, t in dealt.dtypes)
    return dealt.groupBy("size", "block").applyInPandas(grow, f"{schema}, place int, parent int, edge double")


Choice = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def tree_scores(anchors: pd.DataFrame, vectors: np.ndarray, choose: Choice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, in the order of the walk: its place, chosen rows and their scores.

    ``choose`` gets the place and the lower and upper bounds of all rows' scores.
    """
    points = np.stack(anchors["vector"].to_list()).astype(np.float64)
    parents, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
    last_child = {parent: child for child, parent in enumerate(parents)}
    norms = np.linalg.norm(vectors, axis=1)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for place, (parent, edge) in enumerate(zip(parents, edges)):
        if parent < 0:
            low = vectors @ points[place]
            high = low.copy()
        else:
            # Scores are whole numbers: one more covers the rounding of roots.
            low, high = bounds.pop(parent) if last_child[parent] == place else bounds[parent]
            reach = edge * norms + 1
            low, high = low - reach, high + reach
        chosen = choose(place, low, high)
        scores = vectors[chosen] @ points[place]
        low[chosen] = high[chosen] = scores
        if place in last_child:
            bounds[place] = low, high
        yield place, chosen, scores.astype(np.int64)


def reaching_best(rows: np.ndarray, low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Those of ``rows`` that can be among the ``n`` with the highest scores."""
    return rows if len(rows) <= n else rows[high[rows] >= np.partition(low[rows], -n)[-n]]


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def met(anchors: DataFrame, rows: DataFrame, blocks: int, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` for every block of anchors with every block of rows."""
    parts = -(-rows.count() // BLOCK) or 1
    left = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = rows.drop("is_anchor").withColumns(
        {"part": F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare(a.sort_values("place"), b) if len(a) and len(b) else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    keys = ("size", "block", "part")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def nearest_positives(anchors: DataFrame, rows: DataFrame, blocks: int, n: int) -> DataFrame:
    """``anchor`` and its ``positives``: score and id of the first ``n`` other rows of its label."""

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        labels, numbers, ids = (b[c].to_numpy() for c in ("label", "row", "vec_id"))
        own, own_labels, found = a["row"].to_numpy(), a["label"].to_numpy(), []

        def choose(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return reaching_best(np.flatnonzero((labels == own_labels[place]) & (numbers != own[place])), low, high, n)

        for place, chosen, scores in tree_scores(a, np.stack(b["vector"].to_list()).astype(np.float64), choose):
            first = best(ids[chosen], scores, n)
            found.append(pd.DataFrame({"anchor": own[place], "score": scores[first], "id": ids[chosen[first]]}))
        return pd.concat(found)

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = met(anchors, rows, blocks, compare, f"anchor bigint, score bigint, id {kind}")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    first = found.withColumn("number", F.row_number().over(order)).filter(F.col("number") <= n)
    return first.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("number", "score", "id"))).alias("positives"))


def negatives_below(anchors: DataFrame, rows: DataFrame, blocks: int, n: int, percent: tuple[int, int]) -> DataFrame:
    """For each anchor and positive, the first ``n`` rows of each block within the window."""

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        labels, ids = b["label"].to_numpy(), b["vec_id"].to_numpy()
        own, own_labels, positives, found = a["row"].to_numpy(), a["label"].to_numpy(), a["scores"].to_list(), []
        windows = [[(-(-percent[0] * int(p) // 100), percent[1] * int(p) // 100) for p in scores] for scores in positives]

        def choose(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            other, wanted = labels != own_labels[place], np.zeros(len(labels), bool)
            for least, most in windows[place]:
                near = other & (high >= least) & (low <= most)
                sure = low[near & (low >= least) & (high <= most)]
                if len(sure) > n:
                    near &= high >= np.partition(sure, -n)[-n]
                wanted |= near
            return np.flatnonzero(wanted)

        for place, chosen, scores in tree_scores(a, np.stack(b["vector"].to_list()).astype(np.float64), choose):
            for number, (least, most) in enumerate(windows[place]):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                first = inside[best(ids[chosen[inside]], scores[inside], n)]
                if len(first):
                    found.append(pd.DataFrame({"anchor": own[place], "number": number, "id": ids[chosen[first]], "score": scores[first]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor": [], "number": [], "id": [], "score": []})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return met(anchors, rows, blocks, compare, f"anchor bigint, number int, id {kind}, score bigint")


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``anchor`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A
    component x counts as floor(``scale`` * x), held within +-2**20. A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller id. An anchor's
    positives are the first ``positives`` other rows of its label. For each of them the result
    has the first ``negatives`` rows of other labels that score ``percent`` of the positive:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Vectors of different length do not meet. Every row counts for itself, also where ids
    or whole rows repeat. An anchor without a positive, or without a row in the window, has no
    rows in the result.
    """
    rows = stored(usable_rows(vectors, anchor, scale), "whole_number_vectors")
    chosen = rows.filter("is_anchor").drop("is_anchor")
    blocks = -(-chosen.count() // BLOCK) or 1
    trees = stored(with_trees(chosen, blocks), "anchor_trees")
    found = stored(nearest_positives(trees, rows, blocks, positives), "positives")
    # All anchors stay: the tree leads through those without a positive too.
    scores = F.coalesce(F.col("positives.score"), F.array().cast("array<bigint>")).alias("scores")
    targets = trees.join(found.withColumnRenamed("anchor", "row"), "row", "left").select(*trees.columns, scores)
    near = negatives_below(targets, rows, blocks, negatives, percent)
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    named = found.join(chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return near.join(named, "anchor").select(
        "anchor_id", F.col("positives")[F.col("number")]["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positives")[F.col("number")]["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
