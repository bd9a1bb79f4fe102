"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent runs of one to three letters, in order. A
document gets such a list of its own, and each of its n-grams adds the distance between
its ranks in both lists, or the length of the profile if the language lacks it. The
language with the smallest sum is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches

PROFILE_SIZE = 400
UNKNOWN = "und"
# Characters looked at together; longer texts are worked off in such pieces.
PIECE = 1 << 20

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the words of a text, as numbers, and how often each occurs.

    Case is ignored. All that is no letter ends a word, and the n-grams at the ends of a
    word contain that end.
    """
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = (text or "").lower()
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(f" {text[at : at + PIECE]} ".encode("utf-32-le", "replace"), np.uint32)
        points = np.where(letters()[points], points, 0).astype(np.int64)
        points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
        pairs = points[:-1] << 21 | points[1:]
        triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 0]
        new = np.unique(np.concatenate([points[points != 0], pairs, triples]), return_counts=True)
        if len(found):
            found, place = np.unique(np.concatenate([found, new[0]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, new[1]])).astype(np.int64)
        else:
            found, counts = new
    return found, counts


def profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each ``lang``, most frequent first.

    Counts cover the whole texts of all rows; only the finished profiles, ``size`` numbers
    for each language, reach the driver. Rows with a null ``lang`` teach nothing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), 500):
                    gram, n = grams("\n".join(texts.iloc[at : at + 500]))
                    yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    rows = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counts = map_batches(rows, run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).toPandas()
    return {lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def identify(docs: DataFrame, learned: dict[str, np.ndarray], keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, and without ``text`` unless it is to be kept.

    ``score`` is 1 for a text whose n-grams have the very ranks of the profile and 0 for one
    that shares none with it. A text that is null or has no letter gets ``und`` and 0, as do
    all texts if no profile was learned. Ties go to the first language in alphabetical order.
    Columns of ``docs`` that have the names of the new ones are replaced.
    """
    names = sorted(learned)
    size = max((len(p) for p in learned.values()), default=0)
    every = np.unique(np.concatenate([learned[n] for n in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((len(names), len(every) + 1), -1)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(every, learned[name])] = np.arange(len(learned[name]))

    def predict(text: str | None) -> tuple[str, float]:
        gram, n = grams(text)
        if not names or not len(gram) or gram[-1] == 0:
            return UNKNOWN, 0.0
        own = gram[np.lexsort((gram, -n))[:size]]
        place = np.searchsorted(every, own)
        place[np.append(every, -1)[place] != own] = len(every)
        there = ranks[:, place]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(own))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(**dict(zip(("lang_pred", "score"), zip(*map(predict, batch["text"])))))

    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != "text")]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return map_batches(docs, run, f"{schema}, lang_pred string, score double")


def without_foreign(found: DataFrame) -> DataFrame:
    """The rows of ``identify`` whose text is in the language found, ``lang`` being its label.

    The nearest language is not the text's own if no profile teaches that one. Texts score
    less than half the median of all documents labelled with the language found then, and
    clean ones do not. Where no label agrees with a language, only a score of 0 tells.
    """
    right = found.filter(F.col("lang") == F.col("lang_pred")).groupBy("lang_pred")
    least = right.agg((F.percentile_approx("score", 0.5) / 2).alias("least_score"))
    # One row for each language.
    rows = found.join(F.broadcast(least), "lang_pred", "left")
    kept = (F.col("score") > 0) & (F.col("score") >= F.coalesce("least_score", F.lit(0.0)))
    return rows.filter(kept & (F.col("lang_pred") != UNKNOWN)).select(found.columns)


def held_out() -> Column:
    """A quarter of the documents, chosen by id, from which no profile learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out())
    return identify(docs.select("doc_id", "held_out", "text"), profiles(docs.filter("not held_out")))
