"""Toxicity scores from a chain of linear classifiers.

Labels are predicted one after the other. Each model sees the words of a text and the
probabilities that the models before it gave. While a chain learns, those come from models
that have not seen the row (out-of-fold predictions), so later models learn how far earlier
ones can be trusted on new texts.

A text is known by its words and by the beginnings of its words: many languages put several
endings or further words behind a telling one, so that each whole word is rare. Those count
that are clearly more or less frequent under one of the labels, however many they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import stored

# Letters that a beginning of a word has.
BEGINNINGS = (3, 4, 5)
# Standard errors by which a word's share of texts must differ under a label, and texts it must occur in.
CLEAR, MIN_TEXTS = 4.0, 3
FOLDS = 3


@dataclass
class Link:
    """One label's model; ``share`` stands in where the labelled rows show one value only."""

    label: str
    model: LogisticRegressionModel | None
    share: float


@dataclass
class Chain:
    """Models in the order of prediction, and the words they know (none: no word tells anything)."""

    words: CountVectorizerModel | None
    links: list[Link]


def beginnings(letters: int) -> Column:
    """The distinct beginnings of longer words, marked by a ``*``."""
    longer = F.filter("words", lambda word: F.length(word) > letters)
    return F.array_distinct(F.transform(longer, lambda word: F.concat(F.substring(word, 1, letters), F.lit("*"))))


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with its distinct ``words`` and their beginnings in place of ``text``; case is
    ignored, and a null text has none."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    rows = docs.withColumn("words", words).drop("text")
    return rows.withColumn("words", F.concat("words", *map(beginnings, BEGINNINGS)))


def telling_words(rows: DataFrame, labels: Sequence[str]) -> list[str]:
    """Words whose share of texts clearly differs between the values of a label."""
    ones = {label: F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)) for label in labels}
    texts = {label: F.count(label) for label in labels}
    totals = rows.agg(*(c.alias(f"one_{k}") for k, c in ones.items()), *(c.alias(f"n_{k}") for k, c in texts.items())).first()
    counts = rows.select(F.explode("words").alias("word"), *labels).groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), *(c.alias(f"one_{k}") for k, c in ones.items()), *(c.alias(f"n_{k}") for k, c in texts.items()))
    clear = F.lit(False)
    for k in labels:
        one, n = totals[f"one_{k}"], totals[f"n_{k}"]
        if 0 < one < n:
            share, gap = F.col(f"n_{k}") / n, F.col(f"one_{k}") / one - (F.col(f"n_{k}") - F.col(f"one_{k}")) / (n - one)
            clear |= gap * gap > CLEAR**2 * share * (1 - share) * (1 / one + 1 / (n - one))
    return sorted(r["word"] for r in counts.filter(clear & (F.col("n") >= MIN_TEXTS)).select("word").collect())


def fit_link(rows: DataFrame, label: str) -> Link:
    seen = rows.filter(F.col(label).isNotNull())
    shares = seen.agg(F.avg(label), F.countDistinct(label)).first()
    if shares[1] < 2:
        return Link(label, None, float(shares[0] or 0))
    fit = LogisticRegression(labelCol=label, regParam=1e-3, maxIter=25, standardization=False)
    return Link(label, fit.fit(seen.select(F.col(label).cast("double").alias(label), "features")), float(shares[0]))


def apply_link(rows: DataFrame, link: Link) -> DataFrame:
    """``rows`` with ``p_<label>``."""
    if link.model is None:
        return rows.withColumn(f"p_{link.label}", F.lit(link.share))
    link.model.setProbabilityCol("_p").setRawPredictionCol("_raw").setPredictionCol("_label")
    scored = link.model.transform(rows).withColumn(f"p_{link.label}", vector_to_array("_p")[1])
    return scored.drop("_p", "_raw", "_label")


def extend(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with the probability of ``label`` as one more feature."""
    joined = VectorAssembler(inputCols=["_before", f"p_{label}"], outputCol="features")
    return joined.transform(rows.withColumnRenamed("features", "_before")).drop("_before")


def fit_chain(labelled: DataFrame, labels: Sequence[str], max_rows: int = 20_000) -> Chain:
    """Models for ``labels`` (0, 1 or null) in the given order, from ``doc_id`` and ``text``.

    They learn from about ``max_rows`` rows, chosen by a hash of the id. The words that count are
    chosen once, from all these rows.
    """
    share = max_rows / max(max_rows, labelled.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(FOLDS)).alias("fold")
    rows = stored(with_words(labelled.filter(chosen).select("text", fold, *labels)), "labelled_words")
    words = telling_words(rows, labels)
    if not words:
        return Chain(None, [Link(label, None, float(rows.agg(F.avg(label)).first()[0] or 0)) for label in labels])
    chain = Chain(CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features").setBinary(True), [])
    rows = stored(chain.words.transform(rows).drop("words"), "labelled_features")
    for label in labels:
        chain.links.append(fit_link(rows, label))
        if label != labels[-1]:
            unseen = [apply_link(rows.filter(F.col("fold") == k), fit_link(rows.filter(F.col("fold") != k), label)) for k in range(FOLDS)]
            rows = stored(extend(reduce(DataFrame.unionByName, unseen), label), "labelled_features")
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` without ``text``, with a probability ``p_<label>`` for each label of the
    chain. Null and empty texts are scored as texts without words. Columns of ``docs`` that
    have the name of a probability, or are called ``words`` or ``features``, are left out."""
    rows = with_words(docs.drop("words", "features", *(f"p_{link.label}" for link in chain.links)))
    rows = chain.words.transform(rows) if chain.words else rows
    for i, link in enumerate(chain.links):
        rows = apply_link(rows if i == 0 or not chain.words else extend(rows, chain.links[i - 1].label), link)
    return rows.drop("features", "words")


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones: quality first, then
    toxicity with the quality's probability."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    chain = fit_chain(docs.join(labels, "doc_id"), ["quality", "toxic"])
    return score(docs, chain).withColumn("toxic", F.col("p_toxic") >= threshold)
