"""Every stage of the corpus pipeline on small invented documents, odd rows included."""

import pytest

from corpus_pipeline import STAGES

# Long ids that a floating-point number cannot hold, and columns named like those of operators.
BASE = (1 << 60) + 1
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, kept string, lang_pred string, n_replaced long, words int"
ENGLISH = "the cat and the dog sat on the mat while the rain fell over the quiet town and nobody wanted to go out"
GERMAN = "der hund und die katze lagen auf der matte und der regen fiel auf die stille stadt und niemand wollte hinaus"
ITEM = "which of the seven rivers in the old kingdom reaches the northern sea before the first snow of the year falls"
TEXTS = [
    (BASE, ENGLISH, "en"), (BASE + 1, ENGLISH, "en"), (BASE + 2, GERMAN, "de"), (BASE + 3, "12 34 !", None), (BASE + 4, None, "en"), (BASE + 5, "", None),
    (BASE + 6, "we asked them " + ITEM + " and they knew", "en"), (BASE + 7, "write to anna.b@mail.example or to the town hall", "en"),
    (BASE + 8, "the same row stands here two times", "en"), (BASE + 8, "the same row stands here two times", "en"), (None, "the row without an id", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("data"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_what_they_should(spark, data_dir):
    rows = [(i, t, lang, None, 5, 7, "x", "y", None, 3) for i, t, lang in TEXTS]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    kept = []
    for _, stage in STAGES[:-1]:
        new = stage(spark, docs, data_dir)
        assert new.dtypes == docs.dtypes
        docs = spark.createDataFrame(new.collect(), docs.schema)
        kept.append(sorted((r["doc_id"] or 0) - BASE for r in docs.collect()))
    assert kept == [[-BASE, 0, 1, 2, 6, 7, 8, 8], [-BASE, 0, 2, 6, 7, 8], [-BASE, 0, 2, 7, 8], [-BASE, 0, 2, 7, 8]]
    found = {r["doc_id"]: r for r in docs.collect()}
    assert "anna.b@mail" not in found[BASE + 7]["text"] and found[BASE]["text"] == ENGLISH
    assert all((r["score"], r["kept"], r["lang_pred"], r["n_replaced"], r["words"]) == (7, "x", "y", None, 3) for r in found.values())
    assert STAGES[-1][1](spark, docs, data_dir).count() == 5


def test_stages_take_an_empty_table(spark, data_dir):
    for _, stage in STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).count() == 0


def test_texts_in_other_languages_go(spark, data_dir):
    # Made up for the test: Russian and Greek, which no label teaches, one with English names.
    other = ["кошка и собака сидели на ковре, пока шёл дождь", "η γάτα και ο σκύλος κάθονταν στο χαλί", "мы купили Windows и Word в городе вчера вечером"]
    texts = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, "the dog and the cat wanted to go out", None), *((10 + i, t, None) for i, t in enumerate(other))]
    docs = spark.createDataFrame([(i, t, lang, None, 5, 7, "x", "y", None, 3) for i, t, lang in texts], SCHEMA)
    assert sorted(r["doc_id"] for r in STAGES[0][1](spark, docs, data_dir).collect()) == [1, 2, 3]
