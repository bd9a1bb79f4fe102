"""Text operators on small invented rows: nulls, empty and long texts, repeats, no rows."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from custlens.llm import (
    decontamination, embedding_dedup, html_text, language_id, minhash_dedup, packing, substring_dedup, surrogates, token_counts, toxicity,
)
from custlens.llm.tokenizing import tokenizer_definition

RND = random.Random(3)
VOCABULARY = ["".join(RND.choices("abcdefgh", k=RND.randint(2, 7))) for _ in range(3000)]
PASSAGE = " ".join(RND.choices(VOCABULARY, k=60))
LONG = " ".join(RND.choices(VOCABULARY, k=30_000))
# Invented texts; ids 5 and 6 are near copies, 7 repeats in full, 8 and 9 share a passage.
ROWS = [
    (1, None), (2, ""), (3, " \n "), (4, "one two"), (5, PASSAGE + " tail of the first"), (6, PASSAGE + " tail of the other"),
    (7, LONG), (7, LONG), (None, "a row without an id"), (8, LONG[5000:9000] + PASSAGE), (9, LONG[50_000:52_000] + PASSAGE),
    (10, "a  b   c \n\n d<|endoftext|>e  "),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, n int, start string").repartition(3)


def test_near_duplicates(docs):
    got = minhash_dedup.near_duplicates(docs, k=4).collect()
    assert len(got) == len(ROWS)
    component = {r["doc_id"]: r["component_id"] for r in got}
    assert component == {None: None} | {i: i for i in range(1, 11)} | {6: 5}
    assert {r["doc_id"]: r["n_shingles"] for r in got if r["doc_id"] in (1, 2, 3, 4, 5)} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 61}
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_sketch_estimates_similarity():
    one, two = (np.arange(a, a + 900, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for a in (0, 100))
    first, second = minhash_dedup.sketch([np.sort(one), np.sort(two)])
    assert abs((first == second).mean() - 0.8) < 0.1
    assert (minhash_dedup.sketch([np.array([5], np.uint64)]) != minhash_dedup.EMPTY).all()


def test_token_counts_and_cache(spark, docs, tmp_path):
    definition = tokenizer_definition("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    want = sorted((i or 0, len((t or "").encode()), len(whole.encode(t or "").ids)) for i, t in ROWS)
    for _ in range(2):
        got = token_counts.token_counts(docs, definition, str(tmp_path / "cache")).collect()
        assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in got) == want
        assert spark.read.parquet(str(tmp_path / "cache")).count() == len({t or "" for _, t in ROWS})


def test_packing_is_an_exact_round_trip(docs):
    definition = tokenizer_definition("word_bpe_49k.json")
    whole = Tokenizer.from_str(definition)
    got = packing.packed_pieces(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), definition).toPandas()
    for doc, text in dict(r for r in ROWS if r[0]).items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = got[got["doc_id"] == doc].sort_values("start")
        assert pieces["length"].sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces["start"], pieces["length"])] == pieces["ids_crc32"].tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 4096
    assert packing.packed_pieces(docs.limit(0), definition).count() == 0


def test_best_fit_takes_the_tightest_window():
    numbers, offsets = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert numbers.tolist() == [2, 1, 1, 2, 0] and offsets.tolist() == [0, 0, 7, 6, 0]


def test_repeated_passages_and_their_removal(docs):
    found = substring_dedup.repeated_passages(docs)
    assert {5, 6, 7, 8, 9} == {r["doc_id"] for r in found.collect()}
    left = {r["doc_id"]: r["text"] for r in substring_dedup.without_copies(docs, found).collect()}
    assert left[5] == dict(ROWS)[5] and len(left[6]) < 150 and left[1] is None
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_decontamination_finds_edited_copies(spark, docs):
    words = PASSAGE.split()[10:50]
    words[7], words[20] = "changed", "words here"
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (None, "x"), (3, "nobody has this text at all")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in (5, 6, 8, 9)}
    assert all(0.8 < r["score"] < 1 for r in found)
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_decontamination_finds_copies_with_few_intact_runs(spark):
    # Made up for the test: every fifth word of the copy is another one.
    words = PASSAGE.split()[:40]
    copy = " ".join("changed" if i % 5 == 2 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, copy), (2, LONG[:2000])], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["score"]) for r in decontamination.contaminated(docs, items).collect()] == [(1, 1, 0.7)]


def test_language_profiles(spark, docs):
    teach = [("en", "the cat and the dog sat on the mat"), ("de", "der hund und die katze sind auf der matte"), (None, "x")]
    learned = language_id.profiles(spark.createDataFrame(teach, "lang string, text string"))
    texts = spark.createDataFrame([(1, "the dog and the cat"), (2, "die katze und der hund"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify(texts, learned).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language_id.identify(docs, {}).filter("lang_pred <> 'und'").count() == 0


def test_surrogates_keep_form_and_identity():
    # Invented person, numbers and addresses.
    text = "Mr. John Smith, +1 (544) 555-8128 or +15445558128, a.b@x.com; Frau Anna Weber. Smith wrote from 10.2.3.4"
    new, n = surrogates.rewrite(text, b"k", {})
    assert n == 9 and not any(x in new for x in ("John", "Smith", "8128", "a.b@x", "Anna", "Weber", "10.2.3.4"))
    phone = new.split(", ")[1].split(" or ")
    assert phone[0].replace("(", "").replace(") ", "").replace(" ", "").replace("-", "") == phone[1]
    assert new.split()[2].strip(",") == new.split(". ")[2].split()[0]
    assert new.split("Frau ")[1].split()[0].endswith("a")


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.12).tolist()) for i in range(600)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, rows[0][1]), (905, [1.0])]
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    e = np.array([v for _, v in rows] + [rows[0][1]])
    e /= np.linalg.norm(e, axis=1, keepdims=True)
    want = (e @ e.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in [*range(600), 904]])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 905))


def test_page_text(spark):
    # Invented pages of one site.
    page = "<nav>menu</nav><div>Our notice</div><article><h1>T{0} &amp; x</h1><p>a <b>b<br>c<p>d{0}<form>f</form></article><p>Own {0}<script>'</p>'</script>"
    rows = [(i, f"http://a.example/p/{i}", page.format(i)) for i in range(3)] + [(7, None, None), (8, "http://b.example/", "<p>Our notice")]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i} & x\na b c\nd{i}\nOwn {i}" for i in range(3)} | {7: "", 8: "Our notice"}


def test_toxicity_on_held_out_rows(spark):
    rude = ["rotten", "nasty"]
    rows = [(i, " ".join(RND.choices(VOCABULARY[:300], k=20) + RND.choices(rude, k=2) * (i % 4 == 0)), 1, int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.fit_chain(data.filter("doc_id < 300"), ["quality", "toxic"])
    got = toxicity.score(data.filter("doc_id >= 300").select("doc_id", "text"), chain).collect()
    assert np.mean([(r["p_toxic"] > 0.35) == (r["doc_id"] % 4 == 0) for r in got]) > 0.95
    assert toxicity.fit_chain(data.limit(0), ["toxic"]).links[0].share == 0
