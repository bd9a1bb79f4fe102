"""What is left of documents that share passages with each other."""

import random

from custlens.llm import substring_dedup

RND = random.Random(11)


def prose(words: int) -> str:
    return " ".join("".join(RND.choices("abcdefghijklmnoprstuéü", k=RND.randint(2, 9))) for _ in range(words))


def test_one_document_keeps_each_shared_text(spark, tmp_path):
    # Invented texts: 5 and 9 are equal and hold a notice that 1 has too.
    notice, before, after = prose(60), prose(80), prose(80)
    texts = {1: f"{prose(40)} {notice} {prose(40)}", 5: f"{before} {notice} {after}", 9: f"{before} {notice} {after}"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in substring_dedup.documents_without_copies(spark, str(tmp_path)).collect()}
    assert rows[1]["text"] == texts[1] and rows[9]["text"] == ""
    assert before in rows[5]["text"] and after in rows[5]["text"] and notice[100:-100] not in rows[5]["text"]
    assert [p["is_copy"] for p in rows[5]["passages"]] == [False, True, False]


def test_texts_under_one_id_are_cut_on_their_own(spark, tmp_path):
    # Invented texts: two rows have id 4, and only one of them copies from 1.
    shared, unique = prose(80), prose(120)
    rows = [(1, shared), (4, f"{prose(30)} {shared}"), (4, unique), (None, shared), (6, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = substring_dedup.documents_without_copies(spark, str(tmp_path)).collect()
    assert len(got) == 5 and {r["text"] for r in got if r["doc_id"] in (1, None)} == {shared}
    texts = [r["text"] for r in got if r["doc_id"] == 4]
    assert unique in texts and all(shared not in t for t in texts)
    assert [r["passages"] is None for r in got if r["text"] == unique] == [True]
