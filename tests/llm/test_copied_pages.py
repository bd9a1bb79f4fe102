"""Main text of pages without article markup that stand in the table more than once."""

from custlens.llm import html_text


def test_copies_of_a_page_keep_their_text(spark):
    # Invented pages of one site: 1 stands there twice and has a mirror under the next path.
    page = "<div>Our notice</div><p>Story {0}</p><p>End {0}</p>"
    rows = [(1, "a", 1), (1, "a", 1), (2, "a2", 1), (3, "b", 3)]
    pages = spark.createDataFrame([(i, f"http://a.example/{path}", page.format(n)) for i, path, n in rows], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in html_text.main_text(pages).collect())
    assert got == [(i, f"Story {n}\nEnd {n}") for i, _, n in rows]
