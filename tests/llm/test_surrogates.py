"""Surrogates stay apart however many entities there are, and other numbers stay as they are."""

import pytest

from custlens.llm import surrogates

KEY = b"k"


def test_all_numbers_of_a_form_stay_apart():
    numbers = [f"2{i:05d}" for i in range(100_000)]
    new = [surrogates.other_number("phone", n, KEY) for n in numbers]
    assert sorted(new) == numbers and not any(a == b for a, b in zip(numbers, new))


@pytest.mark.parametrize("kind, value", [("account", "DE12AB34567890123456"), ("ip", "10.0.0.255"), ("card", "4000123412341234")])
def test_numbers_keep_their_form(kind, value):
    new = surrogates.other_number(kind, value, KEY)
    assert new != value and (kind == "ip" or [c.isdigit() for c in new] == [c.isdigit() for c in value])


def test_colliding_surrogates_are_drawn_again(spark):
    # Made up for the test: more short secrets and addresses than their forms have room for.
    entities = [("secret", f"{i:02d}") for i in range(100)] + [("email", f"{a}{b}@x.example") for a in "abcdefgh" for b in "abcdefgh"]
    rows = [(k, surrogates.form_of(k, v, KEY), surrogates.keyed(f"{k}|{v}", KEY)) for k, v in entities]
    attempts = {bytes(r["digest"]): r["attempt"] for r in surrogates.redrawn(spark.createDataFrame(rows, surrogates.FOUND), KEY).collect()}
    new = {(k, surrogates.drawn(k, form, digest, attempts.get(digest, 0))) for k, form, digest in rows}
    assert len(new) == len(entities) and not new & set(entities)


@pytest.mark.parametrize("text", [
    "on 2024-01-15 or 15.01.2024, 01/02/2024, 01.02.24", "12345678 inhabitants", "1 234 567 people, 1.234.567,89", "0.123456789", "pages 100-200 300",
])
def test_dates_and_plain_numbers_stay(text):
    assert surrogates.rewrite(text, KEY, {}) == (text, 0)


@pytest.mark.parametrize("number", [
    "+49 30 1234567", "0171/1234567", "030 1234567", "(030) 123456", "01 02 03 04 05", "01.02.03.04.05", "544-555-8128", "+1 (544) 555-8128", "0044 20 7946 0958", "Tel. 5558128",
])
def test_phone_numbers_go(number):
    # Invented numbers.
    text, n = surrogates.rewrite(f"call {number}, please", KEY, {})
    assert n == 1 and number not in text and text.endswith(", please")


def test_repeated_rows_and_long_texts(spark):
    # Invented people.
    text = "Mr. John Smith met Frau Anna Weber. " * 20_000
    docs = spark.createDataFrame([(1, text), (1, text), (None, "Mr. John Smith"), (2, None)], "doc_id long, text string")
    got = surrogates.with_surrogates(docs, KEY).collect()
    whole = {r["text"] for r in got if r["doc_id"] == 1}
    alone = next(r["text"] for r in got if r["doc_id"] is None)
    assert len(got) == 4 and len(whole) == 1 and whole.pop().startswith(alone) and "Smith" not in alone
    assert surrogates.with_surrogates(docs.limit(0), KEY).count() == 0
