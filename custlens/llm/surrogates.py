"""Replaces personal data in texts by surrogates of the same kind.

Each entity (an e-mail address, a phone, card or account number, an IP address, a secret, a
part of a person's name) gets a surrogate drawn by a keyed hash of its value, so the same
entity reads the same in every document and nobody without the key can trace it back. A
number keeps its length, grouping and prefix, an address its form, and a name its script,
capitals and gender.

Numbers need no check to stay apart: all numbers of a form are replaced one to one. Names,
addresses and secrets are drawn, so two passes keep them apart. The first gathers the distinct
ones of the corpus, as keyed digests, and looks for surrogates that two of them share or that
are in the corpus themselves; those draw again, longer each time, until none is left. The
second rewrites the texts. Entities that had to draw again are few, and they alone are joined
to the documents that hold them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.session import stored

# Forms of address that announce a name, by the gender they state.
FEMALE = "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Госпожа Κυρία".split()
MALE = "Mr Herr Herrn Monsieur Señor Sr Signor Господин Κύριος".split()
TITLES = "|".join(FEMALE + MALE)
# Consonants and vowels from which names are made, and the last letter of a woman's name.
SCRIPTS = {
    "latin": ("bdfgklmnprstv", "aeiou", "a"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", "а"),
    "greek": ("βγδζκλμνπρστ", "αειου", "α"),
}
NAME = r"[^\W\d_]+(?:[-’'][^\W\d_]+)*"
EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)")
NUMBER = re.compile(
    r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w+])(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w+])(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\w)"
    # International, with an area code in brackets, with a leading zero (no dates), 3-3-4 digits.
    r"|(?<![\w+])(?<!\d[.,/-])(?P<phone>(?:\+|00)\d{1,3}(?:[ ./-]?\(\d{1,5}\))?(?:[ ./-]?\d{2,5}){2,5}"
    r"|\((?:\d{3}|0\d{1,4})\)[ ./-]?\d{2,5}(?:[ ./-]?\d{2,5}){1,3}"
    r"|(?!\d\d?([./-])\d\d?\5(?:\d{4}|\d\d)(?![./-]?\d))0\d{1,4}(?:[ ./-]?\d{2,5}){2,4}"
    r"|\d{3}([ .-])\d{3}\6\d{4})(?!\w)"
)
# Any number that is announced as one to call.
CALLED = re.compile(r"(?i:\b(?:tel|fax|phone|mobile|telefon|téléphone|teléfono)\b)[.:]*\s*(?P<phone>\d{2,5}(?:[ ./-]?\d{2,5}){1,4})(?!\w)")
SECRET = re.compile(
    r"\b(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?(?P<secret>[\w+/=.-]{8,})"
)
PERSON = re.compile(rf"\b(?P<title>{TITLES})\b\.?\s+(?P<name>(?!(?:{TITLES})\b){NAME}(?: {NAME})?)")
DIGIT = re.compile(r"\d")
NUMBERS = ("phone", "card", "account", "ip")
ALPHABETS = {"0": "0123456789", "f": "abcdef", "x": "abcdefghijklmnopqrstuvwxyz"}
# What is stored of an entity: nothing that tells it to those without the key.
FOUND = "kind string, form string, digest binary"


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of all entities of a text, in order.

    Numbers are compared without their separators and addresses without case. Of a name
    after a form of address, capitalised words count; the same words elsewhere in the text
    are the same person's name.
    """
    found, names = [], {}
    # Most texts lack what an entity of a kind must hold, which is quick to see.
    searched = [EMAIL] * ("@" in text) + [SECRET] * ("=" in text or ":" in text) + [CALLED, NUMBER] * bool(DIGIT.search(text))
    for m in (m for pattern in searched for m in pattern.finditer(text)):
        kind = next(k for k, v in m.groupdict().items() if v is not None)
        start, end = m.span(kind)
        if any(a < end and start < b for a, b, *_ in found):
            continue
        value = m[kind]
        if kind in ("phone", "card", "account"):
            value = re.sub(r"[\W_]", "", value)
        found.append((start, end, kind, value.lower() if kind == "email" else value))
    for m in PERSON.finditer(text) if any(t in text for t in FEMALE + MALE) else ():
        parts = [p for p in m["name"].split(" ") if p[0].isupper()]
        gender = "woman" if m["title"] in FEMALE else "man"
        names |= dict.fromkeys(parts[-1:], "family") | dict.fromkeys(parts[:-1], gender)
    if names:
        taken = [(a, b) for a, b, *_ in found]
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})\b", text):
            if not any(a < m.end() and m.start() < b for a, b in taken):
                found.append((*m.span(), names[m[0]], m[0]))
    return sorted(found)


def keyed(text: str, key: bytes, size: int = 16) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), key=key, digest_size=size).digest()


def next_number(places: list[int], bases: list[int], prefix: str, key: bytes) -> list[int]:
    """The number after this one on a circle of all numbers with these ``bases``.

    Only the key tells the order on the circle. No two numbers have the same next one, and none
    is its own, so surrogates stay apart even where every number of a form is in use.
    """
    half = len(bases) // 2
    sizes = math.prod(bases[:half]), math.prod(bases[half:])
    halves = [0, 0]
    for i, (place, base) in enumerate(zip(places, bases)):
        halves[i >= half] = halves[i >= half] * base + place

    def stir(turns: Iterator[int], sign: int) -> None:
        for turn in turns:
            side = turn % 2
            shift = int.from_bytes(keyed(f"{prefix}|{bases}|{turn}|{halves[1 - side]}", key, 32))
            halves[side] = (halves[side] + sign * shift) % sizes[side]

    stir(range(8), 1)
    halves[:] = divmod((halves[0] * sizes[1] + halves[1] + 1) % math.prod(sizes), sizes[1])
    stir(reversed(range(8)), -1)
    number, out = halves[0] * sizes[1] + halves[1], []
    for base in reversed(bases):
        number, place = divmod(number, base)
        out.append(place)
    return out[::-1]


def other_number(kind: str, value: str, key: bytes) -> str:
    """Surrogate of a number: digits for digits and letters for letters, after the same prefix."""
    if kind == "ip":
        return ".".join(map(str, next_number([int(p) for p in value.split(".")], [256] * 4, kind, key)))
    kept = 4 if kind == "account" else 1
    letters = [c.isalpha() for c in value[kept:]]
    places = [ord(c) - ord("A") if letter else int(c) for c, letter in zip(value[kept:], letters)]
    new = next_number(places, [26 if letter else 10 for letter in letters], value[:kept], key)
    return value[:kept] + "".join(chr(ord("A") + n) if letter else str(n) for n, letter in zip(new, letters))


def form_of(kind: str, value: str, key: bytes) -> str:
    """What a drawn surrogate has in common with the entity."""
    if kind in ("woman", "man", "family"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "greek" if "Ͱ" <= value[0] <= "Ͽ" else "latin"
        return f"{script} {'capitals' if value.isupper() and len(value) > 1 else 'name'}"
    value, _, domain = value.partition("@") if kind == "email" else (value, "", "")
    letter = "f" if re.fullmatch("[0-9a-fA-F]+", value) else "x"
    form = "".join("0" if c.isdecimal() else c if not c.isalnum() else letter.upper() if c.isupper() else letter for c in value)
    return f"{form}@{keyed(domain, key, 8).hex()}.example" if kind == "email" else form


def drawn(kind: str, form: str, digest: bytes, attempt: int = 0) -> str:
    """Surrogate of a name, address or secret; every attempt draws another one."""

    def draws() -> Iterator[int]:
        block = 0
        while True:
            yield from keyed(f"{attempt}|{block}", digest, 64)
            block += 1

    draw = draws()
    if kind in ("woman", "man", "family"):
        script, capitals = form.split()
        consonants, vowels, ending = SCRIPTS[script]
        name = "".join(s[next(draw) % len(s)] for _ in range(3 + attempt // 8) for s in (consonants, vowels))
        name = name[:-1] + ending if kind == "woman" else name + consonants[next(draw) % len(consonants)]
        return name.upper() if capitals == "capitals" else name.capitalize()
    # Short ones are few, so later attempts make them longer.
    form, at, host = form.partition("@") if kind == "email" else (form, "", "")
    new = []
    for c in form + "x" * (attempt // 4):
        letters = ALPHABETS.get(c.lower())
        letter = letters[next(draw) % len(letters)] if letters else c
        new.append(letter.upper() if c.isupper() else letter)
    return "".join(new) + at + host


def in_form_of(surface: str, value: str) -> str:
    """``value`` with the separators of ``surface``."""
    rest = iter(value)
    return "".join(next(rest) if c.isalnum() else c for c in surface)


def rewrite(text: str, key: bytes, attempts: dict[bytes, int]) -> tuple[str, int]:
    """``text`` with its surrogates, and their number. ``attempts`` has the digests of entities
    that had to draw again."""
    out, at, found = [], 0, entities(text)
    for start, end, kind, value in found:
        if kind in NUMBERS:
            new = other_number(kind, value, key)
            new = new if kind == "ip" else in_form_of(text[start:end], new)
        else:
            digest = keyed(f"{kind}|{value}", key)
            new = drawn(kind, form_of(kind, value, key), digest, attempts.get(digest, 0))
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:], len(found)


def found_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``kind``, ``form`` and ``digest`` of the distinct names, addresses and secrets
    of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((doc, e) for doc, text in zip(batch["doc_id"], batch["text"]) for e in {x[2:] for x in entities(text)})
            rows = [(doc, kind, form_of(kind, value, key), keyed(f"{kind}|{value}", key)) for doc, (kind, value) in found if kind not in NUMBERS]
            yield pd.DataFrame(rows, columns=["doc_id", "kind", "form", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.filter("text is not null").select("doc_id", "text"), run, f"doc_id {kind}, {FOUND}")


def redrawn(values: DataFrame, key: bytes) -> DataFrame:
    """``digest`` and ``attempt`` of the entities whose first surrogate is taken.

    ``values`` has the distinct ``kind``, ``form`` and ``digest``. Afterwards no two entities of
    a kind share a surrogate, and none is another entity.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = [drawn(*row) for row in zip(batch["kind"], batch["form"], batch["digest"], batch["attempt"])]
            yield batch.assign(surrogate=[keyed(f"{k}|{n}", key) for k, n in zip(batch["kind"], new)])

    tried = values.withColumn("attempt", F.lit(0))
    while True:
        found = stored(tried.mapInPandas(run, f"{FOUND}, attempt int, surrogate binary"), "surrogates")
        owner = F.min(F.struct("attempt", "digest"))["digest"]
        shared = found.groupBy("surrogate").agg(owner.alias("owner"), F.count("*").alias("n")).filter("n > 1")
        shared = found.join(shared, "surrogate").filter("digest <> owner").select("digest")
        real = found.join(values.select(F.col("digest").alias("surrogate")), "surrogate", "left_semi").select("digest")
        taken = stored(shared.unionAll(real).distinct(), "taken_surrogates")
        if taken.isEmpty():
            return found.filter("attempt > 0").select("digest", "attempt")
        again = taken.withColumn("again", F.lit(1))
        attempt = (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        tried = found.join(again, "digest", "left").select("kind", "form", "digest", attempt)


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_replaced``.

    All columns and rows are kept, repeated ones too. A null text stays null with 0
    replacements. Dates and plain numbers of fewer than 13 digits stay. ``key`` (at most 64 bytes) is the secret that links entities and
    surrogates; the same key gives the same surrogates in a later run, save for entities
    that had to draw again. Columns of ``docs`` called ``n_replaced``, ``_doc`` or
    ``_attempts`` are left out.
    """
    docs = docs.drop("n_replaced", "_doc", "_attempts")
    found = stored(found_entities(docs, key), "entities")
    again = redrawn(found.select("kind", "form", "digest").distinct(), key)
    again = found.join(again, "digest").groupBy("doc_id").agg(F.collect_set(F.struct("digest", "attempt")).alias("_attempts"))
    # Stored, the table has a known size: while it is small, no text is shuffled for it.
    again = stored(again.withColumnRenamed("doc_id", "_doc"), "redrawn_surrogates")
    columns = docs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new = [
                (None, 0) if text is None else rewrite(text, key, {bytes(a["digest"]): a["attempt"] for a in ([] if more is None else more)})
                for text, more in zip(batch["text"], batch["_attempts"])
            ]
            yield batch[columns].assign(text=[t for t, _ in new], n_replaced=[n for _, n in new])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    joined = docs.join(again, docs["doc_id"].eqNullSafe(again["_doc"]), "left").drop("_doc")
    return map_batches(joined, run, f"{schema}, n_replaced int")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"replace in production") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_surrogates(docs.select("doc_id", "text"), key)
