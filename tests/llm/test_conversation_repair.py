"""Conversation repair against all edits of small conversations. All messages are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from custlens.llm import conversation_repair

LEGAL = re.compile("(s?(ua)+)?")


def all_repairs(messages):
    """(cost, audit, repaired) of the cheapest edits, found by trying all."""
    found, longest_insert = [], 2 if len(messages) < 3 else 1

    def go(at, cost, audit, out, inserts):
        if at == len(messages):
            if LEGAL.fullmatch("".join(role[:1] for role, _ in out)):
                found.append((cost, audit, out))
        else:
            (role, text), fault = messages[at]
            go(at + 1, cost + 4, audit + "D", out, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                go(at + 1, cost + extra, audit + "K", [*out, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 3 + extra, audit + "R", [*out, (new, text)], 0)
        if inserts < longest_insert:
            for new in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*out, (new, "")], inserts + 1)

    go(0, 0, "", [], 0)
    return min(found, key=lambda f: f[:2])


def faults(messages):
    seen, found = set(), []
    for role, text in messages:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(7)
    texts = ["One.", "Two!", "Three? \n", "breaks off", " \t", "", "Four.\v", "Five ", "Six."]
    roles = ["user", "assistant", "system", "tool", " "]
    return {c: [(rnd.choices(roles, [6, 6, 2, 1, 1])[0], rnd.choice(texts)) for _ in range(rnd.randint(1, 4))] for c in range(150)}


def repaired_texts(messages):
    found = {}
    for row in messages.collect():
        found.setdefault(row["conv_id"], []).append((row["place"], row["role"], row["text"]))
    return {c: [m[1:] for m in sorted(rows)] for c, rows in found.items()}


def test_equals_trying_all_edits(spark, conversations):
    rows = [(c, t, role, text, "x") for c, messages in conversations.items() for t, (role, text) in enumerate(messages)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    reports, messages = conversation_repair.repair(turns)
    texts, digests = repaired_texts(messages), {r["conv_id"]: r["sha256"] for r in conversation_repair.transcript_digests(messages).collect()}
    reports = {r["conv_id"]: r for r in reports.collect()}
    assert set(reports) == set(conversations)
    for c, given in conversations.items():
        found = faults(given)
        cost, audit, out = all_repairs(list(zip(given, found)))
        assert (reports[c]["cost"], reports[c]["audit"], texts.get(c, [])) == (cost, audit, out), given
        assert [reports[c][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join(role[0] for role, _ in given)
        assert reports[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert digests.get(c) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


def test_long_conversations_need_no_other_result(monkeypatch):
    """Ranks at the end of short stretches give what one long stretch gives."""
    rnd = random.Random(3)
    for _ in range(200):
        rows = [(rnd.choice("uuas t"), rnd.random() < 0.1, rnd.random() < 0.2) for _ in range(rnd.randint(1, 60))]
        results = []
        for stretch in (200, 3, 1):
            monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
            search = conversation_repair.Search()
            for row in rows:
                search.add(*row)
            results.append(search.result())
        assert results[0] == results[1] == results[2]


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 2, "assistant", "Second."), (1, 5, "user", "Third."), (1, 5, "user", "Third."),
        (2, 1, None, None), (None, 1, "user", "No conversation."), (3, None, "user", "a" * 1_000_000 + "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    reports, messages = conversation_repair.repair(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 7, "KKKDI"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [len(text) for _, text in repaired_texts(messages)[3]] == [1_000_001, 0]
    reports, messages = conversation_repair.repair(turns.limit(0))
    assert reports.count() == messages.count() == conversation_repair.transcript_digests(messages).count() == 0
