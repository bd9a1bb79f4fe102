"""Repairs the order of roles in conversations by the cheapest edits.

A repaired conversation is empty or has an optional system message followed by pairs of a
user and an assistant message. Messages are kept, deleted or given to the other role, and
empty messages are inserted. Among the cheapest ways the one whose audit, the initials of its
edits in order, comes first in ASCII order is taken.

**One whole number decides.** The weight of a way through a conversation is a single large
integer: its high digits are the cost and its low digits the letters of the audit, in places
of fixed width that stay zero behind the last letter. The smaller integer is the cheaper way,
or of equally cheap ones the first, so an ordinary shortest-path search over (message, last
role) needs no rule for ties. Two ways to one node have as many letters other than inserts and
end in one, so neither audit is the beginning of the other, and what follows cannot swap them.

**Long conversations** are searched in stretches. At the end of a stretch the few open ways
are ranked, and the rank stands in front of the letters of the next stretch. The search reads
a few bytes per message and in sorted order; texts are joined to its decisions afterwards, by
conversation and content, so no task holds all texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.session import stored

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
# Added for a message that stays although its text breaks off.
TRUNCATED = 3
# Letters as digits, in ASCII order; 0 is the end of an audit.
DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
LETTERS = {digit: letter for letter, digit in DIGITS.items()}
BITS = 3
# Messages per stretch, and places for their letters: an insert before each message, one at the end.
STRETCH = 200
PLACES = 2 * STRETCH + 1
# Initial of the last role so far ("" at the start) -> initials that may follow, and ways to end.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


@dataclass
class Way:
    """A way through the messages so far: its weight, the letters placed in this stretch, and
    the audit of the stretches before."""

    weight: int
    used: int
    before: tuple | None

    def step(self, letters: str, extra: int = 0) -> Way:
        weight, used = self.weight, self.used
        for letter in letters:
            used += 1
            weight += (COSTS[letter] << BITS * (PLACES + 1)) + (DIGITS[letter] << BITS * (PLACES - used))
        return Way(weight + (extra << BITS * (PLACES + 1)), used, self.before)

    def audit(self) -> str:
        digits = (self.weight >> BITS * (PLACES - place) & (1 << BITS) - 1 for place in range(1, self.used + 1))
        parts, before = ["".join(LETTERS[d] for d in digits)], self.before
        while before:
            before, part = before
            parts.append(part)
        return "".join(reversed(parts))


def inserted(last: str) -> str:
    """The role of an inserted or changed message behind ``last``."""
    return "a" if last == "u" else "u"


class Search:
    """Cheapest ways to each last role, message by message."""

    def __init__(self):
        self.ways, self.messages = {"": Way(0, 0, None)}, 0

    def add(self, initial: str, faulty: bool, truncated: bool) -> None:
        if self.messages == STRETCH:
            self.next_stretch()
        self.messages += 1
        found: dict[str, Way] = {}

        def offer(role: str, way: Way) -> None:
            if role not in found or way.weight < found[role].weight:
                found[role] = way

        for last, way in self.ways.items():
            for role, letters in ((last, ""), (inserted(last), "I")):
                offer(role, way.step(letters + "D"))
                if not faulty:
                    extra = TRUNCATED if truncated else 0
                    offer(inserted(role), way.step(letters + "R", extra))
                    if initial and initial in FOLLOWING[role]:
                        offer(initial, way.step(letters + "K", extra))
        self.ways = found

    def next_stretch(self) -> None:
        """Keep the cost of each way, and its rank among all in place of its letters."""
        letters = (1 << BITS * (PLACES + 1)) - 1
        ranks = {role: n for n, role in enumerate(sorted(self.ways, key=lambda r: self.ways[r].weight & letters))}
        part = {role: Way(way.weight, way.used, None).audit() for role, way in self.ways.items()}
        self.ways = {
            role: Way((way.weight & ~letters) | ranks[role] << BITS * PLACES, 0, (way.before, part[role])) for role, way in self.ways.items()
        }
        self.messages = 0

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest way to a proper end."""
        ways = [w for last, way in self.ways.items() for role, w in ((last, way), (inserted(last), way.step("I"))) if role in ENDS]
        best = min(ways, key=lambda way: way.weight)
        return best.weight >> BITS * (PLACES + 1), best.audit()


class Conversation:
    """What a repair needs to remember of a conversation: about 25 bytes a message."""

    def __init__(self, conv_id: object):
        self.conv_id, self.search, self.contents, self.initials = conv_id, Search(), bytearray(), []
        self.faults, self.illegal, self.turns = Counter(), 0, []
        self.distinct_turns = 0

    def add(self, turn: int | None, content: bytes, initial: str, fault: str | None) -> None:
        if turn is not None and (not self.turns or turn != self.turns[1]):
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.distinct_turns += 1
        if self.initials and self.initials[-1] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.faults[fault] += 1
        self.search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
        self.contents += content
        self.initials.append(initial)

    def outcome(self) -> Iterator[tuple]:
        """The report, then the messages of the repaired conversation."""
        cost, audit = self.search.result()
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct_turns if self.turns else 0
        counts = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        yield self.conv_id, None, None, None, None, gaps, *counts, self.illegal, cost, audit
        last, at, place = "", 0, 0
        for letter in audit:
            if letter != "D":
                last = self.initials[at] if letter == "K" else inserted(last)
                content = None if letter == "I" else bytes(self.contents[16 * at : 16 * at + 16])
                yield self.conv_id, place, letter, content, None if letter == "K" else ROLES[last], *[None] * 7
                place += 1
            at += letter != "I"


def with_content(turns: DataFrame) -> DataFrame:
    """``turns`` without nulls in role and text, and ``content``: a digest of conversation, role and text."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.withColumn("content", F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text")))))


def judged(turns: DataFrame) -> DataFrame:
    """A narrow row per message: ``conv_id``, ``turn``, ``content``, the role's ``initial`` and
    the first ``fault`` of the message (blank, duplicate, truncated or null)."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    rows = with_content(turns).select("conv_id", "turn", "content", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    copy = F.row_number().over(Window.partitionBy("content").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("last") == "", "blank").when(copy, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault).drop("last")


def plans(turns: DataFrame) -> DataFrame:
    """Reports (``place`` is null) and edits of all conversations; see ``repair``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        open_one = None
        for batch in batches:
            for conv_id, *message in batch.itertuples(index=False, name=None):
                if open_one is None or conv_id != open_one.conv_id:
                    yield from open_one.outcome() if open_one else ()
                    open_one = Conversation(conv_id)
                open_one.add(*message)
        yield from open_one.outcome() if open_one else ()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = rows(batches)
        while part := list(islice(found, 10_000)):
            yield pd.DataFrame(part, columns=columns, dtype=object)

    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    schema = f"conv_id {kind}, place bigint, edit string, content binary, new_role string, {counts}"
    columns = [c.split()[0] for c in schema.split(", ")]
    messages = judged(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
    return map_batches(messages, run, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations of ``turns``, and the repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation's messages are taken by ``turn``, null first, and those of one turn by a
    digest of their content. Null roles and texts count as empty ones, and messages without a
    ``conv_id`` form one conversation.

    The first fault of a message counts. It is blank if it holds nothing but white space,
    duplicate if its role and text were seen earlier in the conversation, and truncated if it
    does not end in ``.``, ``!`` or ``?``. Blank and duplicate messages are always deleted. Only roles
    starting with s, u or a can be kept.

    The reports have ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and ``audit``: D(elete), I(nsert), K(eep) or R(ole changed) for each edit.
    The repaired messages have ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``. An
    empty table gives empty ones, and a conversation that is deleted whole has no messages.
    """
    found = stored(plans(turns), "conversation_plans")
    reports = found.filter("place is null").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = found.filter("place is not null").select("conv_id", "place", "edit", "content", "new_role")
    # Copies within a conversation share their content, and only one of them stays.
    texts = with_content(turns).groupBy("content").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    given = edits.filter("edit <> 'I'").join(texts, "content").select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    new = edits.filter("edit = 'I'").select("conv_id", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return reports, given.unionAll(new)


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text``, joined by line breaks.

    Messages are hashed one after the other in order of ``place``, so a worker never holds a
    whole conversation.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if digest and row.conv_id == conv_id:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = row.conv_id, hashlib.sha256()
                digest.update(f"{row.role}:{row.text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"], dtype=object)
        if digest:
            yield pd.DataFrame([(conv_id, digest.hexdigest())], columns=["conv_id", "sha256"], dtype=object)

    kind = messages.schema["conv_id"].dataType.simpleString()
    rows = messages.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_batches(rows, run, f"conv_id {kind}, sha256 string")
