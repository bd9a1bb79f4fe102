"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find values assigned to telling names, access keys and long hexadecimal strings.
A linear-chain conditional random field then tags every token of a text as the beginning of a
secret, inside one or outside, by the token's shape, the words around it and traits of the
whole text. It learns from the values that the patterns find, with and without the words around
them, so it also finds values of such a shape in other places and of other alphabets.

Every token of a text is scored. Where the scores alone settle that a token is outside, it parts
the text, and Viterbi's algorithm finds the best tags of the stretches between such tokens. These
are the best tags of the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.batches import map_batches
from custlens.session import stored

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile("[0-9]")
# Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "tagged")

# What each character is; those beyond the first 65,536 count as one sign.
CHARACTERS = [chr(c) for c in range(1 << 16)]
PARTING = np.array([c.isspace() or c in "\"'`=:,;|(){}<>[]" for c in CHARACTERS])
LETTER, NUMERAL = np.array([c.isalpha() for c in CHARACTERS]), np.array([c.isdigit() for c in CHARACTERS])
SMALL, CAPITAL = np.array([c.islower() for c in CHARACTERS]), np.array([c.isupper() for c in CHARACTERS])
LOWERED = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in CHARACTERS], np.uint64)
OUTSIDE, BEGIN, INSIDE = range(3)
SLOTS = 1 << 16
# Texts are cut into runs of this many tokens for training only.
RUN = 6
# Training takes one of this many runs that hold neither a secret nor a digit.
ORDINARY = 32

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost first and without overlap within a kind."""
    found, lower = [], text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]


# Slots of the weights: for each trait of a token's own form and of the whole text the first slot
# and how many values it has, then a slot for hidden neighbours, then those that words share.
FORM = {"any": 1, "length": 13, "kinds": 8, "turns": 9, "varied": 5, "mail": 2, "long mixed": 2, "size": 64, "code": 2}
FIRST = dict(zip(FORM, np.cumsum([0, *FORM.values()])))
HIDDEN = sum(FORM.values())
OWN, WORDS, TRAITS = 7, 3, 12
KINDS_AT = list(FORM).index("kinds")
# Odd numbers that spread the hashes of words, one for each place beside a token.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class Run:
    """Neighbouring tokens: their places, and the slots of each in turn."""

    spans: np.ndarray
    slots: np.ndarray


def runs(text: str) -> Iterator[Run]:
    """All tokens of a text as one run; none if it has no token."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF).astype(np.uint16)
    inside = ~PARTING.take(codes)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return
    # From here on only the characters of tokens, one token after the other.
    starts, ends, codes = edges[::2], edges[1::2], codes[inside]
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    letter, numeral = LETTER.take(codes), NUMERAL.take(codes)
    turn = np.zeros(len(codes), bool)
    turn[1:] = (letter[1:] != letter[:-1]) | (numeral[1:] != numeral[:-1]) | (SMALL.take(codes[:-1]) & CAPITAL.take(codes[1:]))
    turn[firsts] = False
    letters, numerals, turns = (np.add.reduceat(x, firsts, dtype=np.int64) for x in (letter, numeral, turn))
    varied = np.bitwise_count(np.bitwise_or.reduceat(np.uint64(1) << (codes & 63).astype(np.uint64), firsts))
    traits = {
        "any": 0,
        "length": np.minimum(lengths, 48) // 4,
        "kinds": (numerals > 0) * 4 + (letters > 0) * 2 + (lengths - letters - numerals > lengths // 8),
        "turns": np.minimum(turns, 24) // 3,
        "varied": np.minimum(varied, 16) // 4,
        "mail": np.logical_or.reduceat(codes == ord("@"), firsts),
        "long mixed": (turns > 8) & (lengths >= 20),
        "size": len(text).bit_length(),
        "code": "{" in text and ";" in text,
    }
    slots = np.empty((len(starts), TRAITS), np.int32)
    for at, (name, value) in enumerate(traits.items()):
        slots[:, at if at < OWN else at + WORDS] = FIRST[name] + value
    # Words are hashed in lower case. The empty word stands before the first token and behind the last.
    powers = np.cumprod(np.full(lengths.max(), SPREAD[0]))
    words = np.zeros(len(starts) + 3, np.uint64)
    words[2:-1] = np.add.reduceat(LOWERED.take(codes) * powers.take(np.arange(len(codes)) - np.repeat(firsts, lengths)), firsts)
    for word, hashes in enumerate((words[:-3], words[1:-2], words[3:])):
        mixed = (hashes ^ (hashes >> np.uint64(32))) * SPREAD[word]
        slots[:, OWN + word] = HIDDEN + 1 + (mixed >> np.uint64(32)) % np.uint64(SLOTS - HIDDEN - 1)
    yield Run(np.stack([starts, ends], 1), slots.ravel())


def training_runs(docs: DataFrame) -> DataFrame:
    """Distinct runs of all texts: ``slots``, ``tags``, and whether they hold a ``secret`` and
    ``digits``. Tokens inside a value that a pattern found are secret. Of the runs with neither,
    which are by far the most, one in ``ORDINARY`` is taken by a hash of its text."""

    def tagged(text: str) -> Iterator[tuple[list[int], list[int], bool, bool]]:
        values = sorted([m.span(2) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6] + [s[1:] for s in pattern_spans(text) if s[0] != "assign"])
        for run in runs(text):
            tags, value, last = [], 0, None
            for start, end in run.spans.tolist():
                while value < len(values) and values[value][1] <= start:
                    value += 1
                inside = value if value < len(values) and values[value][0] < end else None
                tags.append(OUTSIDE if inside is None else INSIDE if inside == last else BEGIN)
                last = inside
            for at in range(0, len(tags), RUN):
                part = text[run.spans[at][0] : run.spans[min(at + RUN, len(tags)) - 1][1]]
                secret, digits = any(tags[at : at + RUN]), DIGIT.search(part) is not None
                if secret or digits or zlib.crc32(part.encode("utf-8", "replace")) % ORDINARY == 0:
                    yield run.slots[at * TRAITS : (at + RUN) * TRAITS].tolist(), tags[at : at + RUN], secret, digits

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([r for text in batch["text"] if text for r in tagged(text)], columns=["slots", "tags", "secret", "digits"])

    return map_batches(docs.select("text"), run, "slots array<int>, tags array<int>, secret boolean, digits boolean").distinct()


@dataclass
class Tagger:
    """Weights of slots and of neighbouring tags."""

    weights: np.ndarray
    steps: np.ndarray

    def tag(self, run: Run) -> np.ndarray:
        """The best tags of a run; the tokens around it are outside."""
        slots = run.slots.reshape(-1, TRAITS)
        scores = sum(self.weights.take(slots[:, trait], axis=0) for trait in range(TRAITS))
        # The most that another tag can gain over OUTSIDE by the steps from and to its neighbours.
        # A token whose score lies further below that of OUTSIDE is outside in the best tags.
        gain = (self.steps - self.steps[:, :1]).max(axis=0) + (self.steps - self.steps[:1]).max(axis=1)
        unsettled = np.flatnonzero((scores + gain)[:, 1:].max(axis=1) >= scores[:, OUTSIDE] - 1e-6)
        tags = np.full(len(scores), OUTSIDE)
        if len(unsettled):
            for part in np.split(unsettled, np.flatnonzero(np.diff(unsettled) > 1) + 1):
                tags[part[0] : part[-1] + 1] = self.best_tags(scores[part])
        return tags

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """The best tags of neighbouring tokens by Viterbi's algorithm, between tokens that are outside."""
        best, back = scores[0] + self.steps[OUTSIDE], []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int((best + self.steps[:, OUTSIDE]).argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        return tags[::-1]

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the secrets of a text."""
        found: list[tuple[int, int]] = []
        for run in runs(text):
            tags = self.tag(run)
            for at in np.flatnonzero(tags != OUTSIDE):
                start, end = run.spans[at].tolist()
                if tags[at] == INSIDE and at and tags[at - 1] != OUTSIDE:
                    found[-1] = found[-1][0], end
                else:
                    found.append((start, end))
        return found


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(slots: np.ndarray, tags: np.ndarray, rounds: int = 80, decay: float = 1e-3) -> Tagger:
    """The most likely weights for runs of ``slots`` (run, token, trait; -1: a token that is
    outside for sure, as the first and last of each run) and their ``tags``."""
    n, size, traits = slots.shape
    used, numbers = np.unique(slots, return_inverse=True)
    numbers, sure = numbers.reshape(slots.shape), np.where(slots[:, :, :1] < 0, [0, -1e9, -1e9], 0)
    given = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", given[:, :-1], given[:, 1:])
    values = [np.zeros((len(used), 3)), np.zeros((3, 3))]
    speeds, sizes = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        weights, steps = values
        scores = sum(weights.take(numbers[:, :, trait], axis=0) for trait in range(traits)) + sure
        left, right = [scores[:, 0]], [np.zeros((n, 3))]
        for t in range(1, size):
            left.append(log_sum(left[-1][:, :, None] + steps, 1) + scores[:, t])
            right.append(log_sum(steps + (scores[:, size - t] + right[-1])[:, None, :], 2))
        right.reverse()
        total = log_sum(left[-1], 1)
        missed = np.exp(np.stack(left, 1) + np.stack(right, 1) - total[:, None, None]) - given
        slopes = [np.stack([np.bincount(numbers.ravel(), np.repeat(missed[:, :, k], traits), len(used)) for k in range(3)], 1) / n, -pairs / n]
        for t in range(1, size):
            joint = left[t - 1][:, :, None] + steps + (scores[:, t] + right[t])[:, None, :] - total[:, None, None]
            slopes[1] += np.exp(joint).sum(axis=0) / n
        # Steps of a size that adapts to the slopes seen so far.
        for i, slope in enumerate(slopes):
            slope += decay * values[i]
            speeds[i] = 0.9 * speeds[i] + 0.1 * slope
            sizes[i] = 0.99 * sizes[i] + 0.01 * slope**2
            values[i] = values[i] - 0.1 * (speeds[i] / (1 - 0.9**turn)) / (np.sqrt(sizes[i] / (1 - 0.99**turn)) + 1e-8)
    weights = np.zeros((SLOTS, 3), np.float32)
    weights[used[used >= 0]] = values[0][used >= 0]
    return Tagger(weights, values[1])


def learn(docs: DataFrame, max_documents: int = 20_000, max_runs: int = 2_000) -> Tagger | None:
    """A tagger from the patterns' finds in about ``max_documents`` texts, chosen by a hash of
    the text. At most ``max_runs`` runs with a secret, twice as many others with digits and
    ``max_runs`` without reach the driver, where the weights are fitted. None if the texts hold
    no secret.
    """
    share = max_documents / max(max_documents, docs.count())
    found = stored(training_runs(docs.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))), "secret_runs")
    order, shares = F.xxhash64("slots"), {"secret": 1, "digits and not secret": 2, "not digits and not secret": 1}
    rows = pd.concat([found.filter(c).orderBy(order).limit(k * max_runs).toPandas() for c, k in shares.items()])
    if not rows["secret"].any():
        return None
    slots, tags = np.full((len(rows), RUN + 2, TRAITS), -1), np.zeros((len(rows), RUN + 2), int)
    for at, (s, t) in enumerate(zip(rows["slots"], rows["tags"])):
        slots[at, 1 : len(t) + 1], tags[at, 1 : len(t) + 1] = np.reshape(s, (len(t), TRAITS)), t
    # The same runs without the words around them and the kinds of characters teach what the rest
    # of the shape tells, so that secrets of letters alone are found too.
    bare = slots.copy()
    bare[:, :, [KINDS_AT, *range(OWN, OWN + WORDS)]] = np.where(slots[:, :, :1] < 0, -1, HIDDEN)
    return fit_tagger(np.concatenate([slots, bare]), np.concatenate([tags, tags]))


def find_secrets(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs``: ``kind``, ``start`` and ``end`` (code
    points, end exclusive), by start and then by kind in the order of ``KINDS``.

    Spans of the patterns always stay; tagged ones are added where they touch none of them.
    Null and empty texts have no spans. Rows may repeat and ids may be null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for text in batch["text"]:
                found = pattern_spans(text) if text else []
                if text and tagger:
                    found += [("tagged", *s) for s in tagger.secrets(text) if all(s[1] <= start or end <= s[0] for _, start, end in found)]
                ordered = sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in ordered])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: numbers by pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, learn(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
