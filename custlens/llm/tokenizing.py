"""Token ids of texts, with every distinct piece of text encoded once per Python worker.

A tokenizer splits a text into pre-tokens before it merges anything, so cutting a text
only where the tokenizer always splits gives the same ids as encoding the whole text. The
pieces of natural text repeat, and most are found in the worker's dictionary.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np

# Byte-level tokenizers attach one space to the word behind it and keep runs of white
# space together, so only a single space between two words is a safe place for a cut.
BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)|(?<=[a-z])(?=[.,!])")
# Tokenizers that leave white space out can be cut at it.
BETWEEN_SPACES = re.compile(r"[^ \t-\r]+")
# Letters outside these ranges can change in more ways than in case before they are encoded.
UNUSUAL = re.compile("[^\x00-\u012f\u0131-\u024f\u2010-\u2027\u20ac]")
# What the classes of a tokenizer's pattern hold within these ranges.
CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾", r"\s": r" \t-\r\x85\xa0"}
# Entries of a worker's dictionary, about 200 bytes each. A full one becomes the older one, whose
# entries are taken over as they are met again.
DICTIONARY_SIZE = 300_000
# Pieces that are encoded as one text.
JOINED = 1000

_encoders: dict[str, Encoder] = {}


def word_pattern(definition: dict) -> str | None:
    """The pattern of a tokenizer's pre-tokens, if it only knows lower-case ones without white space."""
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    normal = [n["type"] for n in (definition["normalizer"] or {}).get("normalizers", [])]
    if steps and steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and normal == ["NFC", "Replace", "Lowercase"]:
        return steps[0]["pattern"]["Regex"]
    return None


class Encoder:
    """Encodes texts by the pieces that ``definition``, a tokenizer file's content, allows."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        content = json.loads(definition)
        self.special = [t["content"] for t in content["added_tokens"]]
        pattern = word_pattern(content)
        for name, letters in CLASSES.items():
            pattern = pattern and pattern.replace(name, letters)
        self.words = re.compile(pattern) if pattern else None

    def cut(self, text: str) -> list[str]:
        if self.words is None:
            return BEFORE_SINGLE_SPACE.split(text)
        if UNUSUAL.search(text) or any(token in text for token in self.special):
            return BETWEEN_SPACES.findall(text)
        return self.words.findall(text.lower())

    def encode_pieces(self, pieces: list[str]) -> None:
        """Add the ids of ``pieces`` to the dictionary."""
        whole = pieces
        if self.words:
            # Pre-tokens keep apart when a space stands between them, so many are one text.
            whole = [p for p in pieces if not self.words.fullmatch(p) or UNUSUAL.search(p)]
            rest = list(set(pieces).difference(whole))
            for at in range(0, len(rest), JOINED):
                part = rest[at : at + JOINED]
                found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
                ids, words = np.array(found.ids, "<u4"), np.array(found.word_ids, int)
                ends = [0, *(np.flatnonzero(np.diff(words)) + 1).tolist(), len(ids)]
                self.known.update((piece, ids[a:b].tobytes()) for piece, a, b in zip(part, ends[:-1], ends[1:], strict=True))
        for piece, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers, without added tokens."""
        if len(self.known) > DICTIONARY_SIZE:
            self.known, self.older = {}, self.known
        cut = [self.cut(t) for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        met = new.intersection(self.older)
        self.known.update((piece, self.older[piece]) for piece in met)
        self.encode_pieces(list(new - met))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer; a worker keeps it from task to task."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of the tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
