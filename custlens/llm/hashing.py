"""64-bit hashes of words, spans and word shingles, computed over whole batches of texts.

The hash of a span of bytes is a polynomial in powers of an odd number modulo 2**64 with a
random value per byte. Prefix sums of its terms give the hash of every span at once, so a
batch costs a few numpy passes over its bytes whatever the number of spans. Two different
spans share a hash with probability about 2**-64; callers treat equal hashes as equality.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 1 << 20


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of ``x``; every ``seed`` gives another function."""
    x = x + np.uint64((seed + 1) * BASE & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)`` of a byte array; the same bytes give the same
    hash wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of UTF-8 texts in order, and the number of words of each text.

    A word is a run of bytes without ASCII white space; A-Z count as a-z. A null text has
    no words. Long batches are worked off in pieces that end between words, which bounds
    the memory by the piece and not by the longest text.
    """
    data = b"\n".join(t or b"" for t in texts).lower()
    offsets = np.cumsum([0] + [len(t or b"") + 1 for t in texts[:-1]])
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        cut = SPACE.search(data, at + PIECE)
        end = cut.end() if cut else len(data)
        piece = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(piece) + 2, dtype=np.int8)
        inside[1:-1] = (piece != 32) & ((piece < 9) | (piece > 13))
        edges = np.diff(inside)
        starts = np.flatnonzero(edges == 1)
        hashes.append(span_hashes(piece, starts, np.flatnonzero(edges == -1)))
        places.append(starts + at)
        at = end
    places = np.concatenate(places)
    counts = np.bincount(np.searchsorted(offsets, places, "right") - 1, minlength=len(texts)) if len(texts) else places
    return np.concatenate(hashes), counts


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words of one text; a shorter text is one run."""
    n = len(words)
    if not n:
        return words
    width = min(n, k)
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for j in range(width):
        total = total * np.uint64(BASE) + words[j : n - width + 1 + j]
    return mix(total, width)


def texts_of(words: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The words of each text in turn."""
    at = 0
    for n in counts:
        yield words[at : at + n]
        at += n
