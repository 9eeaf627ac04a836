"""Hashed words and word shingles of whole texts, computed for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Every
byte has a random 64-bit value; a word's hash is the sum of its bytes' values
times powers of an odd number, read off one running sum over all texts, and is
then mixed. Memory is bounded by ``CHUNK_BYTES``, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 2  # 3 modulo 4, so that its powers differ in many bits
# A-Z to a-z, white space to 0, and 0 to a byte that UTF-8 never uses.
_FOLD = bytes(
    0 if b in b" \t\n\v\f\r" else 0xFF if b == 0 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the bytes, powers of the base and of its inverse."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[0] = 0
    powers = [np.full(CHUNK_BYTES + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return values, *powers


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in at most ``CHUNK_BYTES`` folded bytes."""
    values, powers, inverse = _tables()
    codes = np.frombuffer(data, np.uint8)
    filled = np.zeros(len(codes) + 2, bool)
    filled[1:-1] = codes != 0
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values[codes] * powers[: len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def _long_text(data: bytes) -> np.ndarray:
    """Word hashes of a text that is hashed in pieces, cut between words."""
    parts, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = at + CHUNK_BYTES
        if end < len(data) and (cut := data.rfind(b"\0", at, end)) >= 0:
            end = cut + 1
        elif end < len(data):  # one word longer than a chunk: hash it piece by piece
            end = data.find(b"\0", end)
            end = len(data) if end < 0 else end
            whole = np.zeros(1, np.uint64)
            for k in range(at, end, CHUNK_BYTES):
                for piece in _hash_words(data[k : min(end, k + CHUNK_BYTES)])[1]:
                    whole = mix(whole * np.uint64(3) + piece)
            parts.append(whole)
            at = end
            continue
        parts.append(_hash_words(data[at:end])[1])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order. NULL counts as an empty text."""
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if group:
            starts, hashes = _hash_words(b"\0".join(group))
            ends = np.cumsum([len(g) + 1 for g in group])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
        if size + len(data) + 1 > CHUNK_BYTES:
            yield from flush()
            group, size = [], 0
        if len(data) >= CHUNK_BYTES:
            yield _long_text(data)
            continue
        group.append(data)
        size += len(data) + 1
    yield from flush()


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words. With fewer
    words the whole sequence counts as one run; without words the set is empty."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(0x2545F4914F6CDD1D) + words[k : len(words) - width + 1 + k])
    return np.unique(runs)
