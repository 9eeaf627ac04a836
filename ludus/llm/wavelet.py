"""A compressed file of token ids that can be searched without unpacking it.

The ids form a wavelet matrix: one plane of bits for each binary digit, the highest
first. After each plane the ids are dealt anew, those with a 0 before those with a
1, each in their old order. Counting the ones up to a place (rank) leads from plane
to plane, and finding the k-th of them (select) leads back. One id, the number of
occurrences of an id and the place of its k-th occurrence thus take one step for
each plane.

Planes are stored in blocks that are compressed apart, with the number of ones
before each. The file begins with a directory of the blocks, and a reader opens only
those it needs. It also holds the documents that the ids belong to.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from zstandard import compress, decompress

MAGIC = b"IDPLANES"
# Bits in one compressed block of a plane; a multiple of 8.
BLOCK_BITS = 1 << 18


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers by their differences, which are small where they ascend."""
    return compress(np.diff(values.astype("<i8"), prepend=np.int64(0)).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(decompress(data), "<i8"))


def pack(ids: np.ndarray, sizes: np.ndarray, names: np.ndarray, unnamed: int = 0) -> bytes:
    """The file for documents with these numbers of ids. ``names`` are their whole-number
    names; the first ``unnamed`` documents have none."""
    digits = max(1, int(ids.max(initial=0)).bit_length())
    frames, ends, planes, at = [_packed(np.cumsum(sizes)), _packed(names)], [], [], 0
    for digit in reversed(range(digits)):
        ones = (ids & ids.dtype.type(1 << digit)) != 0
        bits = np.packbits(ones)
        blocks = [bits[k : k + BLOCK_BITS // 8] for k in range(0, len(bits), BLOCK_BITS // 8)]
        counts = np.cumsum([0, *(int(np.bitwise_count(b).sum()) for b in blocks)]).tolist()
        frames += [compress(b.tobytes(), 1) for b in blocks]
        planes.append(counts)
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    for frame in frames:
        at += len(frame)
        ends.append(at)
    head = json.dumps({"ids": len(ids), "unnamed": unnamed, "ends": ends, "ones": planes}).encode("ascii")
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *frames])


class TokenFile:
    """Reads a packed file through ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        start = read(16, 0)
        if start[:8] != MAGIC:
            raise ValueError("not a file of token ids")
        length = int.from_bytes(start[8:], "little")
        head = json.loads(read(length, 16))
        self.read, self.base = read, 16 + length
        self.n, self.unnamed, self.ones = head["ids"], head["unnamed"], head["ones"]
        self.ends = [0, *head["ends"]]
        self.blocks = -(-self.n // BLOCK_BITS)
        self.block = lru_cache(maxsize=64)(self._block)

    def _frame(self, k: int) -> bytes:
        return self.read(self.ends[k + 1] - self.ends[k], self.base + self.ends[k])

    def _block(self, plane: int, block: int) -> np.ndarray:
        return np.frombuffer(decompress(self._frame(2 + plane * self.blocks + block)), np.uint8)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """(end of each document among the ids, its name)."""
        return _unpacked(self._frame(0)), _unpacked(self._frame(1))

    def all_ids(self) -> np.ndarray:
        """Every id in order: the dealing is undone from the last plane to the first."""
        ids = np.zeros(self.n, np.uint16 if len(self.ones) <= 16 else np.uint32)
        for digit in range(len(self.ones)):
            plane = len(self.ones) - 1 - digit
            bits = [self._block(plane, k) for k in range(self.blocks)]
            ones = np.unpackbits(np.concatenate(bits), count=self.n).view(bool) if bits else np.zeros(0, bool)
            zeros = self.n - self.ones[plane][-1]
            dealt = np.empty_like(ids)
            dealt[np.flatnonzero(~ones)] = ids[:zeros]
            dealt[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = dealt
        return ids

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before this place."""
        block, rest = divmod(place, BLOCK_BITS)
        if not rest:
            return self.ones[plane][block]
        bits = self.block(plane, block)
        tail = int(bits[rest >> 3]) >> (8 - (rest & 7)) if rest & 7 else 0
        return self.ones[plane][block] + int(np.bitwise_count(bits[: rest >> 3]).sum()) + tail.bit_count()

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Place of the k-th 0 or 1 of a plane, from k = 0."""
        ones = self.ones[plane]
        before = ones if bit else [min(self.n, b * BLOCK_BITS) - o for b, o in enumerate(ones)]
        block = bisect_right(before, k) - 1
        bits = np.unpackbits(self.block(plane, block), count=min(BLOCK_BITS, self.n - block * BLOCK_BITS))
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - before[block]])

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        token = 0
        for plane, ones in enumerate(self.ones):
            rank = self._rank(plane, place)
            bit = self._rank(plane, place + 1) - rank
            place = self.n - ones[-1] + rank if bit else place - rank
            token = token << 1 | bit
        return token

    def _span(self, token: int, low: int, high: int) -> tuple[int, int]:
        """Where the occurrences between two places lie after the last plane."""
        if token < 0 or token >> len(self.ones):
            return 0, 0
        for plane, ones in enumerate(self.ones):
            a, b = self._rank(plane, low), self._rank(plane, high)
            if token >> (len(self.ones) - 1 - plane) & 1:
                low, high = self.n - ones[-1] + a, self.n - ones[-1] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often an id occurs from place ``low`` up to, not including, ``high``."""
        low, high = self._span(token, low, self.n if high is None else high)
        return high - low

    def places(self, token: int) -> list[int]:
        """All places of an id, in order."""
        found = []
        for place in range(*self._span(token, 0, self.n)):
            for plane in reversed(range(len(self.ones))):
                zeros = self.n - self.ones[plane][-1]
                bit = token >> (len(self.ones) - 1 - plane) & 1
                place = self._select(plane, bit, place - zeros if bit else place)
            found.append(place)
        return found
