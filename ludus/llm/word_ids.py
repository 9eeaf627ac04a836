"""Token ids of words, remembered in flat arrays so that whole texts can be put together at once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa


class WordIds:
    """``encode`` gives (ids of all words, number of ids of each) for a list of new words. When ``most`` words
    are held, all are forgotten."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kind: np.dtype, most: int) -> None:
        self.encode, self.kind, self.most = encode, kind, most
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, self.kind)
        self.ends = np.zeros(1, np.int64)

    def _slots(self, words: list[str]) -> np.ndarray:
        """Places of distinct words in ``ends``; unknown ones are learned first."""
        slots = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(slots < 0)
        if len(unknown) and len(self.slots) + len(unknown) > self.most:
            self._forget()
            unknown = np.arange(len(words))
        if len(unknown):
            new = [words[i] for i in unknown]
            ids, sizes = self.encode(new)
            slots[unknown] = known = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip(new, known.tolist()))
            self.ids = np.concatenate([self.ids, ids.astype(self.kind, copy=False)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return slots

    def texts(self, words: pa.Array, room: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text among them) for lists of words. Each text with
        words gets ``room`` places more at its end, whose content is undefined."""
        coded = words.flatten().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        starts = self.ends[slots]
        sizes = self.ends[slots + 1] - starts
        offsets = words.offsets.to_numpy()
        if room:
            sizes[offsets[1:][np.diff(offsets) > 0] - 1] += room
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places))
        ids = self.ids.take(places, mode="clip") if len(self.ids) else np.zeros(len(places), self.kind)
        return ids, np.concatenate([[0], ends])[offsets[1:]]
