"""Byte-level BPE encoding and decoding of whole texts.

New pre-tokens are merged side by side in flat arrays: each round merges the
leftmost pair of the lowest rank in every one of them. Few need many rounds; those
still open after ``ROUNDS`` follow a rank queue instead: every adjacent pair that
the vocabulary knows is filed in the bucket of its merge rank by its place in a
linked list of parts; a two-level bitmap over the ranks finds the lowest filled
bucket by find-first-set, and entries made stale by an earlier merge are skipped
when they surface. The cost is near linear in the bytes, however long a pre-token
is, where rescanning for the best pair would be quadratic.

Ids equal those of the ``tiktoken`` library for the same rank file and split
pattern, without special tokens. A NULL text counts as an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.llm.word_ids import WordIds
from ludus.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Ranks per word of the bitmap's lower level: 2**9.
WORD_BITS = 9
WORD_MASK = (1 << WORD_BITS) - 1
# Words whose ids a worker remembers, and pre-tokens of texts that are not cut at blanks.
REMEMBERED_WORDS = 200_000
REMEMBERED_PARTS = 100_000
# Merges of a pre-token side by side with others, before it goes through the queue.
ROUNDS = 32
# Stands for a pair that the vocabulary does not know.
UNKNOWN = np.iinfo(np.int32).max
# Texts that are held as Python strings at once.
SLICE_TEXTS = 500
# Characters of text whose new words are merged together.
GROUP_CHARS = 1_000_000
# Unicode white space, as the split pattern means it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _char_class(major: str) -> str:
    """Regular-expression ranges of all characters of one major Unicode category."""
    ranges, start = [], None
    for code in range(0x110001):
        inside = code < 0x110000 and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """The split pattern of the rank files: contractions, letters, digits, other signs, white space."""
    letters, digits = _char_class("L"), _char_class("N")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{_SPACE}{letters}{digits}]+"
        f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


# A blank between white space and white space (or the end) belongs to a longer
# run; every other blank begins a pre-token.
_BLANK_IN_RUN = re.compile(f"[{_SPACE}] (?:[{_SPACE}]|\\Z)")


class Tokenizer:
    """Encodes and decodes with one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        # Ranks of all single bytes and pairs of bytes; -1 where there is none.
        byte = [bytes([b]) for b in range(256)]
        self.singles = np.array([ranks.get(b, -1) for b in byte], np.int32)
        self.doubles = np.array([ranks.get(a + b, -1) for a in byte for b in byte], np.int32)
        # Ranks of all pairs of pieces, by the ranks of both.
        pairs = np.fromiter(chain.from_iterable(
            (ranks[piece[:k]] * len(self.pieces) + ranks[piece[k:]], rank) for piece, rank in ranks.items()
            for k in range(1, len(piece)) if piece[:k] in ranks and piece[k:] in ranks), np.int64).reshape(-1, 2)
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.split = split_pattern()
        self.parts = WordIds(self._pretoken_ids, np.dtype(np.int32), REMEMBERED_PARTS)
        self.words = WordIds(self._after_blank, np.dtype(np.int32), REMEMBERED_WORDS)  # for words after a blank

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank under which each two parts merge."""
        if not len(self.pairs):
            return np.full(len(left), UNKNOWN, np.int32)
        asked = left.astype(np.int64) * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pairs, asked), len(self.pairs) - 1)
        return np.where(self.pairs[at] == asked, self.pair_ranks[at], UNKNOWN).astype(np.int32)

    def merge(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pre-tokens, number of ids of each). In each, the leftmost pair of the lowest rank merges first."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        codes = np.frombuffer(b"".join(pretokens), np.uint8).astype(np.intp)
        parts, owners = self.singles[codes], np.repeat(np.arange(len(pretokens), dtype=np.int32), lengths)
        ranks = np.append(self.doubles[codes[:-1] << 8 | codes[1:]], np.int32(-1))[: len(codes)]  # of a part and the next
        ranks[ranks < 0] = UNKNOWN
        ranks[np.cumsum(lengths) - 1] = UNKNOWN
        done = []
        for _ in range(ROUNDS):
            if not len(parts):
                break
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            sizes = np.diff(starts, append=len(parts))
            least = np.minimum.reduceat(ranks, starts)
            still = least != UNKNOWN
            if not still.all():
                kept = np.repeat(still, sizes)
                done.append((parts[~kept], owners[~kept]))
                parts, owners, ranks = parts[kept], owners[kept], ranks[kept]
                least, sizes = least[still], sizes[still]
            lowest = np.flatnonzero(ranks == np.repeat(least, sizes))
            lowest = lowest[np.diff(owners[lowest], prepend=-1) != 0]
            parts[lowest] = least
            kept = np.ones(len(parts), bool)
            kept[lowest + 1] = False
            parts, owners, ranks = parts[kept], owners[kept], ranks[kept]
            merged = lowest - np.arange(len(lowest))  # their places, now that one part of each pre-token before is gone
            ranks[merged] = UNKNOWN
            for left in (merged[merged > 0] - 1, merged[merged < len(parts) - 1]):
                left = left[owners[left] == owners[left + 1]]
                ranks[left] = self._pair_ranks(parts[left], parts[left + 1])
        if len(parts):
            rest = np.unique(owners)
            found = self._merge_by_queue([pretokens[i] for i in rest])
            done.append((np.array([*chain.from_iterable(found)], np.int32), np.repeat(rest, [*map(len, found)])))
        if not done:
            return parts, lengths
        parts, owners = map(np.concatenate, zip(*done))
        return parts[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(pretokens))

    def _merge_by_queue(self, pretokens: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each pre-token, by the rank queue."""
        text, rank_of, n = b"".join(pretokens), self.ranks.get, sum(map(len, pretokens))
        starts = [0, *accumulate(map(len, pretokens))]
        fence = bytearray(n + 1)  # 1 where a pre-token begins, and at the end
        for start in starts:
            fence[start] = 1
        ids = self.singles[codes := np.frombuffer(text, np.uint8)].tolist()
        follow = list(range(1, n + 2))  # linked list: start of the next part
        before = list(range(-1, n))  # and of the part before
        # All pairs of single bytes are filed at once.
        first = self.doubles[codes[:-1].astype(np.intp) << 8 | codes[1:]]
        first[np.frombuffer(fence, bool)[1:n]] = -1
        filed = [*first.tolist(), -1, -1]  # rank under which a part and its successor are filed
        places = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
        filled, at = np.unique(first[places], return_index=True)
        ends = [*at[1:].tolist(), len(places)]
        buckets: dict[int, list[int]] = {r: places[i:j].tolist() for r, i, j in zip(filled.tolist(), at.tolist(), ends)}
        bottom = [0] * ((len(self.pieces) >> WORD_BITS) + 1)
        top = 0  # bit w is set while bottom[w] is not 0, whose bits stand for filled buckets
        for rank in buckets:
            bottom[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
            top |= 1 << (rank >> WORD_BITS)
        fresh: list[int] = []
        while True:
            for i in fresh:
                rank = rank_of(text[i : follow[follow[i]]])
                filed[i] = -1 if rank is None else rank
                if rank is None:
                    continue
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    bottom[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                    top |= 1 << (rank >> WORD_BITS)
            if not top:
                break
            high = (top & -top).bit_length() - 1
            word = bottom[high]
            lowest = high << WORD_BITS | (word & -word).bit_length() - 1
            bottom[high] = word = word & (word - 1)
            if not word:
                top &= top - 1
            # Pairs of one rank are the same bytes, and a merge only makes longer
            # ones. In a pre-token, the merges of a rank can thus be done in one go
            # unless one of them makes a pair of a lower rank, which then comes first.
            waiting = []
            held = -1  # start of the pre-token whose further merges wait
            for i in sorted(buckets.pop(lowest)):
                if filed[i] != lowest:
                    continue  # stale: one of the two parts has changed since
                if i < held:
                    waiting.append(i)
                    continue
                gone = follow[i]
                end = follow[i] = follow[gone]
                before[end] = i
                ids[i] = lowest
                filed[gone] = filed[i] = -1
                near = [] if fence[end] else [i]
                if not fence[i]:
                    near.append(before[i])
                for j in near:
                    rank = rank_of(text[j : follow[follow[j]]])
                    if rank is None:
                        filed[j] = -1
                        continue
                    if rank < lowest:
                        held = starts[bisect_right(starts, i)]
                    filed[j] = rank
                    if rank in buckets:
                        buckets[rank].append(j)
                    else:
                        buckets[rank] = [j]
                        bottom[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
                        top |= 1 << (rank >> WORD_BITS)
            fresh = waiting
        made = []
        for start, end in pairwise(starts):
            own, i = [], start
            while i < end:
                own.append(ids[i])
                i = follow[i]
            made.append(tuple(own))
        return made

    def _pretoken_ids(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pre-tokens, number of ids of each). One that is a piece of the vocabulary is not merged."""
        pieces = [part.encode("utf-8") for part in pretokens]
        whole = np.fromiter(map(self.ranks.get, pieces, repeat(-1)), np.int32, len(pieces))
        new = np.flatnonzero(whole < 0)
        ids, found = self.merge([pieces[i] for i in new])
        sizes = np.ones(len(pieces), np.int64)
        sizes[new] = found
        made = np.repeat(whole, sizes)
        made[np.repeat(whole < 0, sizes)] = ids
        return made, sizes

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of each whole text, in order."""
        return map(np.ndarray.tolist, self.encode_arrays(texts))

    def encode_arrays(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """As ``encode_all``, without a Python object for each id."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _after_blank(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each), each word with a blank before it."""
        parts = [self.split.findall(" " + word) for word in words]
        ids, sizes = self._pretoken_ids([*chain.from_iterable(parts)])
        return ids, np.add.reduceat(sizes, np.cumsum([0, *map(len, parts)])[:-1])

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        """A text is cut at blanks, and its words are looked up. Only a text with
        longer runs of white space is cut into pre-tokens as a whole."""
        cuts = [(text, "", None) if _BLANK_IN_RUN.search(text) else text.partition(" ") for text in texts]
        heads = pa.array([self.split.findall(head) for head, _, _ in cuts], pa.large_list(pa.large_string()))
        rests = pa.array([rest if blank else None for _, blank, rest in cuts], pa.large_string())
        (first, first_ends), (ids, ends) = self.parts.texts(heads), self.words.texts(pc.split_pattern(rests, " "))
        first_start = start = 0
        for first_end, end in zip(first_ends.tolist(), ends.tolist()):
            yield np.concatenate([first[first_start:first_end], ids[start:end]])
            first_start, start = first_end, end

    def encode(self, text: str | None) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a base64 byte string, a blank and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def strings(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one; only some are Python strings at a time."""
    for k in range(0, len(texts), SLICE_TEXTS):
        yield from texts.slice(k, SLICE_TEXTS).to_pylist()


@lru_cache(maxsize=1)
def _tokenizer(broadcast_id: int, holder) -> Tokenizer:
    return Tokenizer(holder.value)


class _Shared:
    """A broadcast vocabulary; each Python worker builds its tokenizer once."""

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        # The vocabulary is a fixed file of some 50,000 lines, whatever the corpus.
        with open(rank_file, encoding="ascii") as lines:
            self.ranks = spark.sparkContext.broadcast(load_ranks(lines.readlines()))
        self.key = hash(rank_file)

    def tokenizer(self) -> Tokenizer:
        return _tokenizer(self.key, self.ranks)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_column(spark: SparkSession, column, rank_file: str | None = None):
    """Column of token ids (array of int) of a text column."""
    shared = _Shared(spark, rank_file or default_rank_file())

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shared.tokenizer()
        for part in texts:
            # The ids of a whole batch of long texts would fill much memory.
            for k in range(0, max(1, len(part)), SLICE_TEXTS):
                found = list(tokenizer.encode_arrays(strings(part.slice(k, SLICE_TEXTS))))
                ends = np.cumsum([0, *map(len, found)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return encode(F.col(column) if isinstance(column, str) else column)


def decode_column(spark: SparkSession, column, rank_file: str | None = None):
    """Column of the bytes that an array of token ids stands for."""
    shared = _Shared(spark, rank_file or default_rank_file())

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared.tokenizer()
        for part in ids:
            yield pd.Series([tokenizer.decode([] if i is None else i) for i in part], dtype=object)

    return decode(F.col(column) if isinstance(column, str) else column)


def digest_column(spark: SparkSession, column, rank_file: str | None = None):
    """Struct column (n_tokens, ids_sha256, decoded_sha256): a text is encoded, its
    ids are decoded again, and only digests leave the task."""
    shared = _Shared(spark, rank_file or default_rank_file())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shared.tokenizer()
        decimal = list(map(str, range(len(tokenizer.pieces))))
        for part in texts:
            rows = []
            for ids in tokenizer.encode_all(strings(part)):
                written = " ".join(map(decimal.__getitem__, ids)).encode("ascii")
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(tokenizer.decode(ids)).hexdigest()))
            names, kinds = ["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.StructArray.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names)

    return digest(F.col(column) if isinstance(column, str) else column)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", digest_column(spark, "text").alias("d")).select("doc_id", "d.*")
