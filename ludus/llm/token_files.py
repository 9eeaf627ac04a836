"""Documents as token ids in compressed, searchable binary files.

Documents go to range partitions by their id, so that the files hold them in
ascending order. Each task writes its documents to files of a bounded number of ids
(see ``wavelet``) in the session's shared work folder. A task that is run again writes
new files, and the table of files names only those of tasks that ended well.

Ids equal those of the ``tokenizers`` library for the same vocabulary file; the names
of special tokens in a text are ordinary text. Vocabularies must treat the words
between blanks apart, as all do that drop white space: a batch of texts is cut into
words, each distinct word is encoded once, and a worker remembers it.

A NULL text counts as an empty one. Documents with a NULL id come first and keep it;
repeated ids all stay. An empty table gives an empty table.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludus.llm.wavelet import TokenFile, pack
from ludus.llm.word_ids import WordIds
from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
# A file is closed after the document that fills it to so many ids.
FILE_IDS = 4_000_000
# Words a worker remembers before it begins anew, and bytes of text cut into words at once.
REMEMBERED_WORDS = 1_000_000
SLICE_BYTES = 8_000_000


class WordEncoder:
    """Encodes texts by their distinct words."""

    def __init__(self, vocabulary: str) -> None:
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.kind = np.min_scalar_type(max(1, self.library.get_vocab_size() - 1))
        # If the vocabulary only lower-cases plain letters, words of them can go straight to the merges.
        self.plain = bool(self.library.normalizer and self.library.pre_tokenizer) and (
            [part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(ascii_letters))]
            == [ascii_letters.lower()]
        )
        self.words = WordIds(self._ids, self.kind, REMEMBERED_WORDS)

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(the library's ids of all words, number of ids of each)."""
        found = self._lists(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.kind, sizes.sum()), sizes

    def _lists(self, words: list[str]) -> list[list[int]]:
        if not self.plain:
            return [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)]
        merged = self.library.model.tokenize
        found = [[t.id for t in merged(word)] if word.isascii() and word.isalpha() else None for word in words]
        rest = self.library.encode_batch_fast([w for w, ids in zip(words, found) if ids is None], add_special_tokens=False)
        others = iter(rest)
        return [next(others).ids if ids is None else ids for ids in found]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each ended by ``end_id``; number of ids of each text)."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        if self.plain:
            texts = pc.ascii_lower(texts)
        # Fewer distinct words: a single stop after a letter is a word of its own in any case.
        words = pc.split_pattern(pc.replace_substring_regex(texts, "([A-Za-z])([.,]) ", r"\1 \2 "), " ")
        # Even an empty text has one word, an empty one.
        ids, ends = self.words.texts(words, room=1)
        ids[ends - 1] = end_id
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of bytes, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def write_token_files(docs: DataFrame, vocabulary_file: str | None = None, end_id: int = END_ID,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Write rows of (id, text) and return (path, part, number, documents, ids, start), one row
    for each file. ``start`` is the number of ids in all files before it."""
    spark = docs.sparkSession
    with open(vocabulary_file or default_vocabulary(), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a fixed file, whatever the corpus
    folder = fresh_path(spark, "token-files")
    schema = pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                        ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        held, number = [], 0

        def close() -> pa.RecordBatch:
            ids, sizes, names = (np.concatenate(x) for x in list(zip(*held))[:3])
            name = f"part-{part:05d}-{number:05d}-{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(pack(ids, sizes, names, sum(h[3] for h in held)))
            row = [[f"{folder}/{name}"], [part], [number], [len(sizes)], [len(ids)]]
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for some in _slices(batch):
                ids, sizes = encoder.encode(some["text"], end_id)
                names = pc.fill_null(some["id"], 0).to_numpy(zero_copy_only=False)
                # Cut where a file is full; most slices go to one file whole.
                first, ends = 0, np.cumsum(sizes)
                while first < len(sizes):
                    filled = sum(len(h[0]) for h in held)
                    before = ends[first - 1] if first else 0
                    last = min(len(sizes), int(np.searchsorted(ends, before + file_ids - filled)) + 1)
                    held.append((ids[before : ends[last - 1]], sizes[first:last], names[first:last],
                                 some["id"].slice(first, last - first).null_count))
                    first = last
                    if filled + len(held[-1][0]) >= file_ids:
                        yield close()
                        held, number = [], number + 1
        if held:
            yield close()

    # Explicit, as the work for each byte is too much for partitions merged by size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = write_version(
        docs.select(F.col("id").cast("long"), "text").repartitionByRange(parts, "id").sortWithinPartitions("id")
        .mapInArrow(write, "path string, part int, number int, documents long, ids long"),
        fresh_path(spark, "token-file-list"),
    )
    # One row for each partition; the files of one partition are few.
    parts_before = files.groupBy("part").agg(F.sum("ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("number")) - F.col("ids")
    return files.withColumn("within", within).join(F.broadcast(parts_before), "part").select(
        "path", "part", "number", "documents", "ids", (F.col("before") + F.col("within")).alias("start"))


def _read_files(files: DataFrame, describe: Callable, schema: str) -> DataFrame:
    """Apply ``describe(file, start)``, which yields record batches, to each file in tasks of their own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, inner = _open(path)
                with system.open_input_file(inner) as source:
                    yield from describe(TokenFile(source.read_at), start)

    tasks = max(1, min(files.count(), 100_000))
    return files.select("path", "start").repartitionByRange(tasks, "start").mapInArrow(read, schema)


def _names(file: TokenFile, names: np.ndarray) -> pa.Array:
    return pa.array(names, pa.int64(), mask=np.arange(len(names)) < file.unnamed)


def read_documents(files: DataFrame) -> DataFrame:
    """(id, start, ids) of every document; ``start`` counts the ids of all documents before it."""

    def describe(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        (ends, names), ids = file.documents(), file.all_ids()
        lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.record_batch([_names(file, names), pa.array(start + np.array([0, *ends[:-1]])), lists], ["id", "start", "ids"])

    return _read_files(files, describe, "id long, start long, ids array<int>")


def document_checksums(files: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, from its ids as little-endian 32-bit numbers."""

    def describe(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        (ends, names), ids = file.documents(), file.all_ids().astype("<u4")
        starts = np.array([0, *ends[:-1]])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
        yield pa.record_batch([_names(file, names), pa.array(start + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                              ["id", "start", "n_tokens", "ids_crc32"])

    return _read_files(files, describe, "id long, start long, n_tokens long, ids_crc32 long")


def token_places(files: DataFrame, token: int) -> DataFrame:
    """(id, place) of every occurrence of a token in the documents, found without unpacking the files."""

    def describe(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        places = np.array(file.places(token), np.int64)
        ends, names = file.documents()
        owner = np.searchsorted(ends, places, "right")
        named = pa.array(names[owner], pa.int64(), mask=owner < file.unnamed)
        yield pa.record_batch([named, pa.array(places - np.array([0, *ends])[owner])], ["id", "place"])

    return _read_files(files, describe, "id long, place long")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and describe each document's ids."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return document_checksums(write_token_files(docs)).withColumnRenamed("id", "doc_id")
