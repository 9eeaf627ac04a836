"""Byte-level BPE: new words merged side by side, and columns of many texts."""

import random
from pathlib import Path

import pyarrow as pa

from ludus.llm import byte_bpe


def test_words_merged_side_by_side_equal_the_rank_queue():
    tokenizer = byte_bpe.Tokenizer(byte_bpe.load_ranks(Path(byte_bpe.default_rank_file()).read_text().splitlines()))
    rng = random.Random(3)
    # Made up for the test; some need more merges than are done side by side.
    words = ["".join(rng.choices("aeinorst lé漢1", k=rng.randint(1, 90))).encode() for _ in range(2000)] + [b"the" * 50, b"x"]
    ids, sizes = tokenizer.merge(words)
    found = [tuple(ids[end - size:end].tolist()) for size, end in zip(sizes.tolist(), sizes.cumsum().tolist())]
    assert found == tokenizer._merge_by_queue(words)


def test_ids_of_a_batch_leave_in_parts(spark, monkeypatch):
    texts = [None if i % 100 == 7 else f"text number {i}  with\n\n {'more ' * (i % 5)}" for i in range(1200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = {r["id"]: r["ids"] for r in rows.select("id", byte_bpe.encode_column(spark, "text").alias("ids")).collect()}
    tokenizer = byte_bpe.Tokenizer(byte_bpe.load_ranks(Path(byte_bpe.default_rank_file()).read_text().splitlines()))
    assert got == dict(enumerate(tokenizer.encode_all(texts)))

    # The function itself: no array holds the ids of more than SLICE_TEXTS texts.
    kept = []
    monkeypatch.setattr(byte_bpe.F, "arrow_udf", lambda kind: lambda encode: lambda column: kept.append(encode))
    byte_bpe.encode_column(spark, "text")
    sizes = [len(part) for part in kept[0](iter([pa.array(texts)]))]
    assert sum(sizes) == len(texts) and max(sizes) <= byte_bpe.SLICE_TEXTS
