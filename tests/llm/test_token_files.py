"""Token files against the tokenizers library and plain lists. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ludus.llm import token_files
from ludus.llm.wavelet import TokenFile, pack


def test_packed_ids_can_be_searched(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr("ludus.llm.wavelet.BLOCK_BITS", 64)
    for n, top in ((0, 1), (1, 1), (64, 2), (1000, 300), (777, 70_000)):
        ids = rng.integers(0, top, n).astype(np.uint32)
        data = pack(ids, np.array([n]), np.array([5]))
        file = TokenFile(lambda size, offset: data[offset : offset + size])
        assert file.all_ids().tolist() == ids.tolist() == [file[i] for i in range(n)]
        for token in {*ids[:5].tolist(), top}:
            assert file.places(token) == np.flatnonzero(ids == token).tolist()
            assert file.count(token) == (ids == token).sum() and file.count(token, n // 3, n // 2) == (ids[n // 3 : n // 2] == token).sum()


def test_ids_equal_the_library():
    with open(token_files.default_vocabulary(), encoding="utf-8") as file:
        vocabulary = file.read()
    library, own, rng = Tokenizer.from_str(vocabulary), token_files.WordEncoder(vocabulary), random.Random(1)
    library.encode_special_tokens = True
    texts = ["".join(rng.choices(" \n\t  ab'sreALLİΣς12é漢½.,!\x1c\x85　ßa😀́​가<|>", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["<|endoftext|> x", "", None, "a" * 20_000, "word. " * 5_000]
    ids, sizes = own.encode(pa.array(texts), 1)
    ends = np.cumsum(sizes)
    for text, end, size in zip(texts, ends, sizes):
        assert ids[end - size : end].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 40)
    rows = [(i * 7 % 50, f"text {i} " * (i % 9)) for i in range(50)] + [(3, "a b"), (None, "c"), (None, None), (99, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    files = token_files.write_token_files(docs, file_ids=30)
    got = token_files.read_documents(files).orderBy("start").collect()
    assert [r["id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == [0, *np.cumsum([len(r["ids"]) for r in got])[:-1]]
    library = Tokenizer.from_file(token_files.default_vocabulary())
    expected = sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    assert sorted((str(r["id"]), list(r["ids"])) for r in got) == expected
    token = expected[-1][1][0]
    places = [(str(r["id"]), k) for r in got for k, x in enumerate(r["ids"]) if x == token]
    assert sorted((str(r["id"]), r["place"]) for r in token_files.token_places(files, token).collect()) == sorted(places)
    assert token_files.document_checksums(token_files.write_token_files(docs.limit(0))).count() == 0
