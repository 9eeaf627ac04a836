"""WARC archives of web pages with a two-level capture index.

Every record is a gzip member of its own, so it can be read without the rest of
its archive. The index sorts captures by their URL with the host reversed and
stores them in compressed blocks; a sparse directory holds the first key of each
block. A lookup searches the directory by bisection, opens the blocks that it
names and then reads only the wanted byte ranges of the archives.

Archives are written by the tasks themselves to the session's shared work folder.
A task that is run again writes new files, and the index names only files of
tasks that ended well.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# Captures in one block at least; blocks grow so that the directory keeps to its size.
BLOCK_CAPTURES = 3_000
MAX_DIRECTORY = 100_000
# The directory holds this much of a block's first key.
KEY_PREFIX = 200
ARCHIVE_DATE = "2025-01-01T00:00:00Z"

_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_FIELD = re.compile(rb"^([\w-]+): *(.*?)\r$", re.M)


def target(url: str | None, page_id: int) -> str:
    """The address under which a page is archived: its URL, or a name made of its id."""
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:x-page:{page_id}"


def capture_key(address: str) -> str:
    """Sort key of an address: the host from its end, then path and query."""
    try:
        parts = urlsplit(address)
        host = parts.hostname
    except ValueError:
        return address
    if not host:
        return address
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record(page_id: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One compressed record; a page that repeats the payload of ``original`` keeps only the header."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = ""
    if original is None:
        block += payload
    else:
        revisit = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                   f"WARC-Refers-To: <urn:x-page:{original}>\r\n")
    head = (
        f"WARC/1.1\r\nWARC-Type: {'response' if original is None else 'revisit'}\r\nWARC-Record-ID: <urn:x-page:{page_id}>\r\n"
        f"WARC-Date: {ARCHIVE_DATE}\r\nWARC-Target-URI: {target(url, page_id)}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{revisit}"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[int, str, int | None, int, str, bytes | None]:
    """(page_id, type, original, payload_bytes, payload_digest, payload) of a compressed record.

    A response's size and digest are taken from the payload itself."""
    data = zlib.decompress(data, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(_FIELD.findall(head + b"\r"))
    rest = rest[: int(fields[b"Content-Length"])]
    http, _, payload = rest.partition(b"\r\n\r\n")
    page_id = int(fields[b"WARC-Record-ID"][12:-1])
    if fields[b"WARC-Type"] == b"revisit":
        size = int(dict(_FIELD.findall(http + b"\r"))[b"Content-Length"])
        return page_id, "revisit", int(fields[b"WARC-Refers-To"][12:-1]), size, fields[b"WARC-Payload-Digest"][5:].decode(), None
    return page_id, "response", None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload


@dataclass
class Archive:
    """Index blocks of written archives, and the directory of the blocks in key order."""

    blocks: DataFrame
    block_ids: list[int]
    first_keys: list[str]


def _repeated(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(id, original): pages whose payload an earlier page has too. Only digests are shuffled."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(first, "digest").where("id != original").select("id", "original")


def write_archive(pages: DataFrame, min_bytes: int = 0) -> Archive:
    """Archive rows of (id, url, html), one record each; a NULL html is an empty payload.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is a response and the others revisit it. Rows with a NULL id are left out.
    """
    spark = pages.sparkSession
    pages = pages.where("id is not null").select("id", "url", F.coalesce("html", F.lit("")).alias("html"))
    folder = fresh_path(spark, "archives")
    repeated = write_version(_repeated(pages, min_bytes), fresh_path(spark, "repeated-pages"))

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        at = 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for part in parts:
                rows = []
                for page_id, url, html, original in zip(part["id"], part["url"], part["html"], part["original"]):
                    data = record(page_id, url, html.encode("utf-8", "surrogatepass"), None if pd.isna(original) else int(original))
                    out.write(data)
                    rows.append((capture_key(target(url, page_id)), name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(rows, columns=["key", "name", "start", "size"])

    captures = write_version(
        pages.join(repeated, "id", "left").mapInPandas(write, "key string, name string, start long, size long"),
        fresh_path(spark, "captures"),
    )
    lines = max(BLOCK_CAPTURES, captures.count() // MAX_DIRECTORY + 1)

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = [], TaskContext.get().partitionId() << 32

        def packed() -> pd.DataFrame:
            text = "\n".join("\t".join(map(str, line)) for line in held)
            return pd.DataFrame({"block": [block], "first_key": [held[0][0][:KEY_PREFIX]],
                                 "lines": [zlib.compress(text.encode("utf-8", "surrogatepass"))]})

        for part in parts:
            for line in part.itertuples(index=False, name=None):
                held.append(line)
                if len(held) == lines:
                    yield packed()
                    held, block = [], block + 1
        if held:
            yield packed()

    order = ["key", "name", "start"]
    blocks = write_version(
        captures.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(pack, "block long, first_key string, lines binary")
        .withColumn("folder", F.lit(folder)),
        fresh_path(spark, "capture-index"),
    )
    directory = blocks.select("block", "first_key").orderBy("block").collect()
    return Archive(blocks, [r["block"] for r in directory], [r["first_key"] for r in directory])


def find_captures(archive: Archive, keys: DataFrame) -> DataFrame:
    """(path, start, size) of all captures under the distinct keys of ``keys`` (key)."""
    shared = keys.sparkSession.sparkContext.broadcast((archive.block_ids, archive.first_keys))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, firsts = shared.value
        for part in parts:
            rows = []
            for key in part["key"]:
                low = max(0, bisect_left(firsts, key[:KEY_PREFIX]) - 1)
                rows += [(ids[k], key) for k in range(low, bisect_right(firsts, key[:KEY_PREFIX]))]
            yield pd.DataFrame(rows, columns=["block", "key"])

    def match(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        keys, rows = set(wanted["key"]), []
        for folder, lines in zip(block["folder"], block["lines"]):
            for line in zlib.decompress(lines).decode("utf-8", "surrogatepass").split("\n"):
                key, name, start, size = line.split("\t")
                if key in keys:
                    rows.append((f"{folder}/{name}", int(start), int(size)))
        return pd.DataFrame(rows, columns=["path", "start", "size"])

    wanted = keys.where("key is not null").distinct().mapInPandas(search, "block long, key string")
    return wanted.groupBy("block").cogroup(archive.blocks.groupBy("block")).applyInPandas(
        match, "path string, start long, size long"
    )


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at these byte ranges: (page_id, record_type, refers_to, payload_bytes,
    payload_digest, payload). ``payload`` is NULL for revisits, or if it is not asked for."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for part in parts:
            rows = []
            for row in part.itertuples(index=False):
                if row.path != path:
                    if file:
                        file.close()
                    system, inner = _open(row.path)
                    path, file = row.path, system.open_input_file(inner)
                page_id, kind, original, size, digest, payload = parse_record(file.read_at(row.size, row.start))
                rows.append((page_id, kind, original, size, digest, payload if with_payload else None))
            out = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
            yield out.astype({"refers_to": "Int64"})
        if file:
            file.close()

    return captures.repartitionByRange("path", "start").sortWithinPartitions("path", "start").mapInPandas(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, look every one up again by its URL, and describe the records read."""
    pages = read_table(spark, base_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")
    archive = write_archive(pages)
    key = F.pandas_udf(
        lambda urls, ids: pd.Series([capture_key(target(u, i)) for u, i in zip(urls, ids)], dtype=object), "string"
    )
    keys = pages.where("id is not null").select(key("url", "id").alias("key"))
    return read_records(find_captures(archive, keys), with_payload=False).drop("payload")
