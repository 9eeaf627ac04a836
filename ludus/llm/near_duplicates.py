"""Near-duplicate documents: links between texts whose word shingles mostly agree.

Sketches follow fast similarity sketching: in each round every shingle is hashed
to one of the bins and leaves its value there; a bin keeps the first round that
reached it and that round's smallest value. After as many rounds as there are
bins, round k fills bin k with all shingles, so no coordinate stays empty. Long
texts fill all bins in the first round, so a sketch costs about one pass.

Rows of the sketch form bands; texts that share a band are candidates, and every
link is confirmed on the full shingle sets. Copies with equal sets are one node.
In a band's bucket, all members are compared with one pivot, not with each
other, so that a group of n near copies costs about n comparisons. Members of
buckets that then still hold different groups are compared across groups, but
only where enough common shingles can remain after the rarest one they share.
Texts that have a passage in common and differ in the rest drop out here
without ever forming pairs, and no link between groups is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.llm.components import connected_components
from ludus.llm.shingles import mix, shingle_set, word_hashes
from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# Long bands keep apart texts that merely share a passage: at a similarity of 0.4,
# one pair in 40 meets in a band. At 0.85, 40 bands miss a pair once in 300,000
# times, and at 0.8, 64 bands once in 130,000.
ROWS = 8
BANDS = 40
MORE_BANDS = 64
# Lower thresholds take shorter bands, and as many as miss a pair at the threshold
# once in 100,000 times; more than MOST_BANDS only where a band is a single row.
MISSES = 1e-5
MOST_BANDS = 128
# Rounds of pivots before the groups that are left are compared by their rare shingles.
PIVOT_ROUNDS = 2
# A shingle that very many texts share is counted and looked up in so many parts.
SHINGLE_PARTS = 16


def banding(percent: int) -> tuple[int, int]:
    """(rows, bands) that find the pairs of at least this similarity."""
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    if percent >= 80:
        return ROWS, BANDS if percent >= 85 else MORE_BANDS
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(MISSES) / math.log1p(-((percent / 100) ** rows)))
        if bands <= MOST_BANDS:
            break
    return rows, bands


def fill_bins(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Sketch of a non-empty set of mixed 64-bit hashes, sorted."""
    out = np.zeros(bins, np.uint64)
    empty = np.ones(bins, bool)
    shift = np.uint64(40)
    for k in range(2 * bins):
        if k == 0:
            hashed = shingles
        else:
            hashed = np.sort(mix(shingles + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))))
        if k < bins:
            # A hash's bin is its place among equal ranges, so sorting puts each bin's smallest first.
            width = (1 << 64) // bins + 1
            floors = np.arange(bins, dtype=np.uint64) * np.uint64(width)
            at = np.searchsorted(hashed, floors)
            ends = np.append(at[1:], len(hashed))
            new = empty & (at < ends)
            out[new] = hashed[at[new]]
        else:
            new = np.zeros(bins, bool)
            new[k - bins] = empty[k - bins]
            out[new] = hashed[0]
        out[new] = mix(out[new] ^ (np.uint64(k) << shift))
        empty &= ~new
        if not empty.any():
            break
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    bands = sketch.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + bands[:, k])
    return keys.view(np.int64)


def _sketches(docs: DataFrame, width: int, band_rows: int, bands: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of each row of (id, text)."""

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for words in word_hashes(part["text"]):
                found = shingle_set(words, width)
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), key, band_keys(fill_bins(found, band_rows * bands), band_rows) if len(found) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])
            out.insert(0, "id", part["id"].to_numpy())
            yield out

    return docs.mapInPandas(sketch, "id long, n_shingles long, set_key binary, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) with the whole set as packed 64-bit hashes."""

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({
                "id": part["id"],
                "shingles": [shingle_set(words, width).tobytes() for words in word_hashes(part["text"])],
            })

    return docs.mapInPandas(pack, "id long, shingles binary")


def _agree(percent: int):
    """Column function: whether two packed sets have at least this similarity."""

    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(a) + len(b) - len(np.union1d(a, b))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    return agree


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough on their full sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").where(_agree(percent)("set_a", "set_b")).select("a", "b")


def _pivots(members: DataFrame, seed: int) -> DataFrame:
    """(key, pivot): one member of each bucket, another one for each bucket and seed.

    The smallest id after flipping the bits of a hash of the bucket; flipping them again gives the id."""
    flip: Column = F.xxhash64("key", F.lit(seed))
    return members.groupBy("key").agg(F.min(F.col("id").bitwiseXOR(flip)).alias("low")).select(
        "key", F.col("low").bitwiseXOR(flip).alias("pivot")
    )


def _unpacked(sets: DataFrame) -> DataFrame:
    """(id, shingle) for every shingle of the packed sets."""

    def unpack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sizes = part["shingles"].map(len).to_numpy() // 8
            yield pd.DataFrame({
                "id": np.repeat(part["id"].to_numpy(), sizes),
                "shingle": np.frombuffer(b"".join(part["shingles"]), np.int64),
            })

    return sets.select("id", "shingles").mapInPandas(unpack, "id long, shingle long")


def _rare_shingle_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (id, n_shingles, component) across components that can be similar enough.

    Each text's shingles are put in one common order, from rare to frequent. From
    the first shingle that two texts share, both must have enough shingles left
    to reach the threshold; those that no other node has do not count. Only
    places from which the threshold can be reached enter the join.
    """
    rows = _unpacked(sets.join(nodes.select("id"), "id", "left_semi")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(SHINGLE_PARTS))
    )
    rows = write_version(rows, fresh_path(nodes.sparkSession, "open-shingles"))
    counts = (
        rows.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle").agg(F.sum("n").alias("texts"), F.collect_list("part").alias("parts"))
        .where("texts > 1").select("shingle", "texts", F.explode("parts").alias("part"))
    )
    order = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("shingle"))
    places = (
        rows.join(counts, ["shingle", "part"]).select("id", "shingle", F.row_number().over(order).alias("left"))
        .join(nodes, "id").where(F.col("left") * 100 >= F.col("n_shingles") * percent)
        .select("shingle", "id", "left", "n_shingles", "component")
    )
    places = write_version(places, fresh_path(nodes.sparkSession, "rare-shingles"))
    # The component that most texts of a shingle belong to is never compared with itself.
    main = (
        places.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").select("shingle", "main")
    )
    a = places.join(main, "shingle").where("component != main").alias("a")
    b = places.alias("b")
    reachable = F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.n_shingles") + F.col("b.n_shingles")) * percent
    once = (F.col("b.component") == F.col("a.main")) | (F.col("a.id") < F.col("b.id"))
    return a.join(
        b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & once & reachable,
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links between texts with a
    Jaccard similarity of at least ``percent`` on shingles of ``width`` words.
    Texts without words (NULL, empty, blank) have no links. Rows that repeat an
    id count as one document; a NULL id has no links and a NULL component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = write_version(_sketches(texts, width, *banding(percent)), fresh_path(spark, "sketches"))
    linked = sketches.where("n_shingles > 0 and id is not null")
    copies = write_version(
        linked.groupBy("set_key").agg(F.min("id").alias("first")), fresh_path(spark, "copies")
    )
    nodes = linked.join(copies.select(F.col("first").alias("id"), "set_key"), ["id", "set_key"])
    buckets = nodes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = write_version(buckets.join(shared, "key").distinct(), fresh_path(spark, "buckets"))
    wanted = members.select("id").distinct()
    sets = write_version(
        _sets(texts.join(wanted, "id").dropDuplicates(["id"]), width), fresh_path(spark, "shingle-sets")
    )

    sizes = F.least("n_shingles", "n_other") * 100 >= F.greatest("n_shingles", "n_other") * percent
    links = groups = None
    for turn in range(PIVOT_ROUNDS + 1):
        if groups is None:
            placed = members.withColumn("component", F.col("id"))
        else:
            # Only buckets whose members are still in different groups can hold a link that matters.
            placed = members.join(groups, "id", "left").select(
                "key", "id", "n_shingles", F.coalesce("component", "id").alias("component")
            )
            open_keys = placed.groupBy("key").agg(
                F.min("component").alias("low"), F.max("component").alias("high")
            ).where("low < high").select("key")
            placed = write_version(placed.join(open_keys, "key"), fresh_path(spark, "open-buckets"))
        if placed.isEmpty():
            break
        if turn < PIVOT_ROUNDS:
            other = placed.select("key", F.col("id").alias("other"), F.col("n_shingles").alias("n_other"),
                                  F.col("component").alias("component_other"))
            other = other.join(_pivots(placed, turn).withColumnRenamed("pivot", "other"), ["key", "other"])
            pairs = placed.join(other, "key").where("component != component_other").where(sizes).select(
                F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
            ).distinct()
        else:
            pairs = _rare_shingle_pairs(placed.select("id", "n_shingles", "component").distinct(), sets, percent)
        found = write_version(_confirmed(pairs, sets, percent), fresh_path(spark, "links"))
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    if groups is None:
        components = copies.select("set_key", F.col("first").alias("component_id"))
    else:
        components = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
            "set_key", F.coalesce("component", "first").alias("component_id")
        )
    return sketches.join(components, "set_key", "left").select(
        "id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near duplicates of a document with a smaller id."""
    groups = near_duplicate_groups(docs, id_col, text_col, width, percent)
    extra = groups.where("id != component_id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(extra.hint("merge"), id_col, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 85 percent, and which one is kept."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), width=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        (F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )
