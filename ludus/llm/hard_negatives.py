"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search is Fagin's threshold algorithm. Each block of vectors keeps one list for each
dimension, sorted by that component. For an anchor, the lists are read from the end that
its component's sign favours, all to the same depth. Every row met is scored in full by
integer inner product. No row still unread can score more than the last values read would
together, and reading stops once this threshold is strictly below the k-th score (or the
lower edge) of every score window that is searched.

Blocks have a bounded number of vectors and lie still; anchors, a small share of all
rows, are sent to every block and pass by as a stream. The first search finds each
anchor's positives, whose scores set the windows of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import write_version

BLOCK_VECTORS = 20_000
# Share of the lists that is read first; each further read doubles the depth.
FIRST_READ = 1 / 256
UNBOUNDED = 1 << 62


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    offsets, flat = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    lengths = np.diff(offsets)
    if (lengths == size).all():
        return flat[offsets[0] : offsets[-1]].reshape(-1, size)
    out = np.zeros((len(vectors), size), np.int64)
    for row, start, length in zip(out, offsets, lengths):
        row[:length] = flat[start : start + length]
    return out


class SortedLists:
    """The vectors of a block and, for each dimension, their order by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.largest = int(np.abs(vectors).max(initial=0))

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
        """(window, id, score) of the k best allowed rows with a score within each window, edges
        included; ties go to the smaller id."""
        n, signed = len(self.ids), np.flatnonzero(anchor)
        up, down = signed[anchor[signed] > 0], signed[anchor[signed] < 0]
        # Sums up to 2**53 are exact in floating point; beyond, whole numbers of any size are used.
        exact = self.largest * sum(map(abs, anchor.tolist())) < 1 << 53
        weights = anchor.astype(float if exact else object)
        seen = np.zeros(n, bool)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        depth, step = 0, max(k, int(n * FIRST_READ))
        while depth < n:
            end = min(n, depth + step) if len(signed) else n
            if end < n:
                met = np.zeros(n, bool)
                met[self.order[n - end : n - depth, up]] = True
                met[self.order[depth:end, down]] = True
                met &= ~seen
            else:
                met = ~seen
            seen |= met
            rows = np.flatnonzero(met & allowed)
            scores = self.vectors[rows].astype(weights.dtype) @ weights
            for w, (low, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    edge = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= edge]
                    inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
                found = [(-int(scores[i]), int(self.ids[rows[i]])) for i in inside]
                best[w] = sorted(best[w] + found)[:k]
            if end == n:
                break
            last = [(self.order[n - end, d], d) for d in up] + [(self.order[end - 1, d], d) for d in down]
            threshold = sum(int(self.vectors[row, d]) * int(anchor[d]) for row, d in last)
            if all(threshold < (-found[-1][0] if len(found) == k else low) for found, (low, _) in zip(best, windows)):
                break
            depth, step = end, end
        return [(w, row, -score) for w, found in enumerate(best) for score, row in found]


def _search(data: DataFrame, anchors: DataFrame, blocks: int, size: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score): the k best rows of the anchor's label, or of all others, in each
    block and each of the anchor's score windows."""
    no_windows = F.lit(None).cast("array<struct<low: bigint, high: bigint>>")
    dealt = data.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"),
                        "id", "label", "vector", no_windows.alias("windows"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"),
                          "id", "label", "vector", "windows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lists, current = [], {}, None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
            ids, labels, rows = batch["id"].to_numpy(), batch["label"].to_numpy(), []
            vectors = _matrix(batch["vector"], size)
            cuts = np.flatnonzero(np.diff(block) | np.diff(asks.astype(np.int8))) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if block[start] != current:
                    held, lists, current = [], {}, block[start]
                if not asks[start]:
                    held.append((ids[start:end], labels[start:end], vectors[start:end]))
                    continue
                if held:
                    all_ids, kinds, x = (np.concatenate(part) for part in zip(*held))
                    groups = [(label, kinds == label) for label in np.unique(kinds)] if same_label else [(None, slice(None))]
                    lists = {label: (SortedLists(all_ids[part], x[part]), kinds[part]) for label, part in groups}
                    held = []
                windows = batch["windows"].slice(start, end - start).to_pylist()
                for i, spans in zip(range(start, end), windows):
                    found = lists.get(labels[i] if same_label else None)
                    if found:
                        allowed = found[0].ids != ids[i] if same_label else found[1] != labels[i]
                        spans = [(w["low"], w["high"]) for w in spans]
                        rows += [(ids[i], *row) for row in found[0].search(vectors[i], allowed, spans, k)]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            yield pa.record_batch(columns, ["anchor_id", "window", "id", "score"])

    return dealt.union(sent).repartitionByRange(blocks, "block").sortWithinPartitions("block", "is_anchor").mapInArrow(
        search, "anchor_id long, window long, id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has id, label and vector (array of long). An anchor's positives are its best other
    rows of the same label. For each of them, its best rows of other labels follow that score from
    ``low`` to ``high`` percent of the positive's score. Ties go to the smaller id, and with fewer
    rows all are returned. Rows with a NULL id, label, vector or component take no part. Of rows that
    share an id, one counts, that with the least label and vector. Shorter vectors count as ending in zeros.
    """
    spark = vectors.sparkSession
    usable = vectors.where("id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull()))
    rows = write_version(
        usable.select(F.col("id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"),
        fresh_path(spark, "labelled-vectors"),
    )
    count, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = count // block_vectors + 1
    everything = F.array(F.struct(F.lit(-UNBOUNDED).alias("low"), F.lit(UNBOUNDED).alias("high")))
    anchors = rows.where(is_anchor)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    nearest = write_version(
        _search(rows, anchors.withColumn("windows", everything), blocks, size, True, positives)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")),
        fresh_path(spark, "positives"),
    )
    # The least whole score of at least ``low`` percent, and the greatest of at most ``high``.
    share = lambda score, percent: score.cast("decimal(20,0)") * percent / F.lit(100).cast("decimal(3,0)")
    windows = F.transform("positives", lambda p: F.struct(
        F.ceil(share(p["score"], low)).cast("long").alias("low"), F.floor(share(p["score"], high)).cast("long").alias("high")))
    asked = anchors.join(nearest.withColumnRenamed("anchor_id", "id"), "id").withColumn("windows", windows)
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    found = _search(rows, asked, blocks, size, False, negatives).withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= negatives)
    return found.join(nearest, "anchor_id").withColumn("p", F.get("positives", F.col("window").cast("int"))).select(
        "anchor_id", F.col("p.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
