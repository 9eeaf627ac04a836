"""Exact top-k search by inner product, as a join over Voronoi cells.

A largest inner product is a smallest distance once every vector gets one more
component that fills its length up to the longest one. Vectors are then grouped
by their nearest pivot. Counts and radii of the cells bound how far the k-th
neighbour of any query in a cell can be, and a cell's vectors are sent only to
the query cells whose bound they can meet. Large cells are dealt in blocks, each
block is solved by one matrix product, and the short lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

PIVOTS = 32
# Vectors and queries that one task multiplies at once.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 1_000


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _assign(vectors: DataFrame, pivots: np.ndarray, longest: float, is_query: bool) -> DataFrame:
    """(id, vector, cell, radius): the nearest pivot in the lengthened space, and its distance."""

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = _matrix(part["vector"], pivots.shape[1] - 1)
            rest = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
            x = np.column_stack([x, rest])
            apart = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
            cell = apart.argmin(1)
            radius = np.linalg.norm(x - pivots[cell], axis=1)
            yield part.assign(cell=cell.astype("int32"), radius=radius)

    return vectors.mapInPandas(assign, "id long, vector array<long>, cell int, radius double")


def _needed(queries: pd.DataFrame, cells: pd.DataFrame, pivots: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query cell, data cell, least radius): which vectors can be among the k nearest of a query cell.

    The bound of a query cell adds up nearest data cells until they hold k vectors
    besides the query itself; every distance there is at most the sum of the radii
    and the distance of the pivots."""
    needed = []
    for q in queries.itertuples():
        apart = np.linalg.norm(pivots[cells["cell"]] - pivots[q.cell], axis=1)
        reach = apart + q.radius + cells["radius"].to_numpy()
        order = np.argsort(reach)
        enough = np.searchsorted(np.cumsum(cells["n"].to_numpy()[order]), k + 1)
        bound = reach[order[enough]] if enough < len(order) else np.inf
        slack = 1e-6 * (1 + apart.max())
        for cell, distance, radius in zip(cells["cell"], apart, cells["radius"]):
            least = distance - q.radius - bound - slack  # the triangle inequality, both ways
            if least <= radius:
                needed.append((int(q.cell), int(cell), float(max(least, -1.0))))
    return needed


def top_k(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query with all other rows.

    ``vectors`` has id and vector (array of long). Ties go to the smaller id; with
    fewer other rows, all are returned. Shorter vectors count as ending in zeros.
    NULL ids and vectors take no part.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, id long, score long"
    usable = vectors.where("id is not null and vector is not null").select("id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size, longest, count = usable.agg(F.max(F.size("vector")), F.max(square), F.count(F.lit(1))).first()
    if not count:
        return spark.createDataFrame([], schema)
    # A bounded number of vectors as pivots, the same ones on every run.
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    points = _matrix(chosen["vector"], size)
    points = np.column_stack([points, np.sqrt(np.maximum(longest - (points * points).sum(1), 0))])

    data = write_version(_assign(usable, points, longest, False), fresh_path(spark, "cells"))
    asked = write_version(_assign(usable.where(is_query), points, longest, True), fresh_path(spark, "query-cells"))
    summary = [d.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("radius").alias("radius")).toPandas()
               for d in (asked, data)]
    if summary[0].empty:
        return spark.createDataFrame([], schema)
    blocks = [{int(c): int(n) // most + 1 for c, n in zip(s["cell"], s["n"])}
              for s, most in zip(summary, (BLOCK_QUERIES, BLOCK_VECTORS))]
    tasks = [(q, part, cell, least) for q, cell, least in _needed(*summary, points, k) for part in range(blocks[0][q])]
    # At most pivots ** 2 rows for each block of queries.
    plan = spark.createDataFrame(tasks, "query_cell int, query_block int, cell int, least double")
    dealt = [F.create_map(*[F.lit(x) for pair in b.items() for x in pair]) for b in blocks]
    asked = asked.select("id", "vector", F.col("cell").alias("query_cell"),
                         F.pmod(F.xxhash64("id"), dealt[0][F.col("cell")]).cast("int").alias("query_block"))
    data = data.withColumn("block", F.pmod(F.xxhash64("id"), dealt[1][F.col("cell")]).cast("int"))
    sent = data.join(F.broadcast(plan), "cell").where("radius >= least")
    keys = ["query_cell", "query_block", "cell", "block"]
    spans = spark.createDataFrame([(c, b) for c, n in blocks[1].items() for b in range(n)], "cell int, block int")
    queries = asked.join(F.broadcast(plan.drop("least")), ["query_cell", "query_block"]).join(F.broadcast(spans), "cell")

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        q, x = _matrix(left["vector"], size), _matrix(right["vector"], size)
        if longest >= 2.0**52:  # beyond the integers that doubles hold exactly
            q, x = q.astype(object), x.astype(object)
        ids, rows = right["id"].to_numpy(), []
        for query, scores in zip(left["id"], q @ x.T if len(x) else []):
            scores = np.where(ids == query, -np.inf, scores)
            if len(ids) > k + 1:
                edge = np.partition(scores, len(ids) - k)[len(ids) - k]
                near = np.flatnonzero(scores >= edge)
            else:
                near = np.arange(len(ids))
            best = near[np.lexsort((ids[near], -scores[near].astype(float)))][:k]
            rows += [(query, ids[i], int(scores[i])) for i in best if ids[i] != query]
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    found = queries.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in steps of 1/256."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("long"))
    vectors = read_table(spark, base_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
