"""Consecutive numbering without a single-partition window.

Rows are range-partitioned and sorted by the order columns; each row's place
inside its partition comes from ``monotonically_increasing_id`` (whose low 33
bits count rows within the partition), and a tiny table of per-partition
counts gives each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import write_version


def consecutive_index(df: DataFrame, order: Sequence[str], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, … following ``order`` (which must be unique)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("__pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("__local"),
    )
    # Range bounds come from a sample, so a second evaluation could deal the rows
    # differently: both the counts and the rows are read from one written table.
    tagged = write_version(tagged, fresh_path(df.sparkSession, "numbered"))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table.
    offsets = counts.select(
        "__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off")
    )
    return tagged.join(F.broadcast(offsets), "__pid").select(
        *df.columns, (F.col("__off") + F.col("__local") + 1).cast("bigint").alias(name)
    )
