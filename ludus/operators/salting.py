"""Equi-joins on keys with few distinct values.

Tags, platform values and game classes have tens of distinct values, and one of
them may hold a third of all rows on both sides. A plain shuffle join puts each
such key in one task. Salting spreads one side over ``buckets`` sub-keys (by a
hash of its own id) and replicates the other side once per bucket, so a hot key
is joined by ``buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sub-keys per key, the same in every session. A key with a third of all rows
# then sends 4 percent of them to each of 8 tasks.
BUCKETS = 8


def salted_join(replicated: DataFrame, spread: DataFrame, keys: Sequence[str], spread_id: str,
                buckets: int = BUCKETS, how: str = "inner", both_large: bool = False) -> DataFrame:
    """Equi-join on ``keys``; ``spread`` rows are bucketed by ``spread_id`` and each
    ``replicated`` row is copied to every bucket. With ``how="right"`` all
    ``spread`` rows are kept. With ``both_large`` the copies are never broadcast: Spark judges a
    table by its files, which say nothing of the copies."""
    s = spread.withColumn("__salt", F.pmod(F.xxhash64(F.col(spread_id)), F.lit(buckets)).cast("int"))
    r = replicated.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    if both_large:
        r = r.hint("merge")
    return r.join(s, [*keys, "__salt"], how).drop("__salt")
