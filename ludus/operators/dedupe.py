"""Keep-one-row-per-key helpers that survive hot keys.

A grouped ``min`` over a struct is a partial aggregate: each task reduces its own
rows of a key before the shuffle, so a key holding a third of all rows never
lands whole in one task the way a window partition would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` and then by the
    remaining columns, so the choice is deterministic. Columns must be orderable
    (no maps)."""
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in rest]).select(*df.columns)


def earliest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``time_col``; rows tied on
    time are told apart by a hash of their content. Works for any column types
    (maps included) because only the (time, hash) pair is compared, and
    ``min_by`` is a partial aggregate, so a key with many rows is reduced
    map-side."""
    rest = [c for c in df.columns if c != key]
    order = F.struct(F.col(time_col), F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in rest]))))
    best = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("__best"))
    return best.select(key, *[F.col("__best")[c].alias(c) for c in rest])
