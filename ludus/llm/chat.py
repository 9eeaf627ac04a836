"""Repair of role sequences in conversations at least cost, and their rendering.

A legal conversation is an optional system message and then user and assistant
in turn. A turn can keep or change its role, join the message before it, or get
an empty message before it. The cheapest way through the legal sequences is found
by dynamic programming over the role of the last message.

The cost of a stretch of turns is a small table from the state before to the state
after it, and such tables can be combined. A conversation of any length is thus
cut into stretches that are solved apart, and no task holds all of its turns.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# Role of the last message; the first state is that before any message.
STATES = ("", "system", "user", "assistant")
LEGAL = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1  # NAME: give a role to a turn without a known one
INFINITE = 1 << 40


@lru_cache(maxsize=None)
def steps(role: str) -> tuple[tuple[tuple[int, bool, str], ...], ...]:
    """For each state before and after a turn of this role: (cost, joins the last message, role inserted before)."""
    table = []
    for before in STATES:
        row = []
        for after in STATES:
            change = 0 if role == after else RELABEL if role in STATES[1:] else NAME
            ways = [(INFINITE, False, "")]
            if after and after == before:
                ways.append((MERGE + change, True, ""))
            if after in LEGAL[before]:
                ways.append((change, False, ""))
            ways += [(INSERT + change, False, x) for x in LEGAL[before] if after in LEGAL[x]]
            row.append(min(ways))
        table.append(tuple(row))
    return tuple(table)


def costs(roles: list[str]) -> list[list[int]]:
    """Least cost of the turns from each state before to each state after them."""
    table = [[0 if a == b else INFINITE for b in range(4)] for a in range(4)]
    for role in roles:
        step = steps(role)
        table = [[min(row[k] + step[k][b][0] for k in range(4)) for b in range(4)] for row in table]
    return table


def repair(roles: list[str], before: int, after: int) -> list[tuple[str, bool, str]]:
    """(role, joins the last message, role inserted before) of each turn on the cheapest way between two states."""
    best, back = [0 if s == before else INFINITE for s in range(4)], []
    for role in roles:
        step = steps(role)
        choice = [min((best[a] + step[a][b][0], a) for a in range(4)) for b in range(4)]
        back.append([a for _, a in choice])
        best = [cost for cost, _ in choice]
    out, state = [], after
    for role, origin in zip(reversed(roles), reversed(back)):
        _, joins, inserted = steps(role)[origin[state]][state]
        out.append((STATES[state], joins, inserted))
        state = origin[state]
    return out[::-1]


def route(tables: list[list[list[int]]]) -> tuple[int, list[int]]:
    """(cost, states): the cheapest states before, between and after consecutive stretches."""
    best, back = [0, INFINITE, INFINITE, INFINITE], []
    for table in tables:
        choice = [min((best[a] + table[a][b], a) for a in range(4)) for b in range(4)]
        back.append([a for _, a in choice])
        best = [cost for cost, _ in choice]
    cost, state = min((c, s) for s, c in enumerate(best))
    states = [state]
    for origin in reversed(back):
        states.append(origin[states[-1]])
    return cost, states[::-1]


def _table(rolls: pd.Series) -> pd.Series:
    return pd.Series([[c for row in costs(list(roles)) for c in row] for roles in rolls], dtype=object)


def _route(tables: pd.Series) -> pd.DataFrame:
    found = [route([[list(t[4 * a : 4 * a + 4]) for a in range(4)] for t in stretch]) for stretch in tables]
    return pd.DataFrame({"cost": [c for c, _ in found], "states": [s for _, s in found]})


def _repair(rolls: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([
        [{"role": r, "joins": j, "inserted": i} for r, j, i in repair(list(roles), a, b)]
        for roles, a, b in zip(rolls, before, after)
    ], dtype=object)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, inserted, joins, cost, rendered) for each turn with a conv_id.

    ``rendered`` is the turn's part of the conversation: put together in order of
    ``place``, the parts are the whole repaired conversation. ``cost`` is that of
    the conversation. Turns go by ``turn`` (NULL first), then role and text, so
    repeated rows and numbers have a fixed order. A NULL text is an empty one.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = write_version(
        turns.where("conv_id is not null").select(*order).repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()).withColumn("stretch", F.spark_partition_id()),
        fresh_path(spark, "turns"),
    )
    # Roles only: a stretch is at most one range of the sorted rows.
    rolls = rows.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("place", F.lower(F.trim(F.coalesce("role", F.lit("")))).alias("role")))).alias("roll")
    ).select("conv_id", "stretch", F.col("roll.place").alias("places"), F.col("roll.role").alias("roles"))
    rolls = write_version(
        rolls.withColumn("costs", F.pandas_udf(_table, "array<long>")("roles")), fresh_path(spark, "role-costs")
    )
    routes = rolls.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("s")).select(
        "conv_id", F.col("s.stretch").alias("stretches"),
        F.pandas_udf(_route, "cost long, states array<int>")(F.col("s.costs")).alias("r"),
    ).select(
        "conv_id", F.posexplode("stretches").alias("k", "stretch"), F.col("r.cost").alias("cost"),
        F.col("r.states").alias("states"), F.size("stretches").alias("n"),
    ).select("conv_id", "stretch", "cost", F.col("states")[F.col("k")].alias("before"),
             F.col("states")[F.col("k") + 1].alias("after"), (F.col("k") == 0).alias("first"),
             (F.col("k") + 1 == F.col("n")).alias("last"))
    fixes = F.pandas_udf(_repair, "array<struct<role string, joins boolean, inserted string>>")("roles", "before", "after")
    fixed = rolls.join(routes, ["conv_id", "stretch"]).select(
        "cost", "first", "last", F.element_at("places", 1).alias("low"), F.element_at("places", -1).alias("high"),
        F.explode(F.arrays_zip("places", fixes.alias("fix"))).alias("t"),
    ).select("cost", (F.col("first") & (F.col("t.places") == F.col("low"))).alias("opens"),
             (F.col("last") & (F.col("t.places") == F.col("high"))).alias("closes"),
             F.col("t.places").alias("place"), F.col("t.fix.*"))
    text = F.coalesce("text", F.lit(""))
    end = F.lit("<|im_end|>\n")
    empty = F.when(F.col("inserted") != "", F.concat(F.lit("<|im_start|>"), "inserted", F.lit("\n"), end)).otherwise("")
    rendered = F.concat(
        F.when(F.col("joins"), F.lit("\n")).otherwise(F.concat(
            F.when(F.col("opens"), F.lit("")).otherwise(end), empty, F.lit("<|im_start|>"), fixed["role"], F.lit("\n"))),
        text, F.when(F.col("closes"), end).otherwise(F.lit("")),
    )
    return rows.drop("role").join(fixed, "place").select(
        "conv_id", "place", "role", "inserted", "joins", "cost", rendered.alias("rendered")
    )


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All turns of the conversations with repaired roles, rendered for training."""
    return repaired_turns(read_table(spark, base_dir, "conversations"))
