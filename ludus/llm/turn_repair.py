"""Repair of damaged conversations by weighted parsing over spans of turns.

A legal conversation is nothing, or an optional system message and then one or more
pairs of user and assistant. Each turn can be kept, given another role or deleted, and
messages can be inserted between turns. The grammar has one symbol for each kind of
legal fragment, named by its first and last role, and one for nothing. All its rules
are binary: two fragments make one if the role after the joint may follow the role
before it.

The cell of a span holds, for each symbol, the least cost of turning the span into
it and the least of the edit strings with that cost. Cells are combined bottom-up by
span length (Cocke, Younger and Kasami), with cells of inserted messages on both sides
of every turn. A chart has a bounded width: finished spans are the leaves of the next
chart. Stretches of a conversation can thus be parsed apart, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import write_version

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# By a role's initial: the one that may follow. Roles are told apart by their initials.
NEXT = {"s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
FRAGMENTS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
RULES = {
    (a, b): (a or b) if not a or not b else a[0] + b[1]
    for a in FRAGMENTS for b in FRAGMENTS if not a or not b or NEXT[a[1]] == b[0]
}
COMPLETE = ("", "ua", "sa")
# Leaves of one chart, whose work grows with the third power of their number.
WIDTH = 8
# Turns of a conversation that are parsed in one task: 2**12.
STRETCH_BITS = 12
# ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"

# Least (cost, edits) by symbol.
Cell = dict[str, tuple[int, str]]


def _join(best: Cell, left: Cell, right: Cell) -> Cell:
    """Add to ``best`` what two neighbouring spans make together."""
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            symbol = RULES.get((a, b))
            if symbol is None:
                continue
            cost, old = cost_a + cost_b, best.get(symbol)
            if old is None or cost < old[0] or cost == old[0] and edits_a + edits_b < old[1]:
                best[symbol] = cost, edits_a + edits_b
    return best


@lru_cache(maxsize=1)
def _inserted() -> tuple[tuple[str, tuple[int, str]], ...]:
    """The cell of no turn at all: everything that inserted messages can make."""
    cell: Cell = {"": (0, ""), "uu": (INSERT_COST, INSERT), "aa": (INSERT_COST, INSERT)}
    while True:
        closed = _join(dict(cell), cell, cell)
        if closed == cell:
            return tuple(cell.items())
        cell = closed


@lru_cache(maxsize=4096)
def _leaf(sign: str) -> Cell:
    """The cell of one turn, from its role's initial and its fault: x must go, t is truncated."""
    role, fault = sign[0], sign[1]
    cell: Cell = {"": (DELETE_COST, DELETE)}
    if fault != "x":
        extra = TRUNCATED_COST if fault == "t" else 0
        cell |= {2 * r: (REROLE_COST + extra, REROLE) for r in NAMES}
        if role in NEXT:
            cell[2 * role] = extra, KEEP
    gap = dict(_inserted())
    return _join({}, _join({}, gap, cell), gap)


def _chart(leaves: list[Cell]) -> Cell:
    """The cell of a whole row of leaves, from all splits of all shorter spans."""
    cells = {(i, i + 1): leaf for i, leaf in enumerate(leaves)}
    for length in range(2, len(leaves) + 1):
        for i in range(len(leaves) - length + 1):
            cell: Cell = {}
            for k in range(i + 1, i + length):
                _join(cell, cells[i, k], cells[k, i + length])
            cells[i, i + length] = cell
    return cells[0, len(leaves)]


def parse(leaves: list[Cell]) -> Cell:
    """The cell of any number of neighbouring spans."""
    while len(leaves) > 1:
        leaves = [_chart(leaves[k : k + WIDTH]) for k in range(0, len(leaves), WIDTH)]
    return leaves[0] if leaves else dict(_inserted())


def cheapest(cell: Cell) -> tuple[int, str, str]:
    """(cost, edits, symbol) of the cheapest legal conversation, the least edits among equals."""
    return min((*cell[symbol], symbol) for symbol in COMPLETE if symbol in cell)


def _steps(edits: str, role: str, last: bool) -> list[list[tuple[str, str | None]]]:
    """For each turn its edits, as (edit, new role or None). ``role`` is the initial of the next message;
    inserted messages after the last turn belong to that turn."""
    steps: list[list[tuple[str, str | None]]] = [[]]
    for edit in edits:
        steps[-1].append((edit, NAMES[role] if edit in (INSERT, REROLE) else None))
        role = role if edit == DELETE else NEXT[role]
        if edit != INSERT:
            steps.append([])
    rest = steps.pop()
    if last and steps:
        steps[-1] += rest
    return steps


def _illegal(initials: str) -> int:
    return sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))


def _parse_stretches(signs: pd.Series) -> pd.DataFrame:
    """Cells of stretches of turns, and what is needed to join their roles."""
    rows = []
    for stretch in signs:
        cell, roles = parse([_leaf(sign) for sign in stretch]), "".join(sign[0] for sign in stretch)
        rows.append((len(roles), roles[0] + roles[-1], _illegal(roles), [(s, c, e) for s, (c, e) in cell.items()]))
    return pd.DataFrame(rows, columns=["turns", "ends", "illegal", "cell"])


def _join_stretches(conversations: pd.Series) -> pd.DataFrame:
    """Cost and edits of whole conversations, and the edits of each of their stretches."""
    rows = []
    for stretches in conversations:
        cells = [{c["symbol"]: (int(c["cost"]), c["edits"]) for c in s["cell"]} for s in stretches]
        cost, edits, symbol = cheapest(parse(cells))
        illegal = sum(int(s["illegal"]) for s in stretches)
        illegal += sum(a["ends"][1] + b["ends"][0] not in LEGAL_PAIRS for a, b in pairwise(stretches))
        turn_ends = [m.end() for m in re.finditer("[^I]", edits)] if len(stretches) > 1 else []
        parts, at, turns, role = [], 0, 0, symbol[:1] or "u"
        for k, s in enumerate(stretches, 1):
            turns += int(s["turns"])
            end = len(edits) if k == len(stretches) else turn_ends[turns - 1]
            parts.append((int(s["stretch"]), edits[at:end], role, k == len(stretches)))
            for _ in range(end - at - edits.count(DELETE, at, end)):
                role = NEXT[role]
            at = end
        rows.append((cost, edits, illegal, parts))
    return pd.DataFrame(rows, columns=["cost", "edits", "illegal", "parts"])


@dataclass
class Repair:
    """``conversations``: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits).
    ``messages``: (conv_id, place, step, edit, role, text), in order of place and step; deleted turns
    are there with the edit D."""

    conversations: DataFrame
    messages: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them at least cost.

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn`` (NULL first), then role
    and text. The first fault of a turn counts: blank, duplicate (an earlier turn has the same role
    and text), truncated (no stop at the end). Blank and duplicate turns are deleted. ``gaps`` is how
    many numbers are missing between the first and the last turn, ``illegal`` how many neighbours have
    roles in a wrong order. Rows without a conv_id are left out; a NULL text is empty, and a NULL or
    empty role is none of the known ones.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A place names a row; its higher bits name a stretch of neighbouring rows.
    rows = write_version(
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        fresh_path(spark, "turns"),
    )
    end = F.rtrim("text", F.lit(BLANKS))
    facts = rows.select(
        "conv_id", "turn", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open"),
        F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2"),
    )
    first = facts.groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    facts = write_version(
        facts.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault")),
        fresh_path(spark, "turn-faults"),
    )
    counts = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(" ")
    cells = F.pandas_udf(
        _parse_stretches, "turns int, ends string, illegal long, cell array<struct<symbol string, cost long, edits string>>")
    stretches = facts.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("place", F.concat("initial", letter).alias("sign")))).alias("s")
    ).select("conv_id", "stretch", cells("s.sign").alias("c")).select("conv_id", F.struct("stretch", "c.*").alias("s"))
    joined = F.pandas_udf(
        _join_stretches,
        "cost long, edits string, illegal long, parts array<struct<stretch long, edits string, role string, last boolean>>")
    # The edit string of a conversation is one value, so its stretches meet here, without their texts.
    repaired = write_version(
        stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list("s")).alias("s")).select("conv_id", joined("s").alias("r"))
        .select("conv_id", "r.*"),
        fresh_path(spark, "turn-repairs"),
    )
    steps = F.pandas_udf(
        lambda edits, role, last: pd.Series([_steps(*x) for x in zip(edits, role, last)], dtype=object),
        "array<array<struct<edit string, role string>>>")
    low = facts.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(F.min("place").alias("low"))
    edits = (
        repaired.select("conv_id", F.explode("parts").alias("p")).select("conv_id", "p.*").join(low, ["conv_id", "stretch"])
        .select("low", F.posexplode(steps("edits", "role", "last")).alias("k", "steps"))
        .select((F.col("low") + F.col("k")).alias("place"), "steps")
    )
    messages = rows.join(edits, "place").select(
        "conv_id", "place", "role", "text", F.posexplode("steps").alias("step", "s")
    ).select("conv_id", "place", "step", "s.edit", F.coalesce("s.role", "role").alias("role"),
             F.when(F.col("s.edit") == INSERT, "").otherwise(F.col("text")).alias("text"))
    return Repair(counts.join(repaired.drop("parts"), "conv_id"), messages)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired conversations, one line ``role:text`` for each message.

    A digest needs its text in order. It is read as a stream, so a task holds no whole conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv_id == current:
                    state.update(b"\n")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(line)
            yield pa.record_batch([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                  ["conv_id", "sha256"])
        if state:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    line = F.encode(F.concat("role", F.lit(":"), "text"), "UTF-8").alias("line")
    return (
        messages.where(F.col("edit") != DELETE).select("conv_id", "place", "step", line).repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "step").mapInArrow(digest, "conv_id long, sha256 string")
    )
