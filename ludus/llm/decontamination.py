"""Documents that contain test items of a benchmark, with small edits allowed.

A text within k edits of an item must contain one of k + 1 pieces of the item
unchanged (pigeonhole). All pieces of a block of items are searched at once by
an Aho-Corasick automaton, and the surroundings of a hit are verified with Myers'
bit-parallel edit distance. The documents are read once for each block of items,
whose size is bounded; no table of document n-grams is ever shuffled.

Case, white space and signs other than letters and digits do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.sources.tables import read_table

# Items of one block hold about this many characters.
BLOCK_CHARS = 8_000_000
# One edit for so many characters of an item.
CHARS_PER_EDIT = 20
# Shorter items must appear unchanged and as whole words.
MIN_CHARS = 25
# Parts of so many characters, about 15 words, show an item of which the rest was cut or changed.
PART_CHARS = 80

# Scripts without blanks between words: any character of theirs can begin or end a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_BORDER = re.compile(rf".?[ {_UNSPACED}].?")
_SIGNS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-case letters and digits, with one blank for anything between them."""
    return _SIGNS.sub(" ", text.lower()).strip() if text else ""


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether this part of a folded text begins and ends at borders of words."""
    return all(at in (0, len(text)) or _BORDER.fullmatch(text[at - 1 : at + 1]) for at in (start, end))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """(offset, piece): the item cut into ``budget`` + 1 pieces of about equal length."""
    cuts = [k * len(item) // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def parts(text: str) -> set[str]:
    """The folded item, its long lines, and overlapping stretches of ``PART_CHARS`` characters."""
    item = fold(text)
    starts = range(0, len(item) - PART_CHARS + 1, PART_CHARS // 4)
    lines = {line for line in map(fold, text.split("\n")) if len(line) >= PART_CHARS}
    return {item, item[-PART_CHARS:].strip()} | lines | {item[a : a + PART_CHARS].strip() for a in starts}


def best_match(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``item``, by Myers' algorithm.

    Bit i of the vectors stands for the i-th character of the item; one step of
    a few integer operations handles a whole column of the distance table."""
    m, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance, best = full, 0, m, (m, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(across | plus) & full
        down = plus & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        down_or = equal | minus
        plus = down | ~(down_or | up) & full
        minus = up & down_or
        best = min(best, (distance, end))
    return best


class Matcher:
    """Finds the items of one block in texts. An item is known by its place in the block."""

    def __init__(self, items: list[str], chars_per_edit: int) -> None:
        self.items = items
        self.budget = [len(text) // chars_per_edit if len(text) >= MIN_CHARS else 0 for text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, text in enumerate(items):
            for offset, piece in pieces(text, self.budget[k]):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """(distance, end) of the nearest match of each item that the text contains."""
        found: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for end, (length, where) in self.automaton.iter(text):
            for k, offset in where:
                start = end + 1 - length - offset
                if (k, start) in seen or found.get(k, (1,))[0] == 0:
                    continue
                seen.add((k, start))
                item, budget = self.items[k], self.budget[k]
                if len(item) < MIN_CHARS and not whole_words(text, start, start + len(item)):
                    continue
                if text.startswith(item, max(start, 0)):
                    found[k] = (0, max(start, 0) + len(item))
                    continue
                low = max(0, start - budget)
                distance, stop = best_match(item, text[low : start + len(item) + budget])
                if distance <= budget and distance < found.get(k, (budget + 1,))[0]:
                    found[k] = (distance, low + stop)
        return found


@lru_cache(maxsize=1)
def _matcher(items, chars_per_edit: int) -> Matcher:
    return Matcher([text for _, text in items.value], chars_per_edit)


def _blocks(benchmark: DataFrame, item_id: str, item_text: str, in_parts: bool) -> Iterator[list[tuple[int | None, str]]]:
    """The folded items, or all their parts, block by block; each block is bounded in size."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where(
        "text is not null"
    ).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # Stretches hold each character four times, items and lines once more each.
    count = chars * (6 if in_parts else 1) // BLOCK_CHARS + 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()
        folded = [(r["id"], text) for r in rows for text in (parts(r["text"]) if in_parts else [fold(r["text"])])]
        yield [(i, text) for i, text in folded if text]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      chars_per_edit: int = CHARS_PER_EDIT, in_parts: bool = False) -> DataFrame:
    """(id, item_id, distance, match_end): every benchmark item that a document contains.

    ``distance`` is the number of edits, at most one for ``chars_per_edit``
    characters of the item; ``match_end`` is a place in the folded text. Items that
    share an id, or have none, are searched each for itself. Items under
    ``MIN_CHARS`` characters must appear unchanged and as whole words. NULL or
    empty texts and items match nothing. With ``in_parts``, a long part of an item
    is enough, and each part found is a row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, distance int, match_end long"
    out = None
    for block in _blocks(benchmark, item_id, item_text, in_parts):
        if not block:
            continue
        items = spark.sparkContext.broadcast(block)

        def search(parts: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            matcher = _matcher(items, chars_per_edit)
            for part in parts:
                rows = [(i, k, *match) for i, text in zip(part["id"], part["text"])
                        for k, match in matcher.find(fold(text)).items()]
                out = pd.DataFrame(rows, columns=["id", "item_id", "distance", "match_end"])
                # A nullable type, as item ids may be NULL and must not turn into floats.
                out["item_id"] = pd.array([items.value[k][0] for k in out["item_id"]], dtype="Int64")
                yield out

        found = texts.mapInPandas(search, schema)
        out = found if out is None else out.union(found)
    return spark.createDataFrame([], schema) if out is None else out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item or a long part of one. Rows with a NULL id are kept."""
    found = benchmark_matches(docs, benchmark, id_col, text_col, in_parts=True).select(F.col("id").alias(id_col)).distinct()
    return docs.join(found.hint("merge"), id_col, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it contains, with the number of edits."""
    found = benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
