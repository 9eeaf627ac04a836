"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts, full-width
forms and digits used as letters become plain letters, and zero-width characters
go. An Aho-Corasick automaton then finds every lexicon entry in one pass. An entry
is the beginning of a word, so it also covers inflected forms. Hits inside an
exception phrase do not count. The summed weights are normalised by text length
and turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.llm.shingles import shingle_set, word_hashes
from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# A lexicon is learned from about this many labelled documents at most.
TRAINING_DOCUMENTS = 20_000
# Terms a task counts before it passes the counts on.
HELD_TERMS = 50_000
# Texts that are held as Python strings at once.
SLICE_TEXTS = 500
MIN_STEM, MAX_STEM = 4, 12

# Letters of other scripts that look like Latin ones, and signs used in their place.
_LOOKALIKES = str.maketrans(
    "аверсхукмнотіјѕԁӏαορντικ0134578@$",
    "abepcxykmhotijsdlaopvtikoieastba" + "s",
)
_LOOKALIKES.update({code: code - 0xFEE0 for code in range(0xFF41, 0xFF5B)})  # full-width a-z
_LOOKALIKES.update(dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))  # invisible
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    return text.lower().translate(_LOOKALIKES) if text else ""


@dataclass
class Lexicon:
    """Weights by entry, exception phrases, and the curve from weights to a probability."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    shrink: float = 0.0  # how much of the text's length divides the sum
    slope: float = 1.0
    offset: float = -2.0


def _strength(total, chars, shrink: float):
    """Summed weights over a power of the length, on a scale where the first hits count most."""
    return np.log1p(np.maximum(total, 0.0) / (1 + chars / 1000) ** shrink)


class Scorer:
    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        self.automaton.make_automaton()

    def hits(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of the entries at word beginnings, outside exception phrases."""
        if not len(self.automaton):
            return []
        found, spared = [], []
        for last, (length, weight) in self.automaton.iter(text):
            start = last + 1 - length
            if start and text[start - 1].isalpha():
                continue
            (spared if weight is None else found).append((start, last + 1, weight))
        return [h for h in found if not any(a <= h[0] and h[1] <= b for a, b, _ in spared)] if spared else found

    def total(self, text: str) -> float:
        return sum(h[2] for h in self.hits(text))

    def score(self, text: str | None) -> float:
        text = fold(text)
        x = self.lexicon.slope * _strength(self.total(text), len(text), self.lexicon.shrink) + self.lexicon.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def _least_shingle(texts: pd.Series) -> pd.Series:
    """The least hash among a text's runs of five words, which near copies mostly share."""
    sets = (shingle_set(words, 5) for words in word_hashes(texts))
    return pd.Series([int(found[0] >> np.uint64(1)) if len(found) else -1 for found in sets], dtype="int64")


def _counted(docs: DataFrame, terms_of) -> DataFrame:
    """(term, toxic, clean): in how many toxic and clean documents each term occurs."""

    def table(counts: tuple[Counter, Counter]) -> pd.DataFrame:
        terms = list(counts[0].keys() | counts[1].keys())
        return pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]},
                            columns=["term", "toxic", "clean"])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counts = (Counter(), Counter())
            for text, toxic in zip(part["text"], part["toxic"]):
                counts[toxic].update(terms_of(fold(text)))
                if len(counts[0]) + len(counts[1]) > HELD_TERMS:
                    yield table(counts)
                    counts = (Counter(), Counter())
            if counts[0] or counts[1]:
                yield table(counts)

    return docs.mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _stems(text: str) -> set[str]:
    """Beginnings of the text's words, and its short words whole."""
    words = set(_WORD.findall(text))
    return {word[:n] for word in words for n in range(min(MIN_STEM, len(word)), min(MAX_STEM, len(word)) + 1)}


def _select(stems: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """The stems worth keeping, with their weights: for each family the longest
    stem that still covers nearly all of it."""
    known = {term: (t, c) for term, t, c in stems}
    longer = Counter()
    for term, (t, _) in known.items():
        longer[term[:-1]] = max(longer[term[:-1]], t)
    chosen: dict[str, float] = {}
    for term in sorted(known, key=lambda term: (len(term), term)):
        t, c = known[term]
        covered = any(term[:n] in chosen for n in range(1, len(term)))
        if not covered and longer[term] < 0.95 * t:
            chosen[term] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    return chosen


def _fit_curve(totals: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """(slope, offset, loss) of a lightly regularised logistic curve, by Newton's method."""
    x = np.column_stack([totals, np.ones(len(totals))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope).clip(-5, 5)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w[0], w[1], -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))


def learn_lexicon(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Lexicon:
    """A lexicon from rows (id, text, toxic 0/1), from about ``max_documents`` of them.

    A stem enters if its share of toxic documents could not arise by chance among
    all stems tried. Without documents of both kinds the lexicon is empty and
    every score is low.
    """
    spark = labelled.sparkSession
    usable = labelled.where("text is not null and toxic in (0, 1)").select("id", "text", F.col("toxic").cast("int"))
    share = min(1.0, max_documents / max(1, usable.count()))
    sampled = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    # Copies of one text would make all its words look like evidence; most of them share this hash.
    sample = write_version(
        sampled.withColumn("copy_of", F.pandas_udf(_least_shingle, "long")("text")).dropDuplicates(["copy_of", "toxic"]),
        fresh_path(spark, "toxicity-sample"),
    )
    kinds = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return Lexicon()
    base = toxic / (toxic + clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Log likelihood of the stem's own share against the share of all documents.
    evidence = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    stems = (
        _counted(sample, _stems).where((F.col("toxic") >= 3) & (share > (1 + base) / 2))
        .where(evidence > math.log(10 * (toxic + clean))).collect()  # from a bounded sample
    )
    weights = _select([tuple(r) for r in stems], toxic, clean)

    # Two-word phrases that hold an entry but occur in clean documents.
    plain = Scorer(Lexicon(weights))

    def phrases(text: str) -> set[str]:
        found = set()
        for start, end, _ in plain.hits(text):
            around = text[max(0, start - 30) : end + 30]
            words = list(_WORD.finditer(around))
            for a, b in zip(words, words[1:]):
                if a.start() <= min(start, 30) < b.end():
                    found.add(around[a.start() : b.end()])
        return found

    spared = _counted(sample, phrases).where((F.col("clean") >= 5) & (share < base / 2)).collect()
    exceptions = sorted(r["term"] for r in spared)

    scorer = Scorer(Lexicon(weights, exceptions))
    total = F.pandas_udf(lambda texts: texts.map(lambda text: scorer.total(fold(text))).astype(float), "double")
    # Three numbers for each sampled document.
    table = sample.select(total("text").alias("total"), F.length("text").alias("chars"), "toxic").toPandas()
    best = None
    for shrink in (0.0, 0.25, 0.5, 1.0):
        x = _strength(table["total"].to_numpy(), table["chars"].to_numpy(), shrink)
        slope, offset, loss = _fit_curve(x, table["toxic"].to_numpy(float))
        if best is None or loss < best[0] - 1e-3:
            best = (loss, Lexicon(weights, exceptions, shrink, float(slope), float(offset)))
    return best[1]


def toxicity_column(spark: SparkSession, lexicon: Lexicon, column: str | Column) -> Column:
    """Probability that a text is toxic; a NULL text counts as an empty one."""
    shared = spark.sparkContext.broadcast(lexicon)  # learned from a bounded sample

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for part in texts:
            slices = (part.slice(k, SLICE_TEXTS).to_pylist() for k in range(0, len(part), SLICE_TEXTS))
            yield pa.array([scorer.score(text) for some in slices for text in some], pa.float64())

    return score(F.col(column) if isinstance(column, str) else column)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return learn_lexicon(docs.join(labels, "doc_id").withColumnRenamed("doc_id", "id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the training."""
    lexicon = document_lexicon(spark, base_dir)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        toxicity_column(spark, lexicon, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
