"""Language identification by known words, with character n-grams for unseen ones.

A word met in training counts with its log frequency in each language. An unseen
word is scored by the longest character n-grams known for it: all of its n-grams
of five characters, or of four if none of those is known, and so on down to
single characters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# Word frequencies come from about this many labelled documents at most.
TRAINING_DOCUMENTS = 20_000
# Words in the model; every language has the same share of them for its most frequent ones.
MAX_WORDS = 200_000
LONGEST_GRAM = 5
REMEMBERED_WORDS = 200_000
UNKNOWN = "und"

# Numeric signs such as a half or a Roman numeral match too, but are no letters.
_WORD = re.compile(r"[^\W\d_]+")


def _letters(found: list[str]) -> list[str]:
    return [w for word in found if (w := word if word.isalpha() else "".join(filter(str.isalpha, word)))]


def words_of(text: str | None) -> list[str]:
    return _letters(_WORD.findall(text.lower())) if text else []


def grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


@dataclass
class Model:
    """For each word and each n-gram, its log frequency in every language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def evidence(self, word: str) -> np.ndarray:
        """Log-likelihood of the word in each language, up to a constant."""
        if (known := self.words.get(word)) is not None:
            return known
        for n in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for g in grams(word, n) if g in self.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def _frequencies(counts: dict[str, np.ndarray], totals: np.ndarray) -> dict[str, np.ndarray]:
    """Smoothed log frequencies, shifted so that the best language has 0."""
    out = {}
    for term, seen in counts.items():
        logs = np.log((seen + 0.5) / (totals + 0.5 * len(counts)))
        out[term] = (logs - logs.max()).astype(np.float32)
    return out


def learn_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model from rows (id, text, lang), from about ``max_documents`` of them."""
    usable = labelled.where("text is not null and lang is not null").select("id", "text", "lang")
    share = min(1.0, max_documents / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(part["text"], part["lang"]):
                seen[lang].update(words_of(text))
            yield pd.DataFrame([(lang, w, n) for lang, c in seen.items() for w, n in c.items()], columns=["lang", "word", "n"])

    counts = write_version(
        sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        fresh_path(labelled.sparkSession, "language-words"),
    )
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    place = {lang: k for k, lang in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_gram: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    ranked = counts.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    for lang, word, n in ranked.where(F.col("r") <= MAX_WORDS // max(1, len(languages))).drop("r").collect():
        by_word[word][place[lang]] += n
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams(word, size):
                by_gram[gram][place[lang]] += n
    sizes = np.array([totals[lang] for lang in languages], float)
    return Model(languages, _frequencies(by_word, sizes), _frequencies(by_gram, sizes))


class _Evidence(dict):
    """Summed evidence of blank-separated strings, remembered while there is room."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, chunk: str) -> np.ndarray | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = [self.model.evidence(word) for word in _letters(_WORD.findall(chunk))]
        made = self[chunk] = np.sum(found, axis=0) if found else None
        return made


def predict(model: Model, evidence: _Evidence, text: str | None) -> tuple[str, float]:
    """(language, probability); ``und`` and 0 for a text without letters."""
    counts = Counter(text.lower().split()) if text else {}
    found = [(seen, n) for chunk, n in counts.items() if (seen := evidence[chunk]) is not None]
    if not found or not model.languages:
        return UNKNOWN, 0.0
    # A repeated word is little new evidence, so repeats count by their square root.
    total = np.sqrt([n for _, n in found]) @ np.array([seen for seen, _ in found])
    odds = np.exp(total - total.max())
    best = int(total.argmax())
    return model.languages[best], float(1 / odds.sum())


def language_column(spark: SparkSession, model: Model, column: str | Column) -> Column:
    """Struct column (lang_pred, score) of a text column."""
    shared = spark.sparkContext.broadcast(model)  # at most MAX_WORDS words and their n-grams

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        evidence = _Evidence(shared.value)
        for part in texts:
            yield pd.DataFrame([predict(shared.value, evidence, t) for t in part], columns=["lang_pred", "score"])

    return identify(F.col(column) if isinstance(column, str) else column)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its label was kept from the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(spark, model, "text").alias("p")).select(
        "doc_id", "held_out", "p.*"
    )
