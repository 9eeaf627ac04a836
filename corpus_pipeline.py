"""Cleaning of a document corpus in five stages, each written before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.llm import byte_bpe, decontamination, line_spread, near_duplicates, toxicity
from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# Whole texts that Spark hands to a Python worker at once. Each task holds such a batch on both sides, and its
# default of 10,000 long texts fills much memory.
BATCH_TEXTS = 2_000


def in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones does not call toxic."""
    in_small_batches(spark)
    lexicon = toxicity.document_lexicon(spark, sf_dir)
    return docs.where(toxicity.toxicity_column(spark, lexicon, "text") < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that many sites share; n_chars follows the new text."""
    return line_spread.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    in_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    in_small_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents with their token ids."""
    in_small_batches(spark)
    return docs.withColumn("token_ids", byte_bpe.encode_column(spark, "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, sf_dir), fresh_path(spark, f"corpus-{name}"))
    return docs
