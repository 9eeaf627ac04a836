"""Removal of boilerplate lines: lines that appear on many different sites.

What counts is on how many distinct sites a line appears, not how often. Each
line hash gets a HyperLogLog sketch of its sites; sketches are merged by partial
aggregation, so a line that a third of all documents share costs one small
sketch per task. Lines whose estimate is too close to the threshold to decide
are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import read_table, write_version

# 2**10 registers: a standard error of about 3 percent; few sites are counted without error.
SKETCH_BITS = 10
# Estimates within this share of the threshold are counted again, exactly.
MARGIN = 0.15
# Lines of so many words do not recur by chance: on two sites, one is a copy.
LONG_WORDS = 12
# A line of so many characters is long, too; its words need no counting.
LONG_CHARS = 120
# Words are runs between blanks. Scripts without blanks count by the usual length of their words:
# two characters in Chinese and Japanese, about five in Thai, Lao, Khmer and Burmese.
_CJK, _THAI = r"\p{IsHan}\u3001-\u30FF", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{_CJK}]{{1,2}}|[{_THAI}]{{1,5}}|[^\s{_CJK}{_THAI}]+"


def _sites_needed(line: Column, min_sites: int, min_words: int) -> Column:
    """On how many sites a line must be: the fewer words it has, the more sites."""
    long = min(min_sites, 2)
    by_words = [max(min_sites, -(-min_sites * min_words // n)) for n in range(1, LONG_WORDS)] + [long]
    words = F.greatest(F.lit(1), F.least(F.regexp_count(line, F.lit(WORD)), F.lit(LONG_WORDS)))
    return F.when(F.length(line) >= LONG_CHARS, long).otherwise(F.element_at(F.array(*map(F.lit, by_words)), words))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_sites: int, min_words: int) -> DataFrame:
    """(id, place, site, needed, h1, h2): every line that is not blank, by a 128-bit hash of its folded text."""
    folded = F.lower(F.trim("line"))
    needed = _sites_needed(F.col("line"), min_sites, min_words)
    return (
        docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                    F.posexplode(F.split(F.col(text_col), "\n")).alias("place", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select("id", "place", "site", needed.alias("needed"), F.xxhash64(folded).alias("h1"), F.xxhash64(F.lit(1), folded).alias("h2"))
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """(h1, h2, sites, first_id) of the lines that appear on as many sites as they need.

    ``sites`` is exact near the threshold and an estimate far above it. A NULL site is no site."""
    spark = lines.sparkSession
    sketched = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("id").alias("first_id"),
        F.min("needed").alias("needed"),
    ).select("h1", "h2", "first_id", "needed", F.hll_sketch_estimate("sketch").alias("sites"))
    likely = write_version(
        sketched.where(F.col("sites") >= F.col("needed") * (1 - MARGIN)), fresh_path(spark, "line-spread")
    )
    close = F.col("sites") <= F.col("needed") * (1 + MARGIN)
    exact = (
        lines.join(likely.where(close).select("h1", "h2"), ["h1", "h2"])
        .select("h1", "h2", "site").distinct()
        .groupBy("h1", "h2").agg(F.count("site").alias("counted"))
    )
    return (
        likely.join(exact, ["h1", "h2"], "left")
        .select("h1", "h2", F.coalesce("counted", "sites").alias("sites"), "first_id", "needed")
        .where("sites >= needed").drop("needed")
    )


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at these places."""
    kept = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(places, place))
    return F.array_join(kept, "\n")


def boilerplate_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = 3, min_words: int = 5) -> DataFrame:
    """(id, places): where each document repeats a line that enough sites share.

    The document with the smallest id keeps such a line, so that a text copied
    across sites survives once. A line needs ``min_sites`` sites, and from
    ``LONG_WORDS`` words or ``LONG_CHARS`` characters on only two. Lines under ``min_words`` words recur by
    chance, so they need more: sites times words must reach ``min_sites`` times
    ``min_words``. Documents with a NULL id or text are left alone.
    """
    spark = docs.sparkSession
    lines = _lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, site_col, min_sites, min_words)
    spread = write_version(spread_lines(lines), fresh_path(spark, "boilerplate"))
    return (
        lines.join(spread.select("h1", "h2", "first_id"), ["h1", "h2"])
        .where(F.col("id") != F.col("first_id"))
        .groupBy("id").agg(F.collect_set("place").alias("places"))
    )


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                     min_sites: int = 3, min_words: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines cut from the texts; rows with nothing left are dropped.

    All columns stay. A row whose text was NULL or blank before is kept as it is."""
    places = write_version(
        boilerplate_places(docs, id_col, text_col, site_col, min_sites, min_words),
        fresh_path(docs.sparkSession, "boilerplate-places"),
    ).select(F.col("id").alias("__id"), F.col("places").alias("__places"))
    text = F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(_without(F.col(text_col), F.col("__places")))
    joined = docs.join(places.hint("merge"), F.col(id_col) == F.col("__id"), "left")
    return (
        joined.withColumn(text_col, text)
        .where(F.col("__places").isNull() | (F.trim(F.regexp_replace(text_col, r"\s+", " ")) != ""))
        .select(*docs.columns)
    )


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text after cross-site boilerplate is cut, and how many lines went.

    ``text`` is empty where nothing is left, and NULL where it was NULL."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    places = write_version(boilerplate_places(docs), fresh_path(spark, "boilerplate-places"))
    return docs.join(places.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("text"),
    )
