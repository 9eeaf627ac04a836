"""Review keyword mining: lexicon terms per review, TF-IDF keywords, playtime-
weighted keyword weights per game and sentiment, and word-cloud tables.

Tokens: each maximal run of Han characters of length L ≥ 2 gives its L − 1
overlapping bigrams; each maximal run of other letters of length ≥ 2, lower-
cased, is one token. Only lexicon terms with an allowed part of speech count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.operators.salting import salted_join

# Parts of speech whose terms are kept: nouns, verbal nouns and verbs.
ALLOWED_POS = ["n", "vn", "v"]
KEYWORDS_PER_REVIEW = 20
CLOUD_TERMS = 200
# Reviews whose terms are counted and ranked in one task.
PART_REVIEWS = 20_000


def review_tokens(comments: Column) -> Column:
    """Array of tokens of one text (Han bigrams, lower-cased letter runs)."""
    han_runs = F.regexp_extract_all(comments, F.lit(r"\p{IsHan}{2,}"), 0)
    bigrams = F.flatten(
        F.transform(han_runs, lambda r: F.transform(F.sequence(F.lit(1), F.length(r) - 1), lambda i: r.substr(i, F.lit(2))))
    )
    words = F.transform(F.regexp_extract_all(comments, F.lit(r"[\p{L}&&[^\p{IsHan}]]{2,}"), 0), lambda w: F.lower(w))
    return F.concat(bigrams, words)


def in_small_parts(reviews: DataFrame, rows: int = PART_REVIEWS) -> DataFrame:
    """Reviews dealt by id into parts of about ``rows``. A text has many terms, so parts sized by their texts
    would need much memory. Terms are later grouped by review within these parts."""
    return reviews.repartition(reviews.count() // rows + 1, "review_id")


def review_terms(reviews: DataFrame, lexicon: DataFrame, allowed_pos=ALLOWED_POS) -> DataFrame:
    """(review_id, appid, positive, duration, term, n) for unmasked reviews."""
    terms = lexicon.where(F.col("pos").isin(*allowed_pos)).select("term", "idf")
    toks = reviews.where(~F.col("masked")).select(
        "review_id", "appid", "positive", "duration", F.explode(review_tokens(F.col("comments"))).alias("term")
    )
    return (
        toks.join(terms, "term")
        .groupBy("review_id", "appid", "positive", "duration", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.first("idf").alias("idf"))
    )


def all_review_terms(reviews: DataFrame) -> DataFrame:
    """(review_id, appid, positive, duration, term, n) for unmasked reviews, every token being a term."""
    return (
        reviews.where(~F.col("masked"))
        .select("review_id", "appid", "positive", "duration", F.explode(review_tokens(F.col("comments"))).alias("term"))
        .groupBy("review_id", "appid", "positive", "duration", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def term_rarity(terms: DataFrame, reviews: DataFrame) -> DataFrame:
    """(term, df, idf): in how many reviews each term occurs, and
    idf = ln((N + 1) / (df + 1)) + 1 over all N unmasked reviews, with or without terms."""
    total = reviews.where(~F.col("masked")).agg(F.count(F.lit(1)).alias("reviews"))
    per_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return per_term.crossJoin(F.broadcast(total)).select(
        "term", "df", (F.log((F.col("reviews") + 1) / (F.col("df") + 1)) + 1).alias("idf")
    )


def with_rarity(terms: DataFrame, rarity: DataFrame) -> DataFrame:
    """Terms with their idf; salted, as a frequent word may occur in a third of all reviews."""
    return salted_join(rarity.select("term", "idf"), terms, ["term"], "review_id")


def review_keywords(terms: DataFrame, top: int = KEYWORDS_PER_REVIEW) -> DataFrame:
    """The ``top`` TF-IDF terms of each review: weight = n / N × idf with N the
    review's kept token count; ranked by the weight rounded to 9 places, then
    term. Partitions are single reviews of at most 500 characters."""
    per_review = Window.partitionBy("review_id")
    weighted = terms.withColumn("weight", F.col("n") / F.sum("n").over(per_review) * F.col("idf"))
    order = Window.partitionBy("review_id").orderBy(F.desc(F.round("weight", 9)), "term")
    return weighted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)


def sentiment_keywords(keywords: DataFrame) -> DataFrame:
    """Sum of weight × (1 + duration / 100) per game, sentiment and term. A
    partial aggregate, so the hot game is reduced before the shuffle."""
    factor = F.lit(1.0) + F.col("duration").cast("double") / 100.0
    return keywords.groupBy("appid", "positive", "term").agg(F.sum(F.col("weight") * factor).alias("weight"))


def top_game_terms(weights: DataFrame, top: int = CLOUD_TERMS) -> DataFrame:
    """The ``top`` heaviest terms per game and sentiment with their own weights."""
    order = Window.partitionBy("appid", "positive").orderBy(F.desc(F.round("weight", 9)), "term")
    ranked = weights.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select("appid", "positive", "rank", "term", "weight")


def keyword_cloud_terms(weights: DataFrame, top: int = CLOUD_TERMS) -> DataFrame:
    """The ``top`` heaviest terms per game and sentiment with weights scaled to
    the group's largest. Groups hold at most one row per lexicon term."""
    group = Window.partitionBy("appid", "positive")
    order = group.orderBy(F.desc(F.round("weight", 9)), "term")
    ranked = weights.select(
        "appid", "positive", "term", "weight",
        F.row_number().over(order).cast("int").alias("rank"), F.max("weight").over(group).alias("__max"),
    )
    return ranked.where(F.col("rank") <= top).select(
        "appid", "positive", "rank", "term", (F.col("weight") / F.col("__max")).alias("relative_weight")
    )
