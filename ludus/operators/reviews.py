"""Review jobs: cleaning crawled review text, typing it into the reviews table
and per-game summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.functions.text import (
    MASK_PLACEHOLDER,
    cut_review,
    is_blank,
    is_meaningless,
    let,
    noise_mask,
    strip_markup,
    utrim,
)
from ludus.operators.dedupe import first_per_key
from ludus.operators.reports import percent_half_up

REVIEWS_COLUMNS = ["review_id", "appid", "comments", "masked", "positive", "duration"]

BAD_PLAYTIME = "bad_playtime"
UNKNOWN_GAME = "unknown_game"
# Review rows that are sorted by id, with their texts, in one task.
PART_ROWS = 20_000


def strip_review_markup(review_rows: DataFrame) -> DataFrame:
    return review_rows.select("appid", "review_id", "crawled_at", strip_markup(F.col("review_text")).alias("text"))


def drop_meaningless_reviews(stripped: DataFrame, text_col: str = "text") -> DataFrame:
    junk = let(F.col(text_col), is_meaningless)
    return stripped.select("*", junk.alias("__junk")).where(~F.col("__junk")).drop("__junk")


def masked_comments(text):
    """(comments, masked) for a stripped text: cut to 500 code points, then the
    whole text is replaced by the placeholder when it holds noise."""
    cut = cut_review(text)
    masked = noise_mask(cut)
    return F.when(masked, F.lit(MASK_PLACEHOLDER)).otherwise(cut), masked


def mask_review_noise(stripped: DataFrame) -> DataFrame:
    comments, masked = masked_comments(F.col("text"))
    return stripped.select("appid", "review_id", "crawled_at", comments.alias("comments"), masked.alias("masked"))


def vote(raw):
    """True exactly when the trimmed vote text is ``true`` in any case."""
    return F.coalesce(F.lower(utrim(raw)) == "true", F.lit(False))


def playtime(raw):
    """(duration, ok): blank → 0, optionally signed integer text → its value,
    anything else → (NULL, false)."""
    t = utrim(raw)
    ok_int = t.rlike(r"^[+-]?[0-9]+$")
    value = F.when(is_blank(raw), F.lit(0).cast("bigint")).when(ok_int, t.try_cast("bigint"))
    return value, value.isNotNull()


def typed_reviews(review_rows: DataFrame) -> DataFrame:
    """Every raw review row typed, with a reject reason for unusable playtime."""
    comments, masked = masked_comments(strip_markup(F.col("review_text")))
    duration, ok = playtime(F.col("playtime_forever"))
    return review_rows.select(
        "appid", "review_id", "crawled_at", comments.alias("comments"), masked.alias("masked"),
        vote(F.col("is_recommended")).alias("positive"), duration.alias("duration"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(BAD_PLAYTIME)).alias("reject_reason"),
    )


def _cleaned_first_reviews(review_rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Strip, drop meaningless texts and blank ids, then keep the earliest crawl
    of each review id. The comparison sorts whole texts, so a large table is first dealt by id into ``parts``."""
    cleaned = let(
        strip_markup(F.col("review_text")),
        lambda t: F.struct(t.alias("text"), is_meaningless(t).alias("junk")),
    )
    stripped = review_rows.select(
        "appid", "review_id", "crawled_at", "is_recommended", "playtime_forever", cleaned.alias("__s")
    )
    kept = stripped.where(~F.col("__s.junk") & ~is_blank(F.col("review_id"))).select(
        "appid", "review_id", "crawled_at", "is_recommended", "playtime_forever", F.col("__s.text").alias("text")
    )
    return first_per_key(kept.repartition(parts, "review_id") if parts else kept, ["review_id"], ["crawled_at"])


def review_import_with_rejects(review_rows: DataFrame, game_appids: DataFrame, parts: int | None = None) -> DataFrame:
    """All deduplicated review rows typed, with ``reject_reason`` NULL for the
    accepted ones, ``bad_playtime`` or ``unknown_game`` otherwise."""
    first = _cleaned_first_reviews(review_rows, parts)
    comments, masked = masked_comments(F.col("text"))
    duration, ok = playtime(F.col("playtime_forever"))
    known = game_appids.select("appid").distinct().withColumn("__known", F.lit(True))
    typed = first.select(
        "review_id", "appid", comments.alias("comments"), masked.alias("masked"),
        vote(F.col("is_recommended")).alias("positive"), duration.alias("duration"), ok.alias("__ok"),
    )
    # Each game is held once: copies for several buckets would fill every task's memory. Adaptive
    # execution splits a game with very many reviews.
    joined = known.join(typed, "appid", "right")
    reason = (
        F.when(~F.col("__ok"), F.lit(BAD_PLAYTIME))
        .when(F.col("__known").isNull(), F.lit(UNKNOWN_GAME))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.select(*REVIEWS_COLUMNS, reason.alias("reject_reason"))


def review_import(review_rows: DataFrame, game_appids: DataFrame) -> DataFrame:
    """The reviews table: one accepted row per review id."""
    return accepted(review_import_with_rejects(review_rows, game_appids))


def reviews_of_games(review_rows: DataFrame, game_appids: DataFrame, appids: Sequence[int]) -> DataFrame:
    """The reviews table of some games only. Texts of other games are read only
    where a review id occurs under both, as its earliest row decides the game."""
    wanted = F.col("appid").isin(*appids)
    ids = review_rows.where(wanted).select("review_id").distinct()
    return review_import(review_rows.join(ids, "review_id", "left_semi"), game_appids).where(wanted)


def accepted(with_rejects: DataFrame) -> DataFrame:
    return with_rejects.where(F.col("reject_reason").isNull()).select(*REVIEWS_COLUMNS)


def rejected(with_rejects: DataFrame) -> DataFrame:
    return with_rejects.where(F.col("reject_reason").isNotNull())


def reviews_of_known_games(review_rows: DataFrame, game_appids: DataFrame):
    """(kept, orphans): review rows whose game is known, and the rest."""
    known = game_appids.select("appid").distinct()
    rows = review_rows.select("appid", "review_id", "crawled_at")
    return rows.join(known, "appid", "left_semi"), rows.join(known, "appid", "left_anti")


def reviews_by_sentiment(reviews: DataFrame) -> DataFrame:
    return reviews.select("appid", "positive", "review_id", "comments", "duration")


def game_review_summary(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Per reviewed game: counts by sentiment, positive share, masked count and
    total playtime. The aggregate is partial, so a hot game is reduced map-side
    before the shuffle."""
    per = reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("positive")).alias("positive_reviews"),
        F.count_if(F.col("masked")).alias("masked_reviews"),
        F.sum("duration").alias("total_duration"),
    )
    return per.join(games.select("appid", "name"), "appid").select(
        "appid", "name", F.col("reviews").cast("bigint"), F.col("positive_reviews").cast("bigint"),
        percent_half_up(F.col("positive_reviews"), F.col("reviews")).alias("positive_pct"),
        F.col("masked_reviews").cast("bigint"), F.col("total_duration").cast("bigint"),
    )


def approx_game_reviewers(review_rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct non-blank authors per game (HyperLogLog sketches,
    merged across tasks; small games have small sketches that count exactly)."""
    return (
        review_rows.where(~is_blank(F.col("author_id")))
        .groupBy("appid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", F.lit(sketch_bits))).cast("double").alias("approx_authors"))
    )
