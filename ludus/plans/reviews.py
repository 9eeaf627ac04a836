"""Review and keyword jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ludus.operators import keywords as K
from ludus.operators import reviews as RV
from ludus.plans.store import Store
from ludus.session import fresh_path
from ludus.sources.tables import write_version


def strip_review_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.strip_review_markup(Store(spark, base_dir).review_rows)


def drop_meaningless_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.drop_meaningless_reviews(RV.strip_review_markup(Store(spark, base_dir).review_rows))


def mask_review_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.mask_review_noise(RV.strip_review_markup(Store(spark, base_dir).review_rows))


def typed_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.typed_reviews(Store(spark, base_dir).review_rows)


def reviews_of_known_games(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    kept, orphans = RV.reviews_of_known_games(s.review_rows, s.game_rows.select("appid"))
    write_version(orphans, fresh_path(spark, "review-orphans"))
    return kept


def review_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    _kept, orphans = RV.reviews_of_known_games(s.review_rows, s.game_rows.select("appid"))
    return orphans


def reviews_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.reviews_by_sentiment(Store(spark, base_dir).reviews)


def game_review_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return RV.game_review_summary(s.reviews, s.catalog_of("name"))


def approx_game_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.approx_game_reviewers(Store(spark, base_dir).review_rows)


def _terms(s: Store) -> DataFrame:
    reviews = write_version(s.reviews.select("review_id", "appid", "positive", "duration", "comments", "masked"), fresh_path(s.spark, "reviews"))
    return K.review_terms(K.in_small_parts(reviews), s.lexicon)


def review_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _terms(Store(spark, base_dir)).select("review_id", "appid", "term", "n")


def review_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    kw = K.review_keywords(_terms(Store(spark, base_dir)))
    return kw.select("review_id", "appid", "rank", "term", "weight")


def sentiment_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.sentiment_keywords(K.review_keywords(_terms(Store(spark, base_dir))))


def keyword_cloud_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.keyword_cloud_terms(K.sentiment_keywords(K.review_keywords(_terms(Store(spark, base_dir)))))


def game_keywords(spark: SparkSession, base_dir: str, appids: Sequence[int] = (77770,)) -> DataFrame:
    """The heaviest terms of the requested games, for positive and negative reviews."""
    s = Store(spark, base_dir)
    reviews = RV.reviews_of_games(s.review_rows, s.game_rows.select("appid"), appids)
    return K.top_game_terms(K.sentiment_keywords(K.review_keywords(K.review_terms(reviews, s.lexicon))))


def corpus_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword weights per game and sentiment without a lexicon; how rare a term is comes from the reviews."""
    reviews = write_version(Store(spark, base_dir).reviews, fresh_path(spark, "reviews"))
    # Texts take much less room in a shuffle than their terms, which are then counted where they are.
    terms = write_version(K.all_review_terms(K.in_small_parts(reviews)), fresh_path(spark, "review-terms"))
    rarity = write_version(K.term_rarity(terms, reviews), fresh_path(spark, "term-rarity"))
    return K.sentiment_keywords(K.review_keywords(K.with_rarity(terms, rarity)))


def review_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from ludus.operators.model import review_sentiment_model as train_and_score

    return train_and_score(Store(spark, base_dir).reviews)
