"""Recommender jobs over the stored catalog, preferences and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import recommend as RC
from ludus.plans.store import Store
from ludus.session import fresh_path
from ludus.sources.tables import write_version


def _profiles(s: Store, name: str) -> DataFrame:
    """The taste profiles, written once: every recommender plan reads them in
    several branches, which would otherwise each re-aggregate the preferences."""
    return write_version(s.profiles, fresh_path(s.spark, f"{name}/profiles"))


# Catalog columns the recommender reads.
SCORING_COLUMNS = ["genres", "categories", "platforms_windows", "platforms_mac", "platforms_linux", "price", "popularity"]


def _games(s: Store, name: str) -> DataFrame:
    """The catalog columns scoring reads, written once for the same reason."""
    return write_version(s.catalog_of(*SCORING_COLUMNS), fresh_path(s.spark, f"{name}/games"))


def _scores_input(spark, base_dir, name="scores"):
    s = Store(spark, base_dir)
    return _profiles(s, name), _games(s, name)


def genre_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.kind_scores(*_scores_input(spark, base_dir), "genre")


def category_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.kind_scores(*_scores_input(spark, base_dir), "category")


def platform_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.kind_scores(*_scores_input(spark, base_dir), "platform")


def price_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.kind_scores(*_scores_input(spark, base_dir), "price")


def content_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.content_scores(*_scores_input(spark, base_dir))


def user_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.user_similarity(_profiles(Store(spark, base_dir), "user_similarity"))


def nearest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.nearest_users(_profiles(Store(spark, base_dir), "nearest_users"))


def content_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.content_picks(*_scores_input(spark, base_dir))


def neighbour_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles, games = _scores_input(spark, base_dir)
    return RC.neighbour_pool(RC.nearest_users(profiles), profiles, games)


def neighbour_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles, games = _scores_input(spark, base_dir)
    # Both branches read the same lists.
    tops = write_version(RC.user_top_lists(profiles, games, max(RC.CONTENT_PICKS, RC.NEIGHBOUR_TOP)), fresh_path(spark, "neighbour_picks/top_lists"))
    pool = RC.neighbour_pool(RC.nearest_users(profiles), profiles, games, tops=tops)
    return RC.neighbour_picks(pool, RC.content_picks(profiles, games, tops=tops))


def popular_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.popular_ranking(Store(spark, base_dir).catalog_of("popularity"), RC.POPULAR_POOL)


def popular_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.popular_picks(*_scores_input(spark, base_dir))


def exclude_previous_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    name = "exclude_previous_picks"
    return RC.content_picks(_profiles(s, name), _games(s, name), RC.previous_picks(s.users))


def _store_and_return(s: Store, picks: DataFrame, name: str) -> DataFrame:
    """Write the picks and the users table holding them; return the written picks."""
    written = write_version(picks, fresh_path(s.spark, f"{name}/picks"))
    write_version(RC.store_picks(s.users, written), fresh_path(s.spark, f"{name}/site_users"))
    return written


def _picks(s: Store, name: str, previous: DataFrame | None = None) -> DataFrame:
    """Recommendations with the shared intermediate tables written once: the
    per-user top lists feed both the content and the neighbour branch, and
    the profiles feed every branch, so they are materialised instead of
    recomputed per branch."""
    profiles, games = _profiles(s, name), _games(s, name)
    near = write_version(RC.nearest_users(profiles), fresh_path(s.spark, f"{name}/nearest"))
    extra = None if previous is None else RC.longest_exclusions(previous, near)
    tops = write_version(
        RC.user_top_lists(profiles, games, max(RC.CONTENT_PICKS, RC.NEIGHBOUR_TOP), extra), fresh_path(s.spark, f"{name}/top_lists")
    )
    return RC.recommend(profiles, games, previous, tops=tops, near=near)


def recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: picks for every profiled user, stored in the users table."""
    s = Store(spark, base_dir)
    return _store_and_return(s, _picks(s, "recommend"), "recommend")


def recommend_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return _store_and_return(s, _picks(s, "recommend_refresh", RC.previous_picks(s.users)), "recommend_refresh")


def store_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    picks = write_version(_picks(s, "store_picks"), fresh_path(spark, "store_picks/picks"))
    return write_version(RC.store_picks(s.users, picks), fresh_path(spark, "store_picks/site_users"))


def approx_nearest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest users for user bases too large to compare everyone with everyone."""
    return RC.approx_nearest_users(_profiles(Store(spark, base_dir), "approx_nearest_users"))
