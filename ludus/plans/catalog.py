"""Catalog and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.functions.parse import loose_year
from ludus.operators import catalog as C
from ludus.operators import picks as PK
from ludus.operators import reports as R
from ludus.operators import users as U
from ludus.plans.store import Store
from ludus.sources import tables as T

# Store page address; a game's page is this prefix followed by its appid.
STORE_URL_PREFIX = "https://store.example.com/app"

# Catalog columns a game card shows.
CARD_COLUMNS = ["name", "price", *C.PLATFORM_FLAGS, "categories", "genres", "header_image"]


def normalize_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_prices(Store(spark, base_dir).game_rows)


def normalize_release_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_release_dates(Store(spark, base_dir).game_rows)


def extract_release_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.extract_release_years(Store(spark, base_dir).game_rows)


def normalize_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_popularity(Store(spark, base_dir).game_rows)


def normalize_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_tags(Store(spark, base_dir).game_rows)


def normalize_requirements(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_requirements(Store(spark, base_dir).game_rows)


def typed_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.typed_catalog(Store(spark, base_dir).game_rows)


def catalog_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalog_duplicates(Store(spark, base_dir).game_rows)


def popular_games(spark: SparkSession, base_dir: str, threshold: int = 0) -> DataFrame:
    return C.popular_games(Store(spark, base_dir).catalog_of("popularity"), threshold)


def catalog_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 20) -> DataFrame:
    return C.catalog_page(Store(spark, base_dir).catalog_of("name", "price"), page, size)


def catalog_cards(spark: SparkSession, base_dir: str, url_prefix: str = STORE_URL_PREFIX) -> DataFrame:
    s = Store(spark, base_dir)
    return cards(s.catalog_of(*CARD_COLUMNS), s.vocabulary, url_prefix)


def cards(games: DataFrame, vocabulary: DataFrame, url_prefix: str = STORE_URL_PREFIX) -> DataFrame:
    """Display rows for game cards: price label, platform names, tags under their
    display labels and a store link. The label dictionary is turned into two
    small maps (one row) and applied to the tag arrays in place, so the catalog
    is never shuffled."""
    vocab = vocabulary.select("facet", "label", "value").distinct()
    maps = vocab.groupBy("facet", "value").agg(F.min("label").alias("label")).agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when(F.col("facet") == f, F.struct("value", "label")))
            ).alias(f"{f}_map")
            for f in ("genre", "category")
        ]
    )
    # The dictionary is one row of two maps built from the fixed display vocabulary.
    j = games.crossJoin(F.broadcast(maps))

    def shown(tags: str, m: str):
        return F.array_join(
            F.transform(F.col(tags), lambda t: F.coalesce(F.try_element_at(F.col(m), t), t)), ", "
        )

    return j.select(
        "appid", "name", C.price_label(F.col("price")).alias("price_label"), C.platform_names(", ").alias("platforms"),
        shown("genres", "genre_map").alias("genre_labels"), shown("categories", "category_map").alias("category_labels"),
        "header_image", F.concat(F.lit(url_prefix.rstrip("/") + "/"), F.col("appid").cast("string")).alias("store_url"),
    )


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_histogram(Store(spark, base_dir).catalog_of("price"))


def genre_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market figures by genre and release year."""
    games = Store(spark, base_dir).catalog_of("genres", "price", "popularity", "release_text")
    return R.genre_market_report(games.withColumn("year", loose_year(F.col("release_text"))))


def popularity_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.popularity_by_year(Store(spark, base_dir).catalog_of("popularity", "release_text"))


def release_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.release_trend(Store(spark, base_dir).catalog_of("release_text"))


def platform_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.platform_mix(Store(spark, base_dir).catalog_of(*C.PLATFORM_FLAGS))


def table_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return R.table_totals(s.game_rows.select("appid").distinct(), s.users)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_price_quantiles(Store(spark, base_dir).catalog_of("price", "genres"))


def profile_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.profile_completeness(Store(spark, base_dir).users)


def preference_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return U.preference_completeness(s.users, s.preferences)


def user_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    totals = R.table_totals(s.game_rows.select("appid").distinct(), s.users)
    return U.user_dashboard(s.users, s.preferences, totals)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Store(spark, base_dir).profiles


def canonicalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return U.canonicalize_labels(s.raw(T.PREFERENCE_SUBMISSIONS), s.vocabulary)


def localize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return U.localize_labels(s.preferences, s.vocabulary)


def picks_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 20) -> DataFrame:
    return PK.picks_page(Store(spark, base_dir).users, page, size)


def pick_details(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return PK.pick_details(s.users, s.catalog_of("name", "price", "genres"))


def picks_view(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return PK.picks_view(s.users, cards(s.catalog_of(*CARD_COLUMNS), s.vocabulary))


def price_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.price_change_history(Store(spark, base_dir).game_rows)
