"""Crawl-side jobs: choosing crawl targets, skipping known ids, and turning
landed payloads into new catalog and review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions import parse as P
from ludus.functions.text import is_blank, is_meaningless, let, null_if_missing, strip_markup
from ludus.operators.catalog import GAMES_COLUMNS
from ludus.operators.dedupe import earliest_per_key, first_per_key
from ludus.sources.payloads import FLAT_REVIEW_COLUMNS, flatten_app_details, flatten_app_list, flatten_review_pages

DEFAULT_SEED = 42
SAMPLE_SIZE = 300

RAW_REVIEW_COLUMNS = ["appid", "review_id", "author_id", "positive", "playtime", "review_text"]
# A raw review with the place where it landed, which decides between copies.
LANDED_REVIEW_COLUMNS = ["landed_at", "page_id", "position", *RAW_REVIEW_COLUMNS]


def listed_appids(app_lists: DataFrame) -> DataFrame:
    return flatten_app_list(app_lists).select("appid").where(F.col("appid").isNotNull()).distinct()


def sample_app_ids(app_lists: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, distinct ids)`` listed ids: those with the smallest md5 of
    ``seed:appid``. A global top-k (each task keeps n rows, then one merge)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("appid").cast("string")))
    top = listed_appids(app_lists).select("appid", digest.alias("d")).orderBy("d").limit(n)
    # The limit bounds this window to n rows.
    return top.select(F.row_number().over(Window.orderBy("d")).cast("int").alias("rank"), "appid")


def new_app_ids(app_lists: DataFrame, game_rows: DataFrame) -> DataFrame:
    return listed_appids(app_lists).join(game_rows.select("appid"), "appid", "left_anti")


def first_landing(flat: DataFrame) -> DataFrame:
    """Per review id, the first by (landed_at, page_id, position)."""
    return first_per_key(flat, ["review_id"], ["landed_at", "page_id", "position"])


def new_reviews(review_pages: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Flattened incoming reviews whose non-blank id is not stored yet, first
    landing per id; text untouched."""
    flat = flatten_review_pages(review_pages, keep_landing=True).where(~is_blank(F.col("review_id")))
    stored = review_rows.select("review_id").where(F.col("review_id").isNotNull())
    fresh = flat.join(stored, "review_id", "left_anti")
    return first_landing(fresh).select(*FLAT_REVIEW_COLUMNS)


def cleaned_page_reviews(review_pages: DataFrame) -> DataFrame:
    """Flattened reviews with stripped text, meaningless texts and blank ids dropped."""
    flat = flatten_review_pages(review_pages, keep_landing=True)
    cleaned = let(strip_markup(F.col("review_text")), lambda t: F.struct(t.alias("text"), is_meaningless(t).alias("junk")))
    stripped = flat.withColumn("__s", cleaned)
    kept = stripped.where(~F.col("__s.junk") & ~is_blank(F.col("review_id")))
    return kept.withColumn("review_text", F.col("__s.text")).drop("__s")


def review_page_ingest(review_pages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """New raw review rows from landed pages: cleaned, not yet stored, first
    landing per review id."""
    fresh = cleaned_page_reviews(review_pages).join(stored_ids.select("review_id"), "review_id", "left_anti")
    return first_landing(fresh.select(*LANDED_REVIEW_COLUMNS)).select(*RAW_REVIEW_COLUMNS)


def type_flattened_games(flat: DataFrame) -> DataFrame:
    """Flattened store rows typed into the games schema."""
    def req(c):
        return F.when(F.size(F.col(c)) > 0, F.col(c)).otherwise(F.lit(None).cast("map<string,string>"))

    return flat.select(
        "appid",
        null_if_missing(F.col("name")).alias("name"),
        P.parse_price(F.col("price")).alias("price"),
        P.parse_popularity(F.col("recommendations")).alias("popularity"),
        P.parse_metacritic(F.col("metacritic")).alias("metacritic"),
        null_if_missing(F.col("controller_support")).alias("controller_support"),
        null_if_missing(F.col("developers")).alias("developers"),
        null_if_missing(F.col("publishers")).alias("publishers"),
        "platforms_windows", "platforms_mac", "platforms_linux",
        P.parse_release_date(F.col("release_date")).alias("release_date"),
        F.col("release_date").alias("release_text"),
        req("minimum_req").alias("minimum_req"),
        req("recommended_req").alias("recommended_req"),
        "categories", "genres",
        null_if_missing(F.col("header_image")).alias("header_image"),
    )


def first_fetch_per_appid(flat: DataFrame) -> DataFrame:
    """Earliest fetched flattened row per appid."""
    return earliest_per_key(flat, "appid", "fetched_at")


def catalog_payload_ingest(catalog: DataFrame, app_details: DataFrame) -> DataFrame:
    """The catalog plus games from landed payloads whose appid is new; the
    earliest fetch of each new appid wins."""
    flat = flatten_app_details(app_details).join(catalog.select("appid"), "appid", "left_anti")
    added = type_flattened_games(first_fetch_per_appid(flat))
    return catalog.select(*GAMES_COLUMNS).unionByName(added.select(*GAMES_COLUMNS))
