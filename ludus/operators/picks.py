"""Views of each user's stored pick list (``site_users.recommend_games``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 20


def parsed_picks(users: DataFrame) -> DataFrame:
    """(uid, position, appid, total_pages) for every stored pick: tokens split
    on commas, first occurrence of each token kept, then only all-digit tokens,
    numbered from 1. Parsing is per row; no shuffle."""
    tokens = F.array_distinct(F.split(F.col("recommend_games"), ","))
    digits = F.filter(tokens, lambda t: t.rlike(r"^[0-9]+\z"))
    per_user = users.where(F.col("recommend_games").isNotNull()).select("uid", digits.alias("ids"))
    return per_user.select(
        "uid", F.ceil(F.size("ids") / F.lit(PAGE_SIZE)).cast("int").alias("total_pages"),
        F.posexplode("ids").alias("p0", "tok"),
    ).select(
        "uid", (F.col("p0") + 1).cast("int").alias("position"), F.col("tok").try_cast("bigint").alias("appid"),
        "total_pages",
    )


def picks_page(users: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    lo, hi = (page - 1) * size + 1, page * size
    parsed = parsed_picks(users)
    if size != PAGE_SIZE:
        parsed = parsed.withColumn("total_pages", F.ceil(F.col("total_pages") * PAGE_SIZE / F.lit(size)).cast("int"))
    return parsed.where(F.col("position").between(lo, hi)).select("uid", "position", "appid", "total_pages")


def pick_details(users: DataFrame, games: DataFrame) -> DataFrame:
    """Catalog details of every stored pick; picks of unknown games vanish."""
    return parsed_picks(users).join(games.select("appid", "name", "price", "genres"), "appid").select(
        "uid", "position", "appid", "name", "price", "genres"
    )


def picks_view(users: DataFrame, cards: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """The first page of stored picks with card details; unknown games vanish."""
    return picks_page(users, page, size).join(
        cards.select("appid", "name", "price_label", "platforms", "genre_labels"), "appid"
    ).select("uid", "position", "appid", "name", "price_label", "platforms", "genre_labels", "total_pages")
