"""Catalog jobs: typing raw crawled rows into the games table and views on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.functions import parse as P
from ludus.functions.text import null_if_missing, utrim

RAW_CATALOG_COLUMNS = [
    "appid", "name", "price", "recommendations", "metacritic", "controller_support",
    "developers", "publishers", "platforms_windows", "platforms_mac", "platforms_linux",
    "release_date", "minimum_req", "recommended_req", "categories", "genres", "header_image",
]

GAMES_COLUMNS = [
    "appid", "name", "price", "popularity", "metacritic", "controller_support", "developers",
    "publishers", "platforms_windows", "platforms_mac", "platforms_linux", "release_date",
    "release_text", "minimum_req", "recommended_req", "categories", "genres", "header_image",
]

PLATFORM_FLAGS = ["platforms_windows", "platforms_mac", "platforms_linux"]


def normalize_prices(game_rows: DataFrame) -> DataFrame:
    return game_rows.select(
        "appid", "crawled_at", F.col("price").alias("price_text"), P.parse_price(F.col("price")).alias("price")
    )


def normalize_release_dates(game_rows: DataFrame) -> DataFrame:
    return game_rows.select(
        "appid", "crawled_at", F.col("release_date").alias("release_text"),
        P.parse_release_date(F.col("release_date")).alias("release_date"),
    )


def extract_release_years(game_rows: DataFrame) -> DataFrame:
    raw = F.col("release_date")
    return game_rows.select(
        "appid", "crawled_at", raw.alias("release_text"),
        P.strict_year(raw).alias("year_strict"), P.loose_year(raw).alias("year_loose"),
    )


def normalize_popularity(game_rows: DataFrame) -> DataFrame:
    return game_rows.select(
        "appid", "crawled_at", "recommendations", P.parse_popularity(F.col("recommendations")).alias("popularity")
    )


def normalize_tags(game_rows: DataFrame) -> DataFrame:
    return game_rows.select(
        "appid", "crawled_at",
        P.parse_tag_list(F.col("genres")).alias("genres"),
        P.parse_tag_list(F.col("categories")).alias("categories"),
    )


def normalize_requirements(game_rows: DataFrame) -> DataFrame:
    return game_rows.select(
        "appid", "crawled_at",
        P.parse_requirement_dict(F.col("minimum_req")).alias("minimum_req"),
        P.parse_requirement_dict(F.col("recommended_req")).alias("recommended_req"),
    )


def _typed_expressions() -> dict:
    """Each typed games column and the expression that parses it from raw text."""
    return {
        "name": null_if_missing(F.col("name")),
        "price": P.parse_price(F.col("price")),
        "popularity": P.parse_popularity(F.col("recommendations")),
        "metacritic": P.parse_metacritic(F.col("metacritic")),
        "controller_support": null_if_missing(F.col("controller_support")),
        "developers": null_if_missing(F.col("developers")),
        "publishers": null_if_missing(F.col("publishers")),
        **{c: P.parse_flag(F.col(c)) for c in PLATFORM_FLAGS},
        "release_date": P.parse_release_date(F.col("release_date")),
        "release_text": F.col("release_date"),
        "minimum_req": P.parse_requirement_dict(F.col("minimum_req")),
        "recommended_req": P.parse_requirement_dict(F.col("recommended_req")),
        "categories": P.parse_tag_list(F.col("categories")),
        "genres": P.parse_tag_list(F.col("genres")),
        "header_image": null_if_missing(F.col("header_image")),
    }


# The raw column each typed column is parsed from.
RAW_SOURCE = {"popularity": "recommendations", "release_text": "release_date"}


def _typed_columns():
    exprs = _typed_expressions()
    return [F.col("appid").cast("bigint").alias("appid")] + [exprs[c].alias(c) for c in GAMES_COLUMNS[1:]]


def typed_catalog(game_rows: DataFrame) -> DataFrame:
    """Every raw row typed into the games schema, repeats kept, with crawled_at."""
    return game_rows.select(*_typed_columns(), "crawled_at")


def catalog_columns(game_rows: DataFrame, columns) -> DataFrame:
    """The typed games table restricted to ``columns``: one row per appid, from
    its first crawl. Only the raw columns those need are read, so a report on
    prices never scans descriptions or requirement text. Rows tied on crawl
    time are taken in the order of those raw columns (either row is a valid
    first crawl).

    Rows are parsed where they are read, in parallel with the scan; the first
    crawl is then picked with ``min_by``, a partial aggregate, so an appid with
    many crawls is reduced before the shuffle.
    """
    columns = [c for c in GAMES_COLUMNS[1:] if c in set(columns)]
    raw = [c for c in RAW_CATALOG_COLUMNS[1:] if c in {RAW_SOURCE.get(t, t) for t in columns}]
    exprs = _typed_expressions()
    order = F.struct(F.col("crawled_at"), *[F.col(c) for c in raw])
    typed = game_rows.select(
        F.col("appid").cast("bigint").alias("appid"), *[exprs[c].alias(c) for c in columns], order.alias("__order")
    )
    if not columns:
        return typed.select("appid").distinct()
    best = typed.groupBy("appid").agg(F.min_by(F.struct(*columns), F.col("__order")).alias("__best"))
    return best.select("appid", *[F.col("__best")[c].alias(c) for c in columns])


def catalog_import(game_rows: DataFrame) -> DataFrame:
    """The typed games table: one row per appid, from its first crawl (rows tied
    on crawl time are taken in raw content order)."""
    return catalog_columns(game_rows, GAMES_COLUMNS[1:])


def catalog_duplicates(game_rows: DataFrame) -> DataFrame:
    """Appids crawled more than once, their number of distinct versions and the
    first and last crawl times."""
    content = F.struct(*[F.col(c) for c in RAW_CATALOG_COLUMNS if c != "appid"])
    # A version is a distinct row ignoring crawled_at; NULL equals NULL in a struct.
    per_version = game_rows.groupBy("appid", content.alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.min("crawled_at").alias("lo"), F.max("crawled_at").alias("hi")
    )
    return (
        per_version.groupBy("appid")
        .agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_crawled"), F.max("hi").alias("last_crawled"),
        )
        .where(F.col("rows") > 1)
        .select("appid", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"), "first_crawled", "last_crawled")
    )


def popular_games(games: DataFrame, threshold: int = 0) -> DataFrame:
    return games.where(F.col("popularity").isNotNull() & (F.col("popularity") >= threshold)).select(
        "appid", "popularity"
    )


def catalog_page(games: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """Page ``page`` (from 1) of the catalog in appid order, with the page count.

    Only ``page * size`` rows are ever sorted: the top-k runs per partition
    before one small merge.
    """
    first = (page - 1) * size
    top = games.select("appid", "name", "price").orderBy("appid").limit(page * size)
    ranked = top.withColumn("__pos", F.row_number().over(_global_order("appid")))
    pages = games.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias("total_pages"))
    return (
        ranked.where(F.col("__pos") > first)
        .crossJoin(F.broadcast(pages))
        .select("appid", "name", "price", "total_pages")
    )


def _global_order(*cols):
    from pyspark.sql import Window

    # Only used on inputs already cut to a handful of rows by a limit.
    return Window.orderBy(*cols)


def price_label(price):
    """``Free`` for 0, else the amount with two decimals and a trailing ``$``."""
    return F.when(price.isNull(), F.lit(None).cast("string")).when(price == 0, F.lit("Free")).otherwise(
        F.concat(price.cast("decimal(10,2)").cast("string"), F.lit("$"))
    )


def platform_names(sep: str = ", "):
    return F.concat_ws(
        sep,
        F.when(F.col("platforms_windows"), F.lit("Windows")),
        F.when(F.col("platforms_mac"), F.lit("Mac")),
        F.when(F.col("platforms_linux"), F.lit("Linux")),
    )


def price_change_history(game_rows: DataFrame) -> DataFrame:
    """Per game and parsed price: when the price was first and last crawled and
    how many crawls saw it. Re-crawls of a game show its price changes; the
    grouping is a partial aggregate, so a game crawled very often stays cheap."""
    priced = game_rows.select("appid", "crawled_at", P.parse_price(F.col("price")).alias("price"))
    return priced.groupBy("appid", "price").agg(
        F.min("crawled_at").alias("first_crawled"),
        F.max("crawled_at").alias("last_crawled"),
        F.count(F.lit(1)).cast("bigint").alias("crawls"),
    )


# The first size in a text: a number, then its unit after optional white space.
SIZE = r"(?iU)([0-9]+(?:\.[0-9]+)?)\s*([MGT])B"
GB_PER_UNIT = {"m": 1 / 1024, "g": 1.0, "t": 1024.0}


def required_gb(requirements: Column, name: str) -> Column:
    """The first size that a requirement names, in GB; NULL without that requirement or a size in it."""
    named = F.filter(F.map_entries(requirements), lambda e: F.lower(utrim(e["key"])) == name)
    text = F.get(named, F.lit(0))["value"]
    unit = F.lower(F.regexp_extract(text, SIZE, 2))
    factor = F.when(unit == "m", GB_PER_UNIT["m"]).when(unit == "g", GB_PER_UNIT["g"]).when(unit == "t", GB_PER_UNIT["t"])
    return F.regexp_extract(text, SIZE, 1).try_cast("double") * factor


def hardware_needs(games: DataFrame) -> DataFrame:
    """(appid, minimum_memory_gb, recommended_memory_gb, storage_gb): what each game asks of a computer."""
    return games.select(
        "appid", required_gb(F.col("minimum_req"), "memory").alias("minimum_memory_gb"),
        required_gb(F.col("recommended_req"), "memory").alias("recommended_memory_gb"),
        required_gb(F.col("minimum_req"), "storage").alias("storage_gb"),
    )
