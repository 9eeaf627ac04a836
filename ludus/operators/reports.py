"""Market reports over the typed catalog: price bins, popularity and releases
per year, platform mix, totals and per-genre price quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.functions import parse as P

# Lower edges of the six price bins; the last bin is open-ended.
PRICE_EDGES = [0, 1, 10, 30, 60, 100]
# Display labels of the six price bins, in bin order.
PRICE_LABELS = ["[0,1)", "[1,10)", "[10,30)", "[30,60)", "[60,100)", "[100,inf)"]

# Label of a game that supports no platform.
NO_PLATFORM = "无平台支持"


def price_bin(price, edges=PRICE_EDGES):
    """Index of the bin holding ``price``; NULL for NULL or below the first edge."""
    expr = F.lit(None).cast("int")
    for i in range(len(edges) - 1, -1, -1):
        upper = price < edges[i + 1] if i + 1 < len(edges) else F.lit(True)
        expr = F.when((price >= edges[i]) & upper, F.lit(i)).otherwise(expr)
    return expr


def price_histogram(games: DataFrame, edges=PRICE_EDGES, labels=PRICE_LABELS) -> DataFrame:
    """Count games per price bin. One global partial aggregate computes all bin
    counts at once; every bin appears, empty ones with 0, and the largest and
    smallest bins are flagged."""
    b = price_bin(F.col("price"), edges)
    counts = games.agg(*[F.count_if(b == i).alias(f"b{i}") for i in range(len(edges))])
    cols = [F.col(f"b{i}") for i in range(len(edges))]
    hi, lo = F.greatest(*cols), F.least(*cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("bin"), F.lit(labels[i]).alias("label"), cols[i].cast("bigint").alias("games"),
                (cols[i] == hi).alias("is_max"), (cols[i] == lo).alias("is_min"),
            )
            for i in range(len(edges))
        ]
    )
    return counts.select(F.inline(rows))


def popularity_by_year(games: DataFrame) -> DataFrame:
    year = P.strict_year(F.col("release_text"))
    return (
        games.select(year.alias("year"), F.coalesce("popularity", F.lit(0)).alias("p"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("p").cast("bigint").alias("popularity"))
    )


def release_trend(games: DataFrame) -> DataFrame:
    year = P.loose_year(F.col("release_text"))
    return (
        games.select(year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    )


def platform_combination():
    names = F.concat_ws(
        " + ",
        F.when(F.col("platforms_windows"), F.lit("Windows")),
        F.when(F.col("platforms_mac"), F.lit("Mac")),
        F.when(F.col("platforms_linux"), F.lit("Linux")),
    )
    return F.when(names == "", F.lit(NO_PLATFORM)).otherwise(names)


def percent_half_up(num, den, scale: int = 2):
    """round(100 * num / den, scale), rounding half up exactly on integers."""
    factor = 10 ** scale
    n = num.cast("bigint") * (200 * factor) + den.cast("bigint")
    return (F.floor(n / (den.cast("bigint") * 2)) / factor).cast("double")


def platform_mix(games: DataFrame) -> DataFrame:
    per = games.groupBy(platform_combination().alias("combination")).agg(F.count(F.lit(1)).alias("games"))
    total = games.agg(F.count(F.lit(1)).alias("total"))
    # At most eight combinations: the total is attached as a one-row broadcast.
    return per.crossJoin(F.broadcast(total)).select(
        "combination", F.col("games").cast("bigint"),
        percent_half_up(F.col("games"), F.col("total")).alias("pct"),
    )


def table_totals(games: DataFrame, users: DataFrame) -> DataFrame:
    g = games.agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    u = users.agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return g.crossJoin(u)


def approx_price_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per genre (a game counts once per distinct
    genre). ``percentile_approx`` keeps a mergeable sketch per genre, so a genre
    holding most games is still reduced map-side."""
    tagged = games.where(F.col("price").isNotNull()).select(
        F.explode(F.array_distinct("genres")).alias("genre"), F.col("price").cast("double").alias("price")
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        tagged.groupBy("genre")
        .agg(F.count(F.lit(1)).cast("bigint").alias("games"), q.alias("q"))
        .select("genre", "games", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def genre_market_report(games: DataFrame) -> DataFrame:
    """Per genre and release year: games, free games, exact median of the known
    prices and total popularity. Expects a ``year`` column; games without a genre
    or year are left out."""
    rows = games.where(F.col("year").isNotNull()).select(
        F.explode(F.array_distinct("genres")).alias("genre"), "year", F.col("price").cast("double").alias("price"), "popularity"
    )
    return rows.where(F.col("genre").isNotNull()).groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("price") == 0).alias("free_games"),
        F.median("price").alias("median_price"), F.sum(F.coalesce("popularity", F.lit(0))).cast("bigint").alias("popularity"),
    )
