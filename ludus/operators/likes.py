"""What players like together: similar games, and the games each player would like next.

A player likes a game when the player's latest review of it is positive. How often two games are
liked by the same player is counted exactly. Pairs are counted where they are made, before any
shuffle, so a game that a third of all players like adds one small row for each task and
other game. Lists of the best are also cut before the shuffle that ranks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.operators.numbering import consecutive_index
from ludus.operators.salting import salted_join
from ludus.session import fresh_path
from ludus.sources.tables import write_version

ALSO_LIKED = 10
NEXT_PICKS = 10
# A player's last like is held back if there are at least so many.
LIKES_TO_HOLD_BACK = 5
# Games that speak for a game: its most related ones.
RELATED = 50
# Likes added to both games when their relation is scored, so that a few chance likes weigh little.
PRIOR_LIKES, PRIOR_OTHER_LIKES = 5, 20
# Scores are added as whole numbers, so their order cannot change a sum.
SCALE = 10**9


def latest_opinions(reviews: DataFrame) -> DataFrame:
    """(player_id, appid, liked, at): one row for each player and game, by the latest review
    (posted_at, then review_id). ``at`` orders a player's opinions."""
    return reviews.groupBy("player_id", "appid").agg(
        F.max(F.struct("posted_at", "review_id", F.coalesce("voted_up", F.lit(False)).alias("liked"))).alias("r")
    ).select("player_id", "appid", "r.liked", F.struct("r.posted_at", "r.review_id").alias("at"))


def liked_together(likes: DataFrame) -> DataFrame:
    """(appid, other_appid, shared, likes, other_likes) for every ordered pair of games with a common player.

    ``likes`` has distinct (player_id, appid). A player with very many likes is dealt over several tasks."""
    spark = likes.sparkSession
    likes = write_version(likes.select("player_id", "appid"), fresh_path(spark, "likes"))
    others = likes.select("player_id", F.col("appid").alias("other_appid"))
    pairs = write_version(
        salted_join(likes, others, ["player_id"], "other_appid", both_large=True).where(F.col("appid") < F.col("other_appid"))
        .groupBy("appid", "other_appid").agg(F.count(F.lit(1)).alias("shared")),
        fresh_path(spark, "liked-pairs"),
    )
    both = pairs.unionByName(pairs.select(F.col("other_appid").alias("appid"), F.col("appid").alias("other_appid"), "shared"))
    totals = likes.groupBy("appid").agg(F.count(F.lit(1)).alias("likes"))
    return both.join(totals, "appid").join(totals.select(F.col("appid").alias("other_appid"), F.col("likes").alias("other_likes")), "other_appid")


def _best(df: DataFrame, key: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each key, with their rank."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def also_liked_games(reviews: DataFrame, n: int = ALSO_LIKED) -> DataFrame:
    """(appid, rank, other_appid, shared_players, similarity): for each game the ``n`` games most liked by the
    same players. ``similarity`` is the share of players who like both among those who like either."""
    pairs = liked_together(latest_opinions(reviews).where("liked"))
    similarity = F.col("shared") / (F.col("likes") + F.col("other_likes") - F.col("shared"))
    ranked = _best(pairs.withColumn("similarity", similarity), "appid", n, F.desc("similarity"), F.desc("shared"), F.col("other_appid"))
    return ranked.select("appid", "rank", "other_appid", F.col("shared").alias("shared_players"), "similarity")


def hold_back(opinions: DataFrame, least: int = LIKES_TO_HOLD_BACK) -> tuple[DataFrame, DataFrame]:
    """(rest, held): the latest like of every player with at least ``least`` likes, and all other opinions."""
    last = opinions.where("liked").groupBy("player_id").agg(
        F.max(F.struct("at", "appid"))["appid"].alias("held"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    marked = opinions.join(last.select("player_id", "held"), "player_id", "left")
    is_held = F.coalesce(F.col("appid") == F.col("held"), F.lit(False))
    return marked.where(~is_held).drop("held"), marked.where(is_held).select("player_id", "appid")


def most_liked_picks(players: DataFrame, known: DataFrame, games: DataFrame, n: int = NEXT_PICKS) -> DataFrame:
    """(player_id, rank, appid): for each player the ``n`` most liked games not in ``known`` (player_id, appid).

    ``games`` has appid and place, its place by likes. A player who knows m games needs only the first m + n."""
    reach = players.join(known.groupBy("player_id").agg(F.count(F.lit(1)).alias("m")), "player_id", "left")
    offered = reach.select("player_id", F.explode(F.sequence(F.lit(1), F.coalesce("m", F.lit(0)) + n)).alias("place"))
    # Every player asks for the first places, so the players are spread and the games copied.
    allowed = salted_join(games, offered.withColumn("place", F.col("place").cast("bigint")), ["place"], "player_id", both_large=True).join(
        known.hint("merge"), ["player_id", "appid"], "left_anti")
    return _best(allowed, "player_id", n, F.col("place")).select("player_id", "rank", "appid")


def next_game_picks(rest: DataFrame, all_games: DataFrame, n: int = NEXT_PICKS) -> tuple[DataFrame, DataFrame]:
    """(picks, most liked): two tables of ``n`` picks for every player with a like.

    ``rest`` are the opinions to learn from, ``all_games`` (appid) the games that can be picked. A game
    scores by its relation to each game that the player likes: their common players, over the root of the
    product of both games' likes. Where fewer than ``n`` games score, the most liked ones follow with 0."""
    spark = rest.sparkSession
    rest = write_version(rest, fresh_path(spark, "opinions"))
    likes, known = rest.where("liked").select("player_id", "appid"), rest.select("player_id", "appid")
    relation = F.col("shared") / F.sqrt((F.col("likes") + PRIOR_LIKES) * (F.col("other_likes") + PRIOR_OTHER_LIKES))
    related = write_version(
        _best(liked_together(likes).withColumn("points", F.round(relation * SCALE).cast("long")), "appid", RELATED,
              F.desc("points"), F.col("other_appid")).select("appid", "other_appid", "points"),
        fresh_path(spark, "related-games"),
    )
    counted = all_games.distinct().join(likes.groupBy("appid").agg(F.count(F.lit(1)).alias("likes")), "appid", "left")
    games = write_version(
        consecutive_index(counted.select("appid", (-F.coalesce("likes", F.lit(0))).alias("order")), ["order", "appid"], "place")
        .select("appid", "place"),
        fresh_path(spark, "games-by-likes"),
    )
    popular = write_version(most_liked_picks(likes.select("player_id").distinct(), known, games, n), fresh_path(spark, "most-liked"))
    scored = (
        salted_join(related, likes, ["appid"], "player_id", both_large=True).groupBy("player_id", F.col("other_appid").alias("appid"))
        .agg(F.sum("points").alias("points")).join(known.hint("merge"), ["player_id", "appid"], "left_anti")
        .select("player_id", "appid", "points", F.lit(0).alias("after"))
    )
    both = _best(scored, "player_id", n, F.desc("points"), F.col("appid")).drop("rank").unionByName(
        popular.select("player_id", "appid", F.lit(0).cast("long").alias("points"), F.col("rank").alias("after")))
    merged = both.groupBy("player_id", "appid").agg(F.max("points").alias("points"), F.min("after").alias("after"))
    picks = _best(merged, "player_id", n, F.desc("points"), F.col("after"), F.col("appid"))
    return picks.select("player_id", "rank", "appid", (F.col("points") / SCALE).alias("score")), popular


def hit_rate(picks: DataFrame, held: DataFrame) -> DataFrame:
    """(held_back, hits, hit_rate): how many of the held-back likes are among their player's picks."""
    hits = held.join(picks.select("player_id", "appid", F.lit(1).alias("hit")).hint("merge"), ["player_id", "appid"], "left")
    return hits.agg(F.count(F.lit(1)).alias("held_back"), F.count("hit").alias("hits")).withColumn(
        "hit_rate", F.try_divide("hits", "held_back"))
