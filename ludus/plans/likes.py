"""Jobs over the review histories of players."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import likes as L
from ludus.session import configure, fresh_path
from ludus.sources.tables import PLAYER_REVIEWS, read_table, write_version

log = logging.getLogger(__name__)


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, PLAYER_REVIEWS)


def also_liked_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each game the ten games most liked by the same players."""
    return L.also_liked_games(_reviews(spark, base_dir))


def _learned(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(picks, hit rates): both are written, so reading one does not compute the other again."""
    reviews = _reviews(spark, base_dir)
    opinions = write_version(L.latest_opinions(reviews), fresh_path(spark, "latest-opinions"))
    rest, held = L.hold_back(opinions)
    held = write_version(held, fresh_path(spark, "held-back-likes"))
    picks, popular = L.next_game_picks(rest, opinions.select("appid"))
    picks = write_version(picks, fresh_path(spark, "next-game-picks"))
    rates = L.hit_rate(picks, held).withColumn("method", F.lit("learned")).unionByName(
        L.hit_rate(popular, held).withColumn("method", F.lit("most liked")))
    return picks, write_version(rates.select("method", "held_back", "hits", "hit_rate"), fresh_path(spark, "hit-rates"))


def next_game_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten games for every player with a like. Logs how often the picks hold a like that was held back."""
    picks, rates = _learned(spark, base_dir)
    for row in rates.collect():  # two rows
        log.info("next game picks, %s: %d of %d held-back likes found", row["method"], row["hits"], row["held_back"])
    return picks


def next_game_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the learned picks, and the most liked games, hold a like that was held back."""
    return _learned(spark, base_dir)[1]
