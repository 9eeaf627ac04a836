"""Access to the stored tables of the store, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names as they are stored.
GAME_ROWS = "game_rows"
APP_DETAILS = "app_details"
APP_LISTS = "app_lists"
REVIEW_ROWS = "review_rows"
REVIEW_PAGES = "review_pages"
SITE_USERS = "site_users"
USER_PREFERENCES = "user_preferences"
PREFERENCE_SUBMISSIONS = "preference_submissions"
PROFILE_EDITS = "profile_edits"
SIGNUPS = "signups"
LABEL_VOCABULARY = "label_vocabulary"
TERM_LEXICON = "term_lexicon"
PLAYER_REVIEWS = "player_reviews"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the session has cores,
    so that expensive per-row parsing runs on every core. Tables already in
    many splits (any large table) are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write one table version to a new location and return it read back.

    Reading back cuts the lineage, so later steps never recompute the inputs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
