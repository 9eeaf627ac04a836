"""Jobs that write new versions of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludus.operators import maintenance as M
from ludus.operators import reviews as RV
from ludus.plans.store import Store
from ludus.session import fresh_path
from ludus.sources import tables as T
from ludus.sources.tables import write_version


def catalog_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed games table (one row per appid) and return it."""
    return write_version(Store(spark, base_dir).catalog, fresh_path(spark, "catalog_import/games"))


def review_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed reviews table and its rejected rows; return the table."""
    s = Store(spark, base_dir)
    all_rows = write_version(s.reviews_with_rejects, fresh_path(spark, "review_import/all"))
    write_version(RV.rejected(all_rows), fresh_path(spark, "review_import/rejects"))
    return write_version(RV.accepted(all_rows), fresh_path(spark, "review_import/reviews"))


def insert_users(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    users, rejects = M.insert_users(s.users, s.raw(T.SIGNUPS))
    written = write_version(users, fresh_path(spark, "insert_users/site_users"))
    write_version(rejects, fresh_path(spark, "insert_users/rejects"))
    return written


def update_users(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    users, rejects = M.update_users(s.users, s.raw(T.PROFILE_EDITS))
    written = write_version(users, fresh_path(spark, "update_users/site_users"))
    write_version(rejects, fresh_path(spark, "update_users/rejects"))
    return written


def replace_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    prefs, rejects = M.replace_preferences(s.preferences, s.raw(T.PREFERENCE_SUBMISSIONS), s.vocabulary)
    written = write_version(prefs, fresh_path(spark, "replace_preferences/user_preferences"))
    write_version(rejects, fresh_path(spark, "replace_preferences/rejects"))
    return written


def audit_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Store(spark, base_dir)
    return M.audit_tables(s.catalog_of("name"), s.reviews, s.users, s.preferences)


def table_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed catalog as a table and scan chosen columns back."""
    path = fresh_path(spark, "table_roundtrip/games")
    Store(spark, base_dir).catalog.write.parquet(path)
    return spark.read.parquet(path).select("appid", "name", "price", "genres")


def review_import_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawled reviews the import rejects, with reason bad_playtime or unknown_game."""
    return RV.rejected(Store(spark, base_dir).reviews_with_rejects)


def signup_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-ups that would not become users, with reason blank_field or mail_in_use."""
    s = Store(spark, base_dir)
    return M.insert_users(s.users, s.raw(T.SIGNUPS))[1]


def profile_edit_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted profile edits that are rejected: unknown_user, blank_field or mail_clash."""
    s = Store(spark, base_dir)
    return M.update_users(s.users, s.raw(T.PROFILE_EDITS))[1]


def submission_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preference submissions rejected whole for naming an unknown facet."""
    s = Store(spark, base_dir)
    return M.replace_preferences(s.preferences, s.raw(T.PREFERENCE_SUBMISSIONS), s.vocabulary)[1]
