"""User jobs: completeness scores, taste profiles and label translation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.functions.text import is_blank

# Preference facets a user can set.
FACETS = ["genre", "category", "platform", "price"]
DEFAULT_PRICE_TIER = "medium"


def profile_completeness(users: DataFrame) -> DataFrame:
    age_pts = F.when(F.col("age") > 0, 50).otherwise(0)
    gender_pts = F.when(~is_blank(F.col("gender")), 50).otherwise(0)
    return users.select("uid", (age_pts + gender_pts).cast("int").alias("pct"))


def preference_completeness(users: DataFrame, preferences: DataFrame) -> DataFrame:
    """25 points per distinct facet set; users without rows score 0."""
    facets = preferences.where(F.col("prefer").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("prefer").alias("f")
    )
    return users.select("uid").join(facets, users["uid"] == facets["user_id"], "left").select(
        "uid", (F.coalesce(F.col("f"), F.lit(0)) * 25).cast("int").alias("pct")
    )


def user_dashboard(users: DataFrame, preferences: DataFrame, totals: DataFrame) -> DataFrame:
    pref = preference_completeness(users, preferences).withColumnRenamed("pct", "pref_score")
    prof = profile_completeness(users).withColumnRenamed("pct", "profile_score")
    # totals is a single row of two counts.
    return pref.join(prof, "uid").crossJoin(F.broadcast(totals)).select(
        "uid", "pref_score", "profile_score",
        F.col("games").alias("game_count"), F.col("users").alias("user_count"),
    )


def user_profiles(preferences: DataFrame) -> DataFrame:
    """One taste profile per user with preference rows: sorted distinct genres,
    categories and platforms, and the price tier of the highest ``p_id`` price
    row (``medium`` when there is none or it holds no value)."""

    def facet_list(name):
        return F.array_sort(F.collect_set(F.when(F.col("prefer") == name, F.col("value"))))

    price_row = F.when((F.col("prefer") == "price"), F.struct("p_id", "value"))
    return preferences.groupBy(F.col("user_id").alias("uid")).agg(
        facet_list("genre").alias("genres"),
        facet_list("category").alias("categories"),
        facet_list("platform").alias("platforms"),
        F.coalesce(F.max(price_row)["value"], F.lit(DEFAULT_PRICE_TIER)).alias("price_tier"),
    )


def _vocabulary(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select("facet", "label", "value").distinct()


def canonicalize_labels(submissions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per submitted label with its stored value (the label itself when
    the vocabulary has no entry for that facet)."""
    entries = submissions.select("seq", "user_id", F.posexplode("selections").alias("slot0", "entry"))
    labels = entries.select(
        "seq", "user_id", (F.col("slot0") + 1).cast("int").alias("slot"),
        F.col("entry.facet").alias("facet"), F.posexplode("entry.labels").alias("pos0", "label"),
    )
    vocab = _vocabulary(vocabulary).groupBy("facet", "label").agg(F.min("value").alias("mapped"))
    return labels.join(vocab, ["facet", "label"], "left").select(
        "seq", "user_id", "slot", "facet", (F.col("pos0") + 1).cast("int").alias("position"),
        "label", F.coalesce("mapped", "label").alias("value"),
    )


def localize_labels(preferences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each stored preference with its display label (the value itself when
    unknown; the smallest label when several match)."""
    vocab = (
        _vocabulary(vocabulary)
        .groupBy(F.col("facet").alias("prefer"), "value")
        .agg(F.min("label").alias("shown"))
    )
    return preferences.join(vocab, ["prefer", "value"], "left").select(
        "p_id", "user_id", "prefer", "value", F.coalesce("shown", "value").alias("label")
    )
