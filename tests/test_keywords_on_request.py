"""Keywords of chosen games and keywords without a lexicon."""

from collections import Counter
from math import isclose, log

from pyspark.sql import functions as F

from ludus.operators import keywords as K
from ludus.operators import reviews as RV
from ludus.plans import reviews as PV


def test_chosen_game_has_the_weights_of_the_full_job(spark, sf001):
    full = PV.sentiment_keywords(spark, sf001)
    appid = full.groupBy("appid").count().orderBy(F.desc("count"), "appid").first().appid
    want = {(r.positive, r.term): r.weight for r in full.where(F.col("appid") == appid).collect()}
    got = PV.game_keywords(spark, sf001, [appid, appid, -1]).collect()
    assert len(got) == sum(min(200, n) for n in Counter(p for p, _ in want).values())
    assert all(r.appid == appid and isclose(r.weight, want[r.positive, r.term]) for r in got)


def test_weights_without_a_lexicon(spark):
    # Made-up reviews: one masked, one without terms.
    rows = [("a", 1, "Good good game", False, True, 100), ("b", 1, "game", False, True, 0),
            ("c", 2, "bad game", True, False, 0), ("d", 2, "!", False, False, 0)]
    reviews = spark.createDataFrame(rows, "review_id string, appid long, comments string, masked boolean, positive boolean, duration long")
    terms = K.all_review_terms(reviews)
    got = K.sentiment_keywords(K.review_keywords(K.with_rarity(terms, K.term_rarity(terms, reviews)))).collect()
    good, game = log(4 / 2) + 1, log(4 / 3) + 1
    want = {"good": 2 / 3 * good * 2, "game": 1 / 3 * game * 2 + game}
    assert {r.term for r in got} == set(want)
    assert all(isclose(r.weight, want[r.term]) for r in got)


def test_reviews_of_a_dominant_game(spark):
    # Made-up reviews: nearly all belong to game 1; game 3 is unknown.
    rows = spark.range(2000).select(
        F.when(F.col("id") % 100 == 0, 2).when(F.col("id") % 100 == 1, 3).otherwise(1).cast("long").alias("appid"),
        F.concat(F.lit("r"), "id").alias("review_id"), F.lit("a fine game to play").alias("review_text"),
        F.lit("True").alias("is_recommended"), F.lit("5").alias("playtime_forever"),
        F.timestamp_seconds("id").alias("crawled_at"),
    )
    games = spark.createDataFrame([(1,), (1,), (2,)], "appid long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        typed = RV.review_import_with_rejects(rows, games)
        got = {tuple(r) for r in typed.groupBy("appid", "reject_reason").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {(1, None, 1960), (2, None, 20), (3, RV.UNKNOWN_GAME, 20)}
