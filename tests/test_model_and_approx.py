"""Held-out accuracy of the sentiment model, approximate sketches against
exact answers, and LSH neighbours against exact neighbours."""

import pytest
from pyspark.sql import functions as F

from ludus.operators import model as MD
from ludus.operators import recommend as RC
from ludus.operators import reports as R
from ludus.operators import reviews as RV
from ludus.plans.store import Store


def test_sentiment_model_learns_signal(spark):
    # Made-up reviews for the test: the vote follows the words used.
    good = ["这个游戏非常好玩 画面 精美 推荐", "great fun story amazing", "好玩 推荐 剧情 精彩"]
    bad = ["无聊 卡顿 退款 垃圾", "boring crash refund awful", "卡顿 无聊 失望 差劲"]
    rows = []
    for i in range(600):
        pos = i % 3 != 0
        text = (good if pos else bad)[i % 3] + f" 第{i % 7}关"
        rows.append((str(i), 1, text, False, pos, 0))
    reviews = spark.createDataFrame(rows, "review_id string, appid long, comments string, masked boolean, positive boolean, duration long")
    scored = MD.review_sentiment_model(reviews)
    acc = scored.agg(F.avg((F.col("positive") == F.col("predicted")).cast("double"))).first()[0]
    assert scored.count() > 50 and acc > 0.95


def test_sentiment_model_on_reviews_runs(spark, sf001):
    scored = MD.review_sentiment_model(Store(spark, sf001).reviews)
    row = scored.agg(F.count(F.lit(1)), F.min("probability"), F.max("probability")).first()
    assert row[0] > 0 and 0.0 <= row[1] <= row[2] <= 1.0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approx_reviewers_within_5_percent(spark, request, scale):
    rows = Store(spark, request.getfixturevalue(scale)).review_rows
    approx = {r.appid: r.approx_authors for r in RV.approx_game_reviewers(rows).collect()}
    exact = {
        r.appid: r.n
        for r in rows.where(F.trim(F.col("author_id")) != "").groupBy("appid").agg(F.count_distinct("author_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_price_quantiles_by_position(spark, sf01):
    games = Store(spark, sf01).catalog
    got = {r.genre: r for r in R.approx_price_quantiles(games).collect()}
    prices = {}
    for r in games.where(F.col("price").isNotNull()).select("genres", "price").collect():
        for g in set(r.genres):
            prices.setdefault(g, []).append(float(r.price))
    assert got.keys() == prices.keys()
    import math

    for g, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[g].games == n
        for q, v in ((0.25, got[g].p25), (0.5, got[g].p50), (0.75, got[g].p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, p in enumerate(ps) if p == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_likely_neighbours_are_mostly_the_nearest(spark, sf01):
    profiles = Store(spark, sf01).profiles
    exact = {(r.uid, r.rank): r.similarity for r in RC.nearest_users(profiles).collect()}
    # Blocks of 16 users, so that most pairs never meet.
    approx = {(r.uid, r.rank): r.similarity for r in RC.approx_nearest_users(profiles, block_bits=4).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k] <= exact[k] for k in exact)
    print("recall", sum(approx[k] == exact[k] for k in exact) / len(exact))
    assert sum(approx[k] == exact[k] for k in exact) >= 0.5 * len(exact)
