"""The recommender's pruned Spark plan against a plain nested-loop model."""

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ludus.operators import recommend as RC
from ludus.plans.store import Store


def _inputs(spark, data):
    s = Store(spark, data)
    profiles = {r.uid: r.asDict() for r in s.profiles.collect()}
    games = [
        r.asDict()
        for r in s.catalog.select(
            "appid", "genres", "categories", "platforms_windows", "platforms_mac", "platforms_linux", "price",
            "popularity",
        ).collect()
    ]
    for g in games:
        g["price"] = float(g["price"]) if g["price"] is not None else None
    return s, profiles, games


@pytest.fixture(scope="module", params=["sf001", "odd"])
def setup(spark, request):
    return _inputs(spark, request.getfixturevalue(request.param))


def test_content_scores(setup):
    s, profiles, games = setup
    got = {
        (r.uid, r.appid): (r.genre_score, r.category_score, r.platform_score, r.price_score, r.total_score)
        for r in RC.content_scores(s.profiles, s.catalog).collect()
    }
    expected = {}
    for u, p in profiles.items():
        for g in games:
            parts = brute.score(p, g)
            if sum(parts) > 0:
                expected[(u, g["appid"])] = parts + (sum(parts),)
    assert got == expected


def test_similarity_symmetric_and_exact(setup):
    s, profiles, _ = setup
    got = {(r.uid, r.other_uid): r.similarity for r in RC.user_similarity(s.profiles).collect()}
    expected = {
        (u, v): float(brute.similarity(p, q))
        for u, p in profiles.items()
        for v, q in profiles.items()
        if u != v and brute.similarity(p, q) > 0
    }
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)
    assert all(got[(u, v)] == got[(v, u)] and 0 < got[(u, v)] <= 3 for (u, v) in got)


def test_nearest_users(setup):
    s, profiles, _ = setup
    got = {}
    for r in RC.nearest_users(s.profiles).collect():
        got.setdefault(r.uid, []).append((r.rank, r.other_uid))
    for u in profiles:
        assert [v for _, v in sorted(got.get(u, []))] == [v for _, v in brute.nearest(u, profiles)]


def _picks(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.uid, []).append((r.position, r.appid, r.source))
    return {u: [(a, src) for _, a, src in sorted(v)] for u, v in out.items()}


def test_recommend(setup):
    s, profiles, games = setup
    got = _picks(RC.recommend(s.profiles, s.catalog))
    expected = brute.recommend(profiles, games)
    assert got == {u: v for u, v in expected.items() if v}
    for picks in got.values():
        assert len(picks) <= 13 and len({a for a, _ in picks}) == len(picks)


def test_recommend_refresh_excludes_previous(setup):
    s, profiles, games = setup
    prev_df = RC.previous_picks(s.users)
    prev = {r.uid: r.prev for r in prev_df.collect()}
    got = _picks(RC.recommend(s.profiles, s.catalog, prev_df))
    assert got == {u: v for u, v in brute.recommend(profiles, games, prev).items() if v}
    for u, picks in got.items():
        assert not {a for a, _ in picks} & set(prev.get(u) or [])


def test_previous_picks_tokens(spark):
    # Made-up stored pick lists for the test, with a junk token and a padded id.
    users = spark.createDataFrame([(1, "30,10,30,x,20"), (2, None), (3, ""), (4, " 5,6")], "uid long, recommend_games string")
    got = {r.uid: r.prev for r in RC.previous_picks(users).collect()}
    assert got == {1: [30, 10, 20], 2: [], 3: [], 4: [6]}


def test_salted_join_matches_plain_join(spark):
    from ludus.operators.salting import salted_join

    # Made-up rows for the test, with one key holding most rows on both sides.
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 5}") for i in range(60)], "lid long, k string")
    right = spark.createDataFrame([(j, "hot" if j % 2 else f"k{j % 5}") for j in range(40)], "rid long, k string")
    plain = sorted(tuple(r) for r in left.join(right, "k").select("lid", "rid").collect())
    for buckets in (1, 3, 8):
        salted = sorted(tuple(r) for r in salted_join(left, right, ["k"], "rid", buckets).select("lid", "rid").collect())
        assert salted == plain


def _tagged(spark, n, start=0):
    """Made-up rows with ids, and tags that repeat in varying combinations."""
    tags = [F.when(F.col("id") % k > 0, F.array(F.col("id") % k, F.col("id") % 3 + 10)).otherwise(F.array().cast("array<bigint>")).alias(name)
            for k, name in ((4, "genre"), (5, "category"), (7, "platform"), (2, "price"))]
    return spark.range(start, start + n).select("id", *tags, F.lit(3).alias("k"))
