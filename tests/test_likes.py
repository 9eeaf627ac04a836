"""Games liked together and next picks against plain-Python models."""

import collections
import datetime as dt
import random
import re
from fractions import Fraction

import duckdb
from pyspark.sql import functions as F

from ludus.operators import likes as L
from ludus.plans import likes as PL

REVIEWS = "review_id long, player_id long, appid long, posted_at timestamp, voted_up boolean"


def _opinions(rows):
    latest = {}
    for review_id, player, game, at, up in rows:
        latest[player, game] = max(latest.get((player, game), ((dt.datetime.min, 0), False)), ((at, review_id), bool(up)))
    return latest


def _also_liked(rows):
    fans = collections.defaultdict(set)
    for (player, game), (_, up) in _opinions(rows).items():
        if up:
            fans[game].add(player)
    out = set()
    for a in fans:
        near = [(-Fraction(len(fans[a] & fans[b]), len(fans[a] | fans[b])), -len(fans[a] & fans[b]), b)
                for b in fans if b != a and fans[a] & fans[b]]
        out |= {(a, rank, b, -shared, float(-part)) for rank, (part, shared, b) in enumerate(sorted(near)[:10], 1)}
    return out


def _rows(data_dir):
    return duckdb.sql(f"select review_id, player_id, appid, posted_at, voted_up from '{data_dir}/player_reviews.parquet'").fetchall()


def test_also_liked_equals_brute_force(spark, sf01, odd):
    for data in (sf01, odd):
        got = {tuple(r) for r in PL.also_liked_games(spark, data).collect()}
        assert got == _also_liked([r[:3] + (r[3].replace(tzinfo=None), r[4]) for r in _rows(data)])


def test_a_game_that_most_players_like(spark):
    # Made-up players who all like game 1, each with changing opinions on few others.
    rng, day = random.Random(2), dt.datetime(2024, 1, 1)
    rows = [(i, i, 1, day, True) for i in range(120)]
    rows += [(200 + i, rng.randrange(120), rng.randint(1, 25), day + dt.timedelta(days=rng.randint(0, 3)), rng.choice([True, True, False, None]))
             for i in range(600)]
    assert {tuple(r) for r in L.also_liked_games(spark.createDataFrame(rows, REVIEWS)).collect()} == _also_liked(rows)


def test_next_picks_keep_their_promises(spark, sf01):
    rows = _rows(sf01)
    opinions = _opinions([r[:3] + (r[3].replace(tzinfo=None), r[4]) for r in rows])
    likes, known = collections.defaultdict(list), collections.defaultdict(set)
    for (player, game), (at, up) in opinions.items():
        known[player].add(game)
        if up:
            likes[player].append((at, game))
    held = {p: max(games)[1] for p, games in likes.items() if len(games) >= 5}
    picks = collections.defaultdict(list)
    for r in PL.next_game_picks(spark, sf01).orderBy("player_id", "rank").collect():
        picks[r["player_id"]].append((r["rank"], r["appid"], r["score"]))
    games = {game for _, game in opinions}
    assert picks.keys() == likes.keys()
    for player, rows in picks.items():
        allowed = games - known[player] | {held.get(player)} - {None}
        assert [rank for rank, _, _ in rows] == list(range(1, min(10, len(allowed)) + 1))
        assert len({game for _, game, _ in rows} & allowed) == len(rows)
        assert [score for *_, score in rows] == sorted((score for *_, score in rows), reverse=True)
    hits = sum(held[p] in {game for _, game, _ in picks[p]} for p in held)
    rates = {r["method"]: r for r in PL.next_game_hit_rates(spark, sf01).collect()}
    assert rates["learned"]["hits"] == hits and rates["learned"]["held_back"] == len(held)
    # The baseline by its definition: the most liked of the allowed games.
    fans = collections.Counter(g for p, games in likes.items() for _, g in games if held.get(p) != g)
    ranked = sorted(games, key=lambda g: (-fans[g], g))
    base = sum(held[p] in [g for g in ranked if g not in known[p] or g == held[p]][:10] for p in held)
    assert rates["most liked"]["hits"] == base and hits >= 2 * base


def test_without_reviews(spark):
    empty = spark.createDataFrame([], REVIEWS)
    assert L.also_liked_games(empty).count() == 0
    rest, held = L.hold_back(L.latest_opinions(empty))
    assert L.next_game_picks(rest, empty.select("appid"))[0].count() == held.count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_known_and_copied_games_are_not_broadcast(spark):
    rows = spark.range(30).select(F.col("id").alias("player_id"), F.col("id").alias("appid"), F.col("id").alias("place"))
    plan = _plan(L.most_liked_picks(rows.select("player_id"), rows.select("player_id", "appid"), rows.select("appid", "place")))
    assert re.search(r"SortMergeJoin \[place.*Inner", plan) and re.search(r"SortMergeJoin \[player_id.*LeftAnti", plan)


def test_picks_are_not_broadcast_to_count_hits(spark):
    pairs = spark.range(30).select(F.col("id").alias("player_id"), F.col("id").alias("appid"))
    rates = L.hit_rate(pairs.where("appid < 15"), pairs)
    assert "Broadcast" not in _plan(rates)
    assert [tuple(r) for r in rates.collect()] == [(30, 15, 0.5)]
