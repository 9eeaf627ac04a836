"""The recommender: preference scores, taste similarity and the three pick lists.

A score depends on the tags that a profile and a game share, and a similarity on those that two
users share. Both are computed for blocks of rows at a time (see ``matching``), and only each
profile's best rows leave a task, so pairs are never shuffled. Equal profiles share one list.

A refresh excludes a user's previous picks before every limit. Each list is therefore cut at
as many more games as it can lose: the longest previous list of the users who read it, which
are those with that profile and those who have them as neighbours.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.operators.matching import likely_matches, scoring_pairs, tag_hashes, top_matches
from ludus.session import fresh_path
from ludus.sources.tables import write_version

# Points for each shared tag of a kind.
SCORE_WEIGHTS = {"genre": 2, "category": 2, "platform": 3, "price": 2}
TASTE_FACETS = ("genre", "category", "platform")
PLATFORMS = ("platforms_windows", "platforms_mac", "platforms_linux")

CONTENT_PICKS = 7
NEIGHBOURS = 3
NEIGHBOUR_TOP = 10
NEIGHBOUR_PICKS = 3
POPULAR_POOL = 50
POPULAR_PICKS = 3
DEFAULT_SEED = 42


def _not_null(x: Column) -> Column:
    return x.isNotNull()


def price_tiers(price: Column) -> Column:
    """The tiers a price fits: ``free`` at 0, ``low`` up to 5, ``medium`` above 5 up
    to 15, ``high`` above 15. A NULL price fits none."""
    return F.array_compact(F.array(
        F.when(price == 0, "free"),
        F.when(price <= 5, "low").when(price <= 15, "medium").when(price > 15, "high"),
    ))


def game_tags(games: DataFrame) -> DataFrame:
    """(id, genre, category, platform, price): what each game has to offer, as hashed tags."""
    return games.select(
        F.col("appid").alias("id"), tag_hashes(F.col("genres")).alias("genre"), tag_hashes(F.col("categories")).alias("category"),
        tag_hashes(F.array_compact(F.array(*[F.when(F.col(p), p) for p in PLATFORMS]))).alias("platform"),
        tag_hashes(price_tiers(F.col("price"))).alias("price"),
    )


def profile_tags(profiles: DataFrame) -> DataFrame:
    """(uid, genre, category, platform, price): what each user prefers, as hashed tags."""
    return profiles.select(
        "uid", tag_hashes(F.col("genres")).alias("genre"), tag_hashes(F.col("categories")).alias("category"),
        tag_hashes(F.col("platforms")).alias("platform"), tag_hashes(F.array("price_tier")).alias("price"),
    )


def _points(kind: str, shared: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return SCORE_WEIGHTS[kind] * shared, np.ones((1, 1), int)


def _similarity(facet: str, shared: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Jaccard index of a facet; the similarity is the sum over all facets."""
    return shared, np.where(shared > 0, left_sizes[:, None] + right_sizes - shared, 1)


def _written(df: DataFrame, name: str) -> DataFrame:
    return write_version(df, fresh_path(df.sparkSession, name))


def content_scores(profiles: DataFrame, games: DataFrame, kinds=tuple(SCORE_WEIGHTS)) -> DataFrame:
    """Every (profiled user, game) pair with a positive score, with its parts."""
    users = _written(profile_tags(profiles).withColumnRenamed("uid", "id"), "profile-tags")
    pairs = scoring_pairs(users, _written(game_tags(games), "game-tags"), kinds, _points)
    parts = [(F.col(k) * SCORE_WEIGHTS[k] if k in kinds else F.lit(0)).cast("int").alias(f"{k}_score") for k in SCORE_WEIGHTS]
    return pairs.select(F.col("left_id").alias("uid"), F.col("right_id").alias("appid"), *parts,
                        F.col("score").cast("int").alias("total_score"))


def kind_scores(profiles: DataFrame, games: DataFrame, kind: str) -> DataFrame:
    """(uid, appid, score) for one feature kind, positive scores only."""
    return content_scores(profiles, games, (kind,)).select("uid", "appid", F.col(f"{kind}_score").alias("score"))


def _shared_lists(rows: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """(lists, members): one row for each distinct combination of the columns, whose id is the
    smallest uid that holds it, and (id, uid) for all users. Grouping is a partial aggregate, so
    a combination that a third of all users hold is reduced before the shuffle."""
    lists = rows.groupBy(*columns).agg(F.min("uid").alias("id"), F.max("k").alias("k"))
    return lists, rows.join(lists.drop("k"), columns).select("id", "uid")


def user_top_lists(profiles: DataFrame, games: DataFrame, k: int, extra: DataFrame | None = None) -> DataFrame:
    """(uid, top): each profiled user's ``k`` best games as an array of struct(score, appid), best first,
    ties to the lower appid. Games that score 0 qualify. ``extra`` (uid, extra) makes some lists longer."""
    rows = profile_tags(profiles)
    if extra is not None:
        rows = rows.join(extra, "uid", "left").withColumn("k", (F.lit(k) + F.coalesce("extra", F.lit(0))).cast("int"))
    else:
        rows = rows.withColumn("k", F.lit(k))
    lists, members = _shared_lists(_written(rows, "profile-tags"), list(SCORE_WEIGHTS))
    tops = top_matches(_written(lists, "profile-lists"), _written(game_tags(games), "game-tags"), list(SCORE_WEIGHTS), _points)
    best = F.transform("top", lambda e: F.struct((-e["loss"]).cast("int").alias("score"), e["id"].alias("appid")))
    return members.join(tops.select("id", best.alias("top")), "id").select("uid", "top")


def _exclude(top: Column, previous: Column) -> Column:
    return F.filter(top, lambda e: ~F.coalesce(F.array_contains(previous, e["appid"]), F.lit(False)))


def longest_exclusions(previous: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """(uid, extra): how many games a user's list can lose to the previous picks of those who read it, the
    user and, with ``near``, the users who have this user as a neighbour."""
    own = previous.select("uid", F.size("prev").alias("extra")).where("extra > 0")
    if near is None:
        return own
    others = near.join(own, "uid").select(F.col("other_uid").alias("uid"), "extra")
    return own.unionByName(others).groupBy("uid").agg(F.max("extra").alias("extra"))


def content_picks(profiles: DataFrame, games: DataFrame, previous: DataFrame | None = None,
                  n: int = CONTENT_PICKS, tops: DataFrame | None = None) -> DataFrame:
    """(uid, rank, appid, total_score): the ``n`` best games of each profiled user,
    after removing the user's previous picks when ``previous`` is given."""
    if tops is None:
        tops = user_top_lists(profiles, games, n, None if previous is None else longest_exclusions(previous))
    if previous is not None:
        tops = tops.join(previous, "uid", "left").select(
            "uid", _exclude(F.col("top"), F.coalesce(F.col("prev"), F.array().cast("array<bigint>"))).alias("top")
        )
    return tops.select("uid", F.posexplode(F.slice("top", 1, n)).alias("r0", "e")).select(
        "uid", (F.col("r0") + 1).cast("int").alias("rank"), F.col("e.appid").alias("appid"),
        F.col("e.score").cast("int").alias("total_score"),
    )


# ---------------------------------------------------------------------------
# Taste similarity
# ---------------------------------------------------------------------------


def user_similarity(profiles: DataFrame) -> DataFrame:
    """(uid, other_uid, similarity) for every ordered pair of different users with
    positive similarity."""
    users = _written(profile_tags(profiles).select(F.col("uid").alias("id"), *TASTE_FACETS), "taste-tags")
    return scoring_pairs(users, users, TASTE_FACETS, _similarity).where("left_id != right_id").select(
        F.col("left_id").alias("uid"), F.col("right_id").alias("other_uid"), F.col("score").alias("similarity"))


def _candidates(profiles: DataFrame, n: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tastes, members, users who can be a neighbour): users of one taste tie, so only the
    lowest uids of each can be among the nearest."""
    rows = _written(profile_tags(profiles).select("uid", *TASTE_FACETS, F.lit(n + 1).alias("k")), "taste-tags")
    tastes, members = _shared_lists(rows, list(TASTE_FACETS))
    tastes, members = _written(tastes, "tastes"), _written(members, "taste-members")
    # A user may meet itself in its own list, so each holds one more.
    lowest = members.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("uid"))).where(F.col("r") <= n + 1)
    return tastes, members, lowest.select("id", "uid")


def _neighbours(members: DataFrame, tops: DataFrame, n: int) -> DataFrame:
    """(uid, rank, other_uid, similarity) from the lists of the tastes."""
    others = members.join(tops, "id").select("uid", F.filter("top", lambda e: e["id"] != F.col("uid")).alias("top"))
    return others.select("uid", F.posexplode(F.slice("top", 1, n)).alias("r0", "e")).select(
        "uid", (F.col("r0") + 1).cast("int").alias("rank"), F.col("e.id").alias("other_uid"), (0.0 - F.col("e.loss")).alias("similarity"))


def nearest_users(profiles: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """(uid, rank, other_uid, similarity): the ``n`` most similar other users,
    ties to the lower uid; users with similarity 0 qualify."""
    tastes, members, lowest = _candidates(profiles, n)
    users = lowest.join(tastes, "id").select(F.col("uid").alias("id"), *TASTE_FACETS)
    return _neighbours(members, top_matches(tastes, _written(users, "neighbour-tags"), TASTE_FACETS, _similarity), n)


def approx_nearest_users(profiles: DataFrame, n: int = NEIGHBOURS, rounds: int = 12, block_bits: int = 8) -> DataFrame:
    """As ``nearest_users``, for user bases too large to compare everyone: only users whose tastes fall
    into one block in some round are compared."""
    tastes, members, lowest = _candidates(profiles, n)
    users = lowest.join(tastes, "id").select(F.col("id").alias("left_id"), F.col("uid").alias("id"), *TASTE_FACETS)
    return _neighbours(members, likely_matches(tastes, users, TASTE_FACETS, _similarity, rounds, block_bits), n)


# ---------------------------------------------------------------------------
# Neighbour and popular picks, and the merged recommendation
# ---------------------------------------------------------------------------


def neighbour_pool(nearest: DataFrame, profiles: DataFrame, games: DataFrame,
                   previous: DataFrame | None = None, tops: DataFrame | None = None) -> DataFrame:
    """(uid, appid, neighbour_rank, game_rank): the distinct union of each
    neighbour's 10 best games (neighbour's tastes, the user's candidates)."""
    if tops is None:
        tops = user_top_lists(profiles, games, NEIGHBOUR_TOP, None if previous is None else longest_exclusions(previous, nearest))
    rows = nearest.select("uid", F.col("rank").alias("neighbour_rank"), "other_uid").join(
        tops.select(F.col("uid").alias("other_uid"), "top"), "other_uid"
    )
    if previous is not None:
        rows = rows.join(previous, "uid", "left").withColumn(
            "top", _exclude(F.col("top"), F.coalesce(F.col("prev"), F.array().cast("array<bigint>")))
        )
    exploded = rows.select(
        "uid", "neighbour_rank", F.posexplode(F.slice("top", 1, NEIGHBOUR_TOP)).alias("g0", "e")
    ).select("uid", "neighbour_rank", (F.col("g0") + 1).cast("int").alias("game_rank"), F.col("e.appid").alias("appid"))
    best = exploded.groupBy("uid", "appid").agg(F.min(F.struct("neighbour_rank", "game_rank")).alias("b"))
    return best.select("uid", "appid", F.col("b.neighbour_rank").alias("neighbour_rank"),
                       F.col("b.game_rank").alias("game_rank"))


def neighbour_picks(pool: DataFrame, content: DataFrame, n: int = NEIGHBOUR_PICKS) -> DataFrame:
    rest = pool.join(content.select("uid", "appid"), ["uid", "appid"], "left_anti")
    # At most 30 pool rows per user, so this window is bounded per partition key.
    w = Window.partitionBy("uid").orderBy("neighbour_rank", "game_rank")
    return rest.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "uid", "rank", "appid"
    )


def popular_ranking(games: DataFrame, n: int) -> DataFrame:
    """(rank, appid, popularity): the ``n`` most popular games, NULL as 0, ties
    to the lower appid. A global top-k: each task keeps n rows, one merge."""
    pop = F.coalesce(F.col("popularity"), F.lit(0)).cast("bigint")
    top = games.select("appid", pop.alias("popularity")).orderBy(F.desc("popularity"), "appid").limit(n)
    # The limit bounds this window to n rows.
    w = Window.orderBy(F.desc("popularity"), "appid")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "appid", "popularity")


def popular_picks(profiles: DataFrame, games: DataFrame, previous: DataFrame | None = None,
                  seed: int = DEFAULT_SEED, pool_size: int = POPULAR_POOL, n: int = POPULAR_PICKS) -> DataFrame:
    """(uid, rank, appid): ``n`` seeded draws per profiled user from the pool of
    the most popular candidates: the smallest md5 of ``seed:uid:appid``."""
    # Previous picks leave the pool before it is cut, so it begins as much longer as the longest list.
    longest = 0 if previous is None else previous.agg(F.max(F.size("prev"))).first()[0] or 0
    ranked = popular_ranking(games, pool_size + longest)
    pool = ranked.agg(F.array_sort(F.collect_list(F.struct("rank", "appid"))).alias("pool"))
    # Every user draws from the whole pool, which is much work for a table of few bytes.
    users = profiles.select("uid").repartition(int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "uid")
    if previous is not None:
        users = users.join(previous, "uid", "left")
    else:
        users = users.withColumn("prev", F.lit(None).cast("array<bigint>"))
    # The pool is one row holding at most pool_size + longest ids.
    per_user = users.crossJoin(F.broadcast(pool)).select(
        "uid",
        F.slice(
            F.filter("pool", lambda e: ~F.coalesce(F.array_contains(F.col("prev"), e["appid"]), F.lit(False))),
            1, pool_size,
        ).alias("cands"),
    )
    drawn = per_user.select(
        "uid",
        F.slice(
            F.sort_array(
                F.transform(
                    "cands",
                    lambda e: F.struct(
                        F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("uid").cast("string"), e["appid"].cast("string"))).alias("d"),
                        e["appid"].alias("appid"),
                    ),
                )
            ),
            1, n,
        ).alias("draw"),
    )
    return drawn.select("uid", F.posexplode("draw").alias("r0", "e")).select(
        "uid", (F.col("r0") + 1).cast("int").alias("rank"), F.col("e.appid").alias("appid")
    )


def merge_picks(content: DataFrame, neighbour: DataFrame, popular: DataFrame) -> DataFrame:
    """(uid, position, appid, source): content, then neighbour, then popular picks;
    a repeated game keeps its first place and positions are renumbered."""
    allp = (
        content.select("uid", F.lit(1).alias("b"), "rank", "appid", F.lit("content").alias("source"))
        .unionByName(neighbour.select("uid", F.lit(2).alias("b"), "rank", "appid", F.lit("neighbour").alias("source")))
        .unionByName(popular.select("uid", F.lit(3).alias("b"), "rank", "appid", F.lit("popular").alias("source")))
    )
    first = allp.groupBy("uid", "appid").agg(F.min(F.struct("b", "rank", "source")).alias("f"))
    # At most 13 rows per user.
    w = Window.partitionBy("uid").orderBy("f.b", "f.rank")
    return first.select(
        "uid", F.row_number().over(w).cast("int").alias("position"), "appid", F.col("f.source").alias("source")
    )


def previous_picks(users: DataFrame) -> DataFrame:
    """(uid, prev): the distinct all-digit tokens of each user's stored list."""
    tokens = F.split(F.coalesce(F.col("recommend_games"), F.lit("")), ",")
    ids = F.transform(F.filter(tokens, lambda t: t.rlike(r"^[0-9]+\z")), lambda t: t.try_cast("bigint"))
    return users.select("uid", F.array_distinct(F.filter(ids, _not_null)).alias("prev"))


def recommend(profiles: DataFrame, games: DataFrame, previous: DataFrame | None = None,
              seed: int = DEFAULT_SEED, tops: DataFrame | None = None, near: DataFrame | None = None) -> DataFrame:
    """Up to 13 ordered picks per profiled user. With ``previous`` the user's
    previous picks are excluded before every limit.
    ``near`` (from ``nearest_users``) and ``tops`` (from ``user_top_lists`` with 10 games and
    ``longest_exclusions``) may be passed in when already written."""
    if near is None:
        near = nearest_users(profiles)
    if tops is None:
        tops = user_top_lists(profiles, games, max(CONTENT_PICKS, NEIGHBOUR_TOP),
                              None if previous is None else longest_exclusions(previous, near))
    content = content_picks(profiles, games, previous, tops=tops)
    neigh = neighbour_picks(neighbour_pool(near, profiles, games, previous, tops=tops), content)
    return merge_picks(content, neigh, popular_picks(profiles, games, previous, seed=seed))


def store_picks(users: DataFrame, picks: DataFrame) -> DataFrame:
    """The users table with each picked user's list stored as comma-joined ids in
    position order; users without picks keep their old value."""
    lists = picks.groupBy("uid").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "appid"))), lambda e: e["appid"].cast("string")),
            ",",
        ).alias("__new")
    )
    cols = [F.coalesce(F.col("__new"), F.col("recommend_games")).alias(c) if c == "recommend_games" else F.col(c)
            for c in users.columns]
    return users.join(lists, "uid", "left").select(*cols)
