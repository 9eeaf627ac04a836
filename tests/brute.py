"""Plain-Python models of the recommender, used to check the
Spark jobs on small tables. They cross every user with every game and every
other user, exactly as the definitions read."""

from __future__ import annotations

import hashlib
from fractions import Fraction

PLATFORMS = ["platforms_windows", "platforms_mac", "platforms_linux"]


def price_fits(tier, price):
    if price is None:
        return False
    if tier == "free":
        return price == 0
    if tier == "low":
        return price <= 5
    if tier == "medium":
        return 5 < price <= 15
    if tier == "high":
        return price > 15
    return False


def score(profile, game):
    g = 2 * len(set(profile["genres"]) & set(game["genres"]))
    c = 2 * len(set(profile["categories"]) & set(game["categories"]))
    p = 3 * sum(1 for v in set(profile["platforms"]) if v in PLATFORMS and game[v])
    t = 2 if price_fits(profile["price_tier"], game["price"]) else 0
    return g, c, p, t


def jaccard(a, b):
    a, b = set(a), set(b)
    if not a or not b:
        return Fraction(0)
    return Fraction(len(a & b), len(a | b))


def similarity(p, q):
    return jaccard(p["genres"], q["genres"]) + jaccard(p["categories"], q["categories"]) + jaccard(
        p["platforms"], q["platforms"]
    )


def top_games(profile, games, exclude=(), k=7):
    ranked = sorted(
        ((sum(score(profile, g)), g["appid"]) for g in games if g["appid"] not in exclude),
        key=lambda x: (-x[0], x[1]),
    )
    return ranked[:k]


def nearest(uid, profiles, n=3):
    me = profiles[uid]
    sims = sorted(((similarity(me, q), v) for v, q in profiles.items() if v != uid), key=lambda x: (-x[0], x[1]))
    return sims[:n]


def recommend(profiles, games, previous=None, seed=42):
    previous = previous or {}
    pop = sorted(games, key=lambda g: (-(g["popularity"] or 0), g["appid"]))
    out = {}
    for uid, prof in profiles.items():
        prev = set(previous.get(uid, ()))
        content = [a for _, a in top_games(prof, games, prev, 7)]
        pool = {}
        for nr, (_, v) in enumerate(nearest(uid, profiles), start=1):
            for gr, (_, a) in enumerate(top_games(profiles[v], games, prev, 10), start=1):
                if a not in pool or (nr, gr) < pool[a]:
                    pool[a] = (nr, gr)
        neigh = [a for a, _ in sorted(pool.items(), key=lambda x: x[1]) if a not in content][:3]
        cands = [g["appid"] for g in pop if g["appid"] not in prev][:50]
        draw = sorted(cands, key=lambda a: hashlib.md5(f"{seed}:{uid}:{a}".encode()).hexdigest())[:3]
        picks, seen = [], set()
        for src, lst in (("content", content), ("neighbour", neigh), ("popular", draw)):
            for a in lst:
                if a not in seen:
                    seen.add(a)
                    picks.append((a, src))
        out[uid] = picks
    return out
