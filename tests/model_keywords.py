"""Plain-Python models of review import and keyword mining."""

from __future__ import annotations

from collections import Counter, defaultdict

import model_parsers as RP
import regex

ALLOWED = {"n", "vn", "v"}


def tokens(text):
    out = []
    for run in regex.findall(r"\p{Han}+", text):
        out += [run[i:i + 2] for i in range(len(run) - 1)]
    for run in regex.findall(r"[^\P{L}\p{Han}]+", text):
        if len(run) >= 2:
            out.append(run.lower())
    return out


def _order_key(r):
    # earliest crawl first; ties broken by content, NULLs first
    return (r["crawled_at"],) + tuple((v is not None, v) for v in (r["appid"], r["is_recommended"], r["playtime_forever"]))


def review_import(rows, known_appids):
    """rows: dicts of review_rows; returns {review_id: (appid, comments, masked, positive, duration)}."""
    best = {}
    for r in rows:
        text = RP.strip_markup(r["review_text"])
        if RP.meaningless(text) or r["review_id"] is None or RP.strip(r["review_id"]) == "":
            continue
        cand = dict(r, text=text)
        cur = best.get(r["review_id"])
        if cur is None or (_order_key(cand), (True, cand["text"])) < (_order_key(cur), (True, cur["text"])):
            best[r["review_id"]] = cand
    out = {}
    for rid, r in best.items():
        comments, masked = RP.mask(r["text"])
        duration = RP.playtime(r["playtime_forever"])
        if duration is None or r["appid"] not in known_appids:
            continue
        out[rid] = (r["appid"], comments, masked, RP.vote(r["is_recommended"]), duration)
    return out


def review_terms(reviews, lexicon):
    """reviews: {review_id: (appid, comments, masked, positive, duration)}; lexicon: {term: (pos, idf)}."""
    out = {}
    for rid, (appid, comments, masked, positive, duration) in reviews.items():
        if masked:
            continue
        c = Counter(t for t in tokens(comments) if t in lexicon and lexicon[t][0] in ALLOWED)
        for term, n in c.items():
            out[(rid, term)] = (appid, n)
    return out


def review_keywords(terms, lexicon, top=20):
    per = defaultdict(list)
    for (rid, term), (appid, n) in terms.items():
        per[rid].append((term, appid, n))
    out = {}
    for rid, items in per.items():
        total = sum(n for _, _, n in items)
        weighted = [(n / total * lexicon[t][1], t, a) for t, a, n in items]
        weighted.sort(key=lambda x: (-round(x[0], 9), x[1]))
        for rank, (w, t, a) in enumerate(weighted[:top], start=1):
            out[(rid, rank)] = (a, t, w)
    return out


def sentiment_keywords(keywords, reviews):
    out = defaultdict(float)
    for (rid, _rank), (appid, term, w) in keywords.items():
        positive, duration = reviews[rid][3], reviews[rid][4]
        out[(appid, positive, term)] += w * (1 + duration / 100)
    return dict(out)


def cloud(weights, top=200):
    groups = defaultdict(list)
    for (appid, positive, term), w in weights.items():
        groups[(appid, positive)].append((w, term))
    out = {}
    for g, items in groups.items():
        mx = max(w for w, _ in items)
        items.sort(key=lambda x: (-round(x[0], 9), x[1]))
        for rank, (w, t) in enumerate(items[:top], start=1):
            out[g + (rank,)] = (t, w / mx)
    return out
