"""Catalog and review text rules: hand-made edge cases, then every row of the
small tables against plain-Python models. The edge-case strings below are made
up for the tests."""

from collections import Counter

import pytest
import model_parsers as RP
from pyspark.sql import functions as F

from ludus.functions import parse as P
from ludus.functions import text as T
from ludus.operators import catalog as C
from ludus.operators import reviews as RV
from ludus.plans.store import Store


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_edges(spark):
    got = _one(spark, ["Free", "free", "$4.99", "4.99", " $9.99 ", "{}", "", "$1,299.00", None], P.parse_price)
    assert [None if g is None else float(g) for g in got] == [0, 0, 4.99, 4.99, 9.99, None, None, None, None]


def test_dates_and_years(spark):
    vals = ["Mar 5, 2020", "2020-03-05", "Feb 30, 2020", "5 Mar, 2020", "2026", "6969", "Q1 2026", "unpublished"]
    dates = _one(spark, vals, P.parse_release_date)
    assert [str(d) if d else None for d in dates] == ["2020-03-05", "2020-03-05", None, None, None, None, None, None]
    assert _one(spark, vals, P.strict_year) == [2020, None, None, None, 2026, 6969, None, None]
    assert _one(spark, vals, P.loose_year) == [2020, 2020, 2020, 2020, 2026, 6969, 2026, None]


def test_popularity(spark):
    assert _one(spark, ["12", "12.0", "N/A", "", None, "-3", "1e3"], P.parse_popularity) == [12, 12, None, None, None, None, None]


def test_tags(spark):
    vals = ["['Action', 'Indie']", "Action, Indie", "Action\nIndie", "[Action,Indie]", "[]", " ", None, '["Shoot \'Em Up"]']
    assert _one(spark, vals, P.parse_tag_list) == [["Action", "Indie"]] * 4 + [[], [], [], ["Shoot 'Em Up"]]


def test_requirement_dicts(spark):
    vals = ["{'OS': 'Windows 10'}", "{}", "{'a': 'x\\xa0y', 'a': 'z'}", "{'OS': 'Win", "{'a': 1}", None]
    assert _one(spark, vals, P.parse_requirement_dict) == [{"OS": "Windows 10"}, None, {"a": "z"}, None, None, None]


def test_review_text_rules(spark):
    texts = ["[b]great[/b] game", "[url=x]a[/url]", "good", "!!!???!!!", "好玩" * 4, "❤️" * 4, "好玩" * 3, "这个游戏非常好玩"]
    stripped = _one(spark, texts, T.strip_markup)
    assert stripped[:2] == ["great game", "[url=x]a"]
    assert _one(spark, stripped, T.is_meaningless) == [False, False, True, True, True, True, False, False]
    noisy = ["a" * 11, "-=" * 5, "😀", "a" * 10, "🤣", "x y " * 125 + "😀"]
    assert _one(spark, noisy, lambda c: T.noise_mask(T.cut_review(c))) == [True, True, True, False, False, False]


def test_vote_and_playtime(spark):
    df = spark.createDataFrame(
        [("TRUE", ""), ("1", "abc"), (None, "12.0"), (" true ", " -5 ")], "v string, p string"
    )
    rows = df.select(RV.vote(F.col("v")).alias("v"), RV.playtime(F.col("p"))[0].alias("d")).collect()
    assert [(r.v, r.d) for r in rows] == [(True, 0), (False, None), (False, None), (True, -5)]


def _m(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else (tuple(v) if isinstance(v, list) else v)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_catalog_rows_match_model(spark, request, scale):
    s = Store(spark, request.getfixturevalue(scale))
    expected = Counter(
        (
            r.appid, r.crawled_at, RP.price(r.price), RP.release_date(r.release_date), RP.popularity(r.recommendations),
            _m(RP.tags(r.genres)), _m(RP.tags(r.categories)),
            _m(RP.requirements(r.minimum_req)), _m(RP.requirements(r.recommended_req)),
        )
        for r in s.game_rows.collect()
    )
    got = Counter(
        (t.appid, t.crawled_at, t.price, t.release_date, t.popularity, _m(t.genres), _m(t.categories),
         _m(t.minimum_req), _m(t.recommended_req))
        for t in C.typed_catalog(s.game_rows).collect()
    )
    assert got == expected


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_review_rows_match_model(spark, request, scale):
    s = Store(spark, request.getfixturevalue(scale))
    raw = s.review_rows.collect()
    expected = Counter(
        (r.appid, r.review_id, r.crawled_at) + RP.mask(RP.strip_markup(r.review_text))
        + (RP.vote(r.is_recommended), RP.playtime(r.playtime_forever))
        for r in raw
    )
    got = Counter(
        (t.appid, t.review_id, t.crawled_at, t.comments, t.masked, t.positive, t.duration)
        for t in RV.typed_reviews(s.review_rows).collect()
    )
    assert got == expected
    kept = RV.drop_meaningless_reviews(RV.strip_review_markup(s.review_rows)).select("review_id", "text").collect()
    kept_expected = Counter(
        (r.review_id, RP.strip_markup(r.review_text)) for r in raw if not RP.meaningless(RP.strip_markup(r.review_text))
    )
    assert Counter((k.review_id, k.text) for k in kept) == kept_expected
