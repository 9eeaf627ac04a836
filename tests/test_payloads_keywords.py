"""Payload flattening, review import and keyword mining against plain-Python
models, row by row."""

import pytest
import model_keywords as RK
import model_parsers as RP
import model_payloads as RPL

from ludus.operators import crawl as CR
from ludus.operators import keywords as K
from ludus.plans.store import Store


@pytest.fixture(scope="module", params=["sf001", "odd"])
def store(spark, request):
    return Store(spark, request.getfixturevalue(request.param))


def test_new_reviews_unique_and_unstored(store):
    got = CR.new_reviews(store.raw("review_pages"), store.review_rows)
    stored = {r.review_id for r in store.review_rows.select("review_id").collect()}
    ids = [r.review_id for r in got.select("review_id").collect()]
    assert len(ids) == len(set(ids)) and not set(ids) & stored and all(i.strip() for i in ids)


def test_review_import_and_keywords(store):
    rows = [r.asDict() for r in store.review_rows.collect()]
    known = {r.appid for r in store.game_rows.select("appid").collect()}
    reviews = RK.review_import(rows, known)
    got = {r.review_id: (r.appid, r.comments, r.masked, r.positive, r.duration) for r in store.reviews.collect()}
    assert got == reviews

    lexicon = {r.term: (r.pos, r.idf) for r in store.lexicon.collect()}
    terms = RK.review_terms(reviews, lexicon)
    spark_terms = K.review_terms(store.reviews, store.lexicon)
    assert {(r.review_id, r.term): (r.appid, r.n) for r in spark_terms.collect()} == terms

    keywords = RK.review_keywords(terms, lexicon)
    spark_kw = K.review_keywords(spark_terms)
    got_kw = {(r.review_id, r.rank): (r.appid, r.term, r.weight) for r in spark_kw.collect()}
    assert got_kw.keys() == keywords.keys()
    assert all(got_kw[k][:2] == v[:2] and abs(got_kw[k][2] - v[2]) <= 1e-12 * abs(v[2]) for k, v in keywords.items())

    weights = RK.sentiment_keywords(keywords, reviews)
    spark_w = K.sentiment_keywords(spark_kw)
    got_w = {(r.appid, r.positive, r.term): r.weight for r in spark_w.collect()}
    assert got_w.keys() == weights.keys()
    assert all(abs(got_w[k] - v) <= 1e-9 * abs(v) for k, v in weights.items())

    cloud = RK.cloud(weights)
    got_c = {(r.appid, r.positive, r.rank): (r.term, r.relative_weight) for r in K.keyword_cloud_terms(spark_w).collect()}
    assert got_c.keys() == cloud.keys()
    assert all(got_c[k][0] == v[0] and abs(got_c[k][1] - v[1]) <= 1e-9 for k, v in cloud.items())


def test_tokens_of_mixed_text(spark):
    from pyspark.sql import functions as F

    text = "这个游戏 Boss战很好玩，a great RPG! 5星"
    got = spark.createDataFrame([(text,)], "t string").select(K.review_tokens(F.col("t"))).first()[0]
    assert sorted(got) == sorted(RK.tokens(text))


def _first_landings(store, clean):
    pages = {}
    for r in store.raw("review_pages").collect():
        pages[r.page_id] = r
    stored = {r.review_id for r in store.review_rows.select("review_id").collect()}
    best = {}
    for pid, r in pages.items():
        for pos, rid, author, positive, playtime, text in RPL.flatten_page(r.payload):
            if clean:
                text = RP.strip_markup(text)
                if RP.meaningless(text):
                    continue
            if not rid.strip() or rid in stored:
                continue
            key = (r.landed_at, pid, pos)
            if rid not in best or key < best[rid][0]:
                best[rid] = (key, (r.appid, rid, author, positive, playtime, text))
    return {rid: v for rid, (_, v) in best.items()}


def test_new_reviews_model(store):
    expected = _first_landings(store, clean=False)
    got = {
        r.review_id: (r.appid, r.review_id, r.author_id, r.positive, r.playtime, r.review_text)
        for r in CR.new_reviews(store.raw("review_pages"), store.review_rows).collect()
    }
    assert got == expected


def test_review_page_ingest_model(store):
    expected = _first_landings(store, clean=True)
    got = {
        r.review_id: (r.appid, r.review_id, r.author_id, r.positive, r.playtime, r.review_text)
        for r in CR.review_page_ingest(store.raw("review_pages"), store.review_rows.select("review_id")).collect()
    }
    assert got == expected
