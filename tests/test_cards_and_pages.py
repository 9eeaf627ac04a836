"""Display rules of game cards and catalog pages, on rows made up for the test."""

from decimal import Decimal

from ludus.operators import catalog as C
from ludus.operators import picks as PK
from ludus.plans.catalog import cards


def _games(spark):
    rows = [
        (10, "Ten", Decimal("0.00"), True, False, False, ["Action", "Unknown"], ["Co-op"], "img10"),
        (20, "Twenty", Decimal("4.99"), True, True, True, [], [], None),
        (30, "Thirty", None, False, False, False, ["Action"], [], "img30"),
    ]
    schema = ("appid long, name string, price decimal(10,2), platforms_windows boolean, platforms_mac boolean, "
              "platforms_linux boolean, genres array<string>, categories array<string>, header_image string")
    return spark.createDataFrame(rows, schema)


def test_cards(spark):
    vocab = spark.createDataFrame(
        [("genre", "动作", "Action"), ("category", "合作", "Co-op"), ("genre", "动作", "Action")],
        "facet string, label string, value string",
    )
    got = {r.appid: r for r in cards(_games(spark), vocab, "https://store.example.com/app/").collect()}
    assert got[10].price_label == "Free" and got[20].price_label == "4.99$" and got[30].price_label is None
    assert got[10].platforms == "Windows" and got[20].platforms == "Windows, Mac, Linux" and got[30].platforms == ""
    assert got[10].genre_labels == "动作, Unknown" and got[10].category_labels == "合作"
    assert got[20].genre_labels == "" and got[30].genre_labels == "动作"
    assert got[20].store_url == "https://store.example.com/app/20"


def test_catalog_pages(spark):
    games = _games(spark)
    first = C.catalog_page(games, page=1, size=2).collect()
    assert [(r.appid, r.total_pages) for r in first] == [(10, 2), (20, 2)]
    assert [r.appid for r in C.catalog_page(games, page=2, size=2).collect()] == [30]
    assert C.catalog_page(games, page=3, size=2).count() == 0


def test_picks_view_drops_unknown_games(spark):
    users = spark.createDataFrame([(1, "30,99,10,10,x"), (2, None)], "uid long, recommend_games string")
    vocab = spark.createDataFrame([], "facet string, label string, value string")
    got = [(r.uid, r.position, r.appid, r.total_pages) for r in
           PK.picks_view(users, cards(_games(spark), vocab)).orderBy("position").collect()]
    assert got == [(1, 1, 30, 1), (1, 3, 10, 1)]
