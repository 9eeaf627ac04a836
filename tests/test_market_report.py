"""Market figures by genre and year."""

from ludus.operators.reports import genre_market_report
from ludus.plans import catalog as PC
from ludus.plans.store import Store


def test_figures_of_made_up_games(spark):
    # Made-up games: a repeated genre, unknown prices, no genre, no year.
    rows = [(["A", "A", "B"], 2020, 0.0, 5), (["A"], 2020, 3.0, None), (["A"], 2021, None, 1),
            ([], 2020, 1.0, 1), (None, 2020, 1.0, 1), (["B"], None, 1.0, 1)]
    games = spark.createDataFrame(rows, "genres array<string>, year int, price double, popularity bigint")
    got = {tuple(r) for r in genre_market_report(games).collect()}
    assert got == {("A", 2020, 2, 1, 1.5, 5), ("B", 2020, 1, 1, 0.0, 5), ("A", 2021, 1, 0, None, 1)}


def test_every_dated_game_counts_once_per_genre(spark, sf001):
    expected = sum(len(set(r.genres or [])) for r in Store(spark, sf001).catalog_of("genres", "release_text").collect()
                   if any(r.release_text[i:i + 4].isascii() and r.release_text[i:i + 4].isdigit()
                          for i in range(len(r.release_text or "") - 3)))
    assert sum(r.games for r in PC.genre_market_report(spark, sf001).collect()) == expected
