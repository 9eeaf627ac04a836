"""Rules at their edges, with expected values written by hand."""

import os
import tempfile

from pyspark.sql import functions as F

from ludus.functions import parse
from ludus.operators import picks, reviews, users
from ludus.operators.numbering import consecutive_index
from ludus.streaming import ingest


def test_numbering_is_gapless_in_large_tables(spark):
    rows = spark.range(400_000).select((F.col("id") * 7).alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = consecutive_index(rows, ["seq"], "k")
    assert got.where(F.col("k") != F.col("seq") / 7 + 1).isEmpty()
    assert got.select("k").distinct().count() == 400_000


def test_long_literals_parse_or_give_null(spark):
    long = "x" * 100_000
    rows = spark.createDataFrame([("{'OS': '" + long + "'}", "['" + long + "']"), ("{'OS': '" + long, "['Action', '', 'Indie']")], "d string, t string")
    good, bad = rows.select(parse.parse_requirement_dict(F.col("d")).alias("d"), parse.parse_tag_list(F.col("t")).alias("t")).collect()
    assert good["d"] == {"OS": long} and good["t"] == [long]
    assert bad["d"] is None and bad["t"] == ["Action", "Indie"]


def test_price_tier_without_value_is_medium(spark):
    rows = spark.createDataFrame([(1, 5, "price", "low"), (2, 5, "price", None)], "p_id long, user_id long, prefer string, value string")
    assert users.user_profiles(rows).first()["price_tier"] == "medium"


def test_pick_tokens_are_digits_only(spark):
    rows = spark.createDataFrame([(1, "10\n,20, 30,40")], "uid long, recommend_games string")
    assert [r["appid"] for r in picks.parsed_picks(rows).orderBy("position").collect()] == [20, 40]


def test_few_reviewers_are_counted_exactly(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 3, 1).otherwise(2).alias("appid"), F.col("id").cast("string").alias("author_id"))
    got = {r["appid"]: r["approx_authors"] for r in reviews.approx_game_reviewers(rows).collect()}
    assert round(got[1]) == 3 and abs(got[2] - 29_997) < 0.05 * 29_997


def test_stream_restarts_when_nothing_is_new(spark):
    root = tempfile.mkdtemp(prefix="idle-restart-")
    columns = "seq long, user_id long, submitted_at timestamp, selections array<struct<facet: string, labels: array<string>>>"
    landing = os.path.join(root, "landing")
    spark.createDataFrame([(1, 5, None, [("genre", ["RPG"])]), (2, 6, None, None)], columns).write.parquet(landing)
    stored = spark.createDataFrame([(1, 6, "genre", "Indie"), (2, 7, "genre", "Action")], "p_id long, user_id long, prefer string, value string")
    words = spark.createDataFrame([("genre", "RPG", "rpg")], "facet string, label string, value string")

    def run():
        stream = spark.readStream.schema(columns).parquet(landing)
        return sorted((r["user_id"], r["value"]) for r in ingest.preference_replace(stream, stored, words, os.path.join(root, "job")).collect())

    # User 6 submitted an empty form, which clears their preferences.
    assert run() == [(5, "rpg"), (7, "Action")]
    assert run() == [(5, "rpg"), (7, "Action")]
