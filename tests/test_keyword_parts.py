"""Reviews are compared, and their terms counted, in parts whose size does not grow with the table."""

from pyspark.sql import functions as F

from ludus.operators import keywords as K
from ludus.operators import reviews as RV
from ludus.plans import reviews as PV
from ludus.plans.store import Store


def test_more_reviews_make_more_parts(spark):
    reviews = spark.range(1_000).select(F.col("id").alias("review_id"), F.lit(1).alias("appid"), F.lit(True).alias("positive"),
                                        F.lit(5).alias("duration"), F.lit("good game").alias("comments"), F.lit(False).alias("masked"))
    lexicon = spark.range(1).select(F.lit("game").alias("term"), F.lit("n").alias("pos"), F.lit(2.0).alias("idf"))
    terms = K.review_terms(K.in_small_parts(reviews, 100), lexicon)
    sizes = terms.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 1_000 and max(r["count"] for r in sizes) < 250


def test_more_review_rows_are_compared_in_more_parts(spark, tmp_path, monkeypatch):
    # Made-up reviews for the test; every tenth id was crawled twice, and the first crawl counts.
    rows = spark.range(1_100).select(
        F.lit(1).cast("long").alias("appid"), (F.col("id") % 1_000).cast("string").alias("review_id"), F.timestamp_seconds("id").alias("crawled_at"),
        F.concat(F.lit("good game "), "id").alias("review_text"), F.lit("true").alias("is_recommended"), F.lit("5").alias("playtime_forever"))
    rows.write.parquet(f"{tmp_path}/review_rows.parquet")
    rows.select("appid").distinct().write.parquet(f"{tmp_path}/game_rows.parquet")
    monkeypatch.setattr(RV, "PART_ROWS", 50)
    reviews = Store(spark, str(tmp_path)).reviews
    assert {r.review_id: r.comments for r in reviews.collect()} == {str(i): f"good game {i}" for i in range(1_000)}
    sizes = [r["count"] for r in reviews.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_000 and max(sizes) < 125


def test_texts_are_shuffled_and_not_their_terms(spark, tmp_path, monkeypatch):
    # Made-up reviews for the test.
    rows = spark.range(20).select(
        F.lit(1).cast("long").alias("appid"), F.col("id").cast("string").alias("review_id"), F.timestamp_seconds("id").alias("crawled_at"),
        F.concat(F.lit("good game "), "id").alias("review_text"), F.lit("true").alias("is_recommended"), F.lit("5").alias("playtime_forever"))
    rows.write.parquet(f"{tmp_path}/review_rows.parquet")
    rows.select("appid").distinct().write.parquet(f"{tmp_path}/game_rows.parquet")
    plans, write = {}, PV.write_version

    def planned(df, path):
        plans[path.split("/")[-2]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path)

    monkeypatch.setattr(PV, "write_version", planned)
    assert {r.term for r in PV.corpus_keywords(spark, str(tmp_path)).collect()} == {"good", "game"}
    plan = plans["review-terms"]  # from the last step down to the first
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
