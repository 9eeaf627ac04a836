"""Streaming jobs: landings split over several files and several runs, with a
replayed file and a restart, must equal the batch jobs."""

import os
import tempfile

import pytest
from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from ludus.operators import crawl as CR
from ludus.operators import maintenance as M
from ludus.plans.store import Store
from ludus.sources import tables as T
from ludus.streaming import ingest as SI


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as one file per slice, slices in key order."""
    key = df.columns[0]
    ranked = df.withColumn("__slice", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ludus-test-")


def test_review_ingest_restart_and_replay(spark, sf001, scratch):
    s = Store(spark, sf001)
    pages = s.raw(T.REVIEW_PAGES)
    landing = os.path.join(scratch, "landing")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stored = s.review_rows.select("review_id").where(F.col("review_id").isNotNull())
    # First run sees the late landings, the second run the early ones plus a replay.
    middle = pages.approxQuantile("page_id", [0.5], 0.0)[0]
    first_half = pages.where(F.col("page_id") > middle)
    _land(first_half, landing, 2)
    SI.review_ingest(_stream(spark, landing, pages.schema), stored, sink, ckpt)
    _land(pages.where(F.col("page_id") <= middle), landing, 2)
    _land(first_half, landing, 1)
    got = SI.review_ingest(_stream(spark, landing, pages.schema), stored, sink, ckpt)
    expected = CR.review_page_ingest(pages, stored)
    assert got.count() == got.select("review_id").distinct().count()
    assert spark_rows(got) == spark_rows(expected)


def test_user_updates_any_batching(spark, sf001, scratch):
    s = Store(spark, sf001)
    edits = s.raw(T.PROFILE_EDITS)
    landing = os.path.join(scratch, "landing")
    # Land edits out of seq order: high seqs first.
    _land(edits.where(F.col("seq") % 3 == 0), landing, 1)
    _land(edits.where(F.col("seq") % 3 != 0), landing, 2)
    got = SI.user_updates(_stream(spark, landing, edits.schema), s.users, os.path.join(scratch, "job"))
    expected, _ = M.update_users(s.users, edits)
    assert spark_rows(got) == spark_rows(expected)


def test_preference_replace_any_batching(spark, sf001, scratch):
    s = Store(spark, sf001)
    subs = s.raw(T.PREFERENCE_SUBMISSIONS)
    landing = os.path.join(scratch, "landing")
    _land(subs.where(F.col("seq") % 2 == 1), landing, 1)
    _land(subs.where(F.col("seq") % 2 == 0), landing, 2)
    got = SI.preference_replace(_stream(spark, landing, subs.schema), s.preferences, s.vocabulary,
                                os.path.join(scratch, "job"))
    expected, _ = M.replace_preferences(s.preferences, subs, s.vocabulary)
    cols = ["user_id", "prefer", "value"]
    assert spark_rows(got.select(*cols)) == spark_rows(expected.select(*cols))
    assert got.select("p_id").distinct().count() == got.count()


def test_review_counts_across_restarts(spark, sf001, scratch):
    s = Store(spark, sf001)
    pages = s.raw(T.REVIEW_PAGES)
    landing = os.path.join(scratch, "landing")
    sink = os.path.join(scratch, "sink")
    stored = s.review_rows.select("review_id").where(F.col("review_id").isNotNull())
    counts_path, counts_ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ckpt")
    _land(pages.where(F.col("page_id") % 2 == 0), landing, 2)
    SI.review_ingest(_stream(spark, landing, pages.schema), stored, sink, os.path.join(scratch, "ckpt"))
    SI.review_counts(sink, counts_path, counts_ckpt)
    _land(pages.where(F.col("page_id") % 2 == 1), landing, 2)
    SI.review_ingest(_stream(spark, landing, pages.schema), stored, sink, os.path.join(scratch, "ckpt"))
    got = SI.review_counts(sink, counts_path, counts_ckpt)
    expected = CR.review_page_ingest(pages, stored).groupBy("appid", "positive").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews")
    )
    assert spark_rows(got) == spark_rows(expected)
