"""Incremental ingest of landed payloads and change requests.

Every job reads its input with ``readStream``, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint folder, so it can stop
and restart at any point:

* Appending jobs add a row only if the sink holds none for its key that comes
  first, and reading the sink picks the first row of each key. A replayed batch,
  a late landing or a restart after a partial run therefore changes nothing: the
  result is that of a batch job over all rows, however they were split.
* Change jobs keep a keyed state table (the latest accepted record per user),
  written as one version per batch id, and derive the result from the initial
  table and that state. A late record with a lower seq never replaces a higher
  one, whatever order or batches records arrive in.
* The review sink is a change log: a review that replaces a stored one also takes
  that one back, so that the streaming aggregation of review counts stays right.

Batches run with ``trigger(availableNow=True)``: everything landed so far is
processed, then the query stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import crawl as CR
from ludus.operators import maintenance as M
from ludus.operators.dedupe import first_per_key
from ludus.session import fresh_path
from ludus.sources import payloads as PL
from ludus.sources import tables as T


def landed_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one stored table (a ``<name>.parquet`` file or folder
    of part files under ``base_dir``)."""
    path = T.table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or not path.startswith("/"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` over everything landed so far."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _newest(spark: SparkSession, folder: str, empty: DataFrame) -> DataFrame:
    """The newest complete version in a folder of ``v<batch id>`` tables. A run that
    finds nothing new writes none, so earlier runs' versions count too."""
    if not _exists(spark, folder):
        return empty
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    done = [int(n[1:]) for n in names if n[1:].isdigit() and _exists(spark, f"{folder}/{n}/_SUCCESS")]
    return spark.read.parquet(f"{folder}/v{max(done)}") if done else empty


def _ensure_empty(df: DataFrame, path: str) -> None:
    """Create the sink with its schema and no rows, unless it exists."""
    if not _exists(df.sparkSession, path):
        df.limit(0).write.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


# ---------------------------------------------------------------------------
# Appending ingest
# ---------------------------------------------------------------------------


def catalog_ingest(stream: DataFrame, known_appids: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Flattened store payloads of games whose appid is not known, one per appid:
    the earliest fetch, whichever batch it lands in."""
    spark = stream.sparkSession
    _ensure_empty(PL.flatten_app_details(spark.createDataFrame([], stream.schema)).select(*PL.FLAT_DETAIL_COLUMNS), sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = PL.flatten_app_details(batch).select(*PL.FLAT_DETAIL_COLUMNS)
        first = CR.first_fetch_per_appid(flat.join(known_appids, "appid", "left_anti"))
        stored = spark.read.parquet(sink).groupBy("appid").agg(F.min("fetched_at").alias("__stored"), F.lit(True).alias("__held"))
        # Another payload fetched at the same time is kept too; reading decides between them.
        later = F.col("__held") & F.coalesce(F.col("fetched_at") > F.col("__stored"), F.col("__stored").isNull())
        fresh = first.join(stored, "appid", "left").where(~F.coalesce(later, F.lit(False)))
        fresh.select(*PL.FLAT_DETAIL_COLUMNS).write.mode("append").parquet(sink)

    _run(stream, handle, checkpoint)
    return CR.first_fetch_per_appid(spark.read.parquet(sink))


def _landed_reviews(spark: SparkSession, sink: str) -> DataFrame:
    """The first landing of every review id in the sink."""
    added = spark.read.parquet(sink).where("change = 1")
    return CR.first_landing(added.select(*CR.LANDED_REVIEW_COLUMNS))


def review_ingest(stream: DataFrame, stored_ids: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Cleaned new reviews (markup stripped, meaningless texts dropped) whose id is
    not among ``stored_ids``, one per review id: the first landing, whichever batch
    it comes in.

    Rows of the sink carry ``change``: 1 adds a review, -1 takes one back because an
    earlier landing of the same id replaces it."""
    spark = stream.sparkSession
    empty = CR.cleaned_page_reviews(spark.createDataFrame([], stream.schema)).select(*CR.LANDED_REVIEW_COLUMNS)
    _ensure_empty(empty.withColumn("change", F.lit(1)), sink)
    landed = F.struct(*CR.LANDED_REVIEW_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = CR.cleaned_page_reviews(batch).select(*CR.LANDED_REVIEW_COLUMNS)
        first = CR.first_landing(cleaned.join(stored_ids, "review_id", "left_anti")).select("review_id", landed.alias("new"))
        held = _landed_reviews(spark, sink).select("review_id", landed.alias("old"))
        added = F.struct("new.*", F.lit(1).alias("change"))
        taken_back = F.struct("old.*", F.lit(-1).alias("change"))
        changes = F.when(F.col("old").isNull(), F.array(added)).when(F.col("new") < F.col("old"), F.array(added, taken_back))
        first.join(held, "review_id", "left").select(F.explode(changes).alias("row")).select("row.*").write.mode(
            "append"
        ).parquet(sink)

    _run(stream, handle, checkpoint)
    return _landed_reviews(spark, sink).select(*CR.RAW_REVIEW_COLUMNS)


def review_counts(review_sink: str, counts_path: str, checkpoint: str) -> DataFrame:
    """Running review counts per (appid, positive) over the review sink, kept in
    the streaming state store; each batch writes the complete counts table."""
    spark = SparkSession.getActiveSession()
    schema = spark.read.parquet(review_sink).schema
    counts = (
        spark.readStream.schema(schema).parquet(review_sink)
        .groupBy("appid", "positive")
        .agg(F.sum("change").cast("bigint").alias("reviews"))
        .where("reviews > 0")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_path}/v{batch_id}")

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _newest(spark, counts_path, spark.createDataFrame([], "appid bigint, positive boolean, reviews bigint"))


# ---------------------------------------------------------------------------
# Keyed change state
# ---------------------------------------------------------------------------


def _latest_state(spark: SparkSession, root: str, batch_id: int, empty: DataFrame) -> DataFrame:
    """The state as of the batch before ``batch_id`` (batch ids are consecutive)."""
    if batch_id == 0:
        return empty
    return spark.read.parquet(f"{root}/state/v{batch_id - 1}")


def preference_replace(stream: DataFrame, initial: DataFrame, vocabulary: DataFrame, root: str) -> DataFrame:
    """Apply preference submissions as they arrive. The state is each user's
    accepted submission with the highest seq; the table is the initial rows
    with every state user's rows replaced."""
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    facet_ok = ~M.names_unknown_facet("selections")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(facet_ok)
        batch.where(~facet_ok).withColumn("reason", F.lit(M.UNKNOWN_FACET)).write.mode("overwrite").parquet(
            f"{root}/rejects/v{batch_id}"
        )
        state = _latest_state(spark, root, batch_id, empty).unionByName(good)
        latest = first_per_key(state.select("user_id", "seq"), ["user_id"], [F.col("seq") * -1])
        state.join(latest, ["user_id", "seq"], "left_semi").dropDuplicates(["seq"]).write.mode("overwrite").parquet(
            f"{root}/state/v{batch_id}"
        )

    _run(stream, handle, f"{root}/checkpoint")
    state = _newest(spark, f"{root}/state", empty)
    result, _rejects = M.replace_preferences(initial, state, vocabulary)
    return result


def user_updates(stream: DataFrame, initial: DataFrame, root: str, as_of=M.DEFAULT_AS_OF) -> DataFrame:
    """Apply profile edits as they arrive. The state is each uid's edit with the
    highest seq; the table is the initial users with those edits applied."""
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _latest_state(spark, root, batch_id, empty).unionByName(batch)
        latest = first_per_key(state.select("uid", "seq"), ["uid"], [F.col("seq") * -1])
        state.join(latest, ["uid", "seq"], "left_semi").dropDuplicates(["seq"]).write.mode("overwrite").parquet(
            f"{root}/state/v{batch_id}"
        )
        _users, rejects = M.update_users(initial, spark.read.parquet(f"{root}/state/v{batch_id}"), as_of)
        rejects.write.mode("overwrite").parquet(f"{root}/rejects/v{batch_id}")

    _run(stream, handle, f"{root}/checkpoint")
    state = _newest(spark, f"{root}/state", empty)
    result, _rejects = M.update_users(initial, state, as_of)
    return result


# ---------------------------------------------------------------------------
# Named jobs over the stored tables
# ---------------------------------------------------------------------------


def stream_catalog_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream_catalog_ingest")
    known = T.read_table(spark, base_dir, T.GAME_ROWS).select("appid")
    stream = landed_stream(spark, base_dir, T.APP_DETAILS)
    return catalog_ingest(stream, known, f"{root}/sink", f"{root}/checkpoint")


def stream_review_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream_review_ingest")
    stored = T.read_table(spark, base_dir, T.REVIEW_ROWS).select("review_id").where(F.col("review_id").isNotNull())
    stream = landed_stream(spark, base_dir, T.REVIEW_PAGES)
    return review_ingest(stream, stored, f"{root}/sink", f"{root}/checkpoint")


def stream_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream_review_counts")
    stored = T.read_table(spark, base_dir, T.REVIEW_ROWS).select("review_id").where(F.col("review_id").isNotNull())
    review_ingest(landed_stream(spark, base_dir, T.REVIEW_PAGES), stored, f"{root}/sink", f"{root}/ingest_checkpoint")
    return review_counts(f"{root}/sink", f"{root}/counts", f"{root}/counts_checkpoint")


def stream_preference_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream_preference_replace")
    initial = T.read_table(spark, base_dir, T.USER_PREFERENCES)
    vocabulary = T.read_table(spark, base_dir, T.LABEL_VOCABULARY)
    return preference_replace(landed_stream(spark, base_dir, T.PREFERENCE_SUBMISSIONS), initial, vocabulary, root)


def stream_user_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream_user_updates")
    initial = T.read_table(spark, base_dir, T.SITE_USERS)
    return user_updates(landed_stream(spark, base_dir, T.PROFILE_EDITS), initial, root)
