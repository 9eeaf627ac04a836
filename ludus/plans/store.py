"""Lazy access to the stored tables and to the typed tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludus.operators import catalog as C
from ludus.operators import reviews as RV
from ludus.operators import users as U
from ludus.session import configure
from ludus.sources import tables as T


class Store:
    """The store's tables under one folder, plus the typed catalog, reviews and
    profiles built from them. Nothing is read until a job asks for it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        configure(spark)
        self.spark = spark
        self.base_dir = base_dir

    # Tables whose rows carry long text that every job parses.
    TEXT_TABLES = (T.GAME_ROWS, T.REVIEW_ROWS, T.APP_DETAILS, T.REVIEW_PAGES)

    def raw(self, name: str) -> DataFrame:
        df = T.read_table(self.spark, self.base_dir, name)
        return T.spread(df) if name in self.TEXT_TABLES else df

    @property
    def game_rows(self) -> DataFrame:
        return self.raw(T.GAME_ROWS)

    @property
    def review_rows(self) -> DataFrame:
        return self.raw(T.REVIEW_ROWS)

    @property
    def users(self) -> DataFrame:
        return self.raw(T.SITE_USERS)

    @property
    def preferences(self) -> DataFrame:
        return self.raw(T.USER_PREFERENCES)

    @property
    def vocabulary(self) -> DataFrame:
        return self.raw(T.LABEL_VOCABULARY)

    @property
    def lexicon(self) -> DataFrame:
        return self.raw(T.TERM_LEXICON)

    @cached_property
    def catalog(self) -> DataFrame:
        """The typed games table (first crawl of each appid)."""
        return C.catalog_import(self.game_rows)

    def catalog_of(self, *columns: str) -> DataFrame:
        """The typed games table with only ``columns`` (plus appid); only the raw
        columns they are parsed from are read."""
        return C.catalog_columns(self.game_rows, columns)

    @cached_property
    def reviews_with_rejects(self) -> DataFrame:
        rows = T.read_table(self.spark, self.base_dir, T.REVIEW_ROWS).count()
        parts = max(self.spark.sparkContext.defaultParallelism, rows // RV.PART_ROWS + 1)
        return RV.review_import_with_rejects(self.review_rows, self.game_rows.select("appid"), parts)

    @cached_property
    def reviews(self) -> DataFrame:
        """The typed reviews table (accepted rows only)."""
        return RV.accepted(self.reviews_with_rejects)

    @cached_property
    def profiles(self) -> DataFrame:
        return U.user_profiles(self.preferences)
