"""CSV exports of the catalog and reviews: declared all-text schemas, header,
quoted fields with doubled quotes and line breaks inside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ludus.operators.catalog import RAW_CATALOG_COLUMNS

RAW_REVIEW_CSV_COLUMNS = ["appid", "review_id", "author_id", "is_recommended", "playtime_forever", "review_text"]


def all_text_schema(columns, long_columns=("appid",)) -> StructType:
    return StructType(
        [StructField(c, LongType() if c in long_columns else StringType(), True) for c in columns]
    )


CATALOG_CSV_SCHEMA = all_text_schema(RAW_CATALOG_COLUMNS)
REVIEW_CSV_SCHEMA = all_text_schema(RAW_REVIEW_CSV_COLUMNS)

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder with a declared schema (no inference). A
    byte-order mark at the start of a file does not change the header."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CATALOG_CSV_SCHEMA)


def scan_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REVIEW_CSV_SCHEMA)


def write_csv(df: DataFrame, path: str, mode: str, columns=None) -> None:
    """Write ``df`` as CSV part files with a header and a fixed column order.
    Empty text and NULL are both written as an empty field."""
    cols = list(columns or df.columns)
    df.select(*cols).write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def sink_catalog_csv(df: DataFrame, path: str, mode: str) -> None:
    write_csv(df.select(*[df[c].cast("string") if c != "appid" else df[c] for c in RAW_CATALOG_COLUMNS]), path, mode)
