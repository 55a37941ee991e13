"""Readers for the three input tables, each with an explicit schema.

* ``ratings``: the typed rating history, one row per rating event.
* ``movie_lines``: the film catalogue file, one row per raw text line.
* ``rating_lines``: rating files delivered after the history, one row per raw text line.

Declaring the schema at the reader means a changed file fails at the scan instead of
flowing through as a different type, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MOVIE_LINES_SCHEMA).parquet(table_path(data_dir, "movie_lines"))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RATING_LINES_SCHEMA).parquet(table_path(data_dir, "rating_lines"))
