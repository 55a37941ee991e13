"""Load jobs: catalogue parsing, validation and quarantine, enrichment and the split.

Every job takes the Spark session and the folder holding the input tables
(``ratings.parquet``, ``movie_lines.parquet``, ``rating_lines.parquet``) and returns a
DataFrame; jobs that publish a table also write it under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.plans import datasets as D
from ratewise.sources import catalogue as C
from ratewise.sources import history as H
from ratewise.sources.tables import read_movie_lines, read_ratings


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue line parsed into ``line_no, item_id, title, genres``."""
    return C.parse_movie_lines(read_movie_lines(spark, data_dir))


def catalogue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot serve as a film record; written as a quarantine table."""
    return D.memo_table(
        spark, data_dir, "catalogue_rejects", lambda: C.catalogue_rejects(read_movie_lines(spark, data_dir))
    )


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalogue film, read from its title."""
    return C.release_years(D.catalogue(spark, data_dir))


def item_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue film and genre label, with the label's position."""
    return C.item_genre_labels(D.catalogue(spark, data_dir))


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a null or off-scale rating, set aside with a reason."""
    return D.write_quarantine(spark, data_dir)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its film's title and genres (null when not listed)."""
    return H.enrich(H.valid_ratings(read_ratings(spark, data_dir)), D.catalogue(spark, data_dir))


def orphan_rating_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with ratings but no catalogue entry, with their row and user counts."""
    return H.orphan_rating_items(H.valid_ratings(read_ratings(spark, data_dir)), D.catalogue(spark, data_dir))


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and film pairs rated more than once, with how far their scores disagree."""
    return H.conflicting_ratings(H.valid_ratings(read_ratings(spark, data_dir)))


def build_train_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split job: valid, enriched ratings, each tagged 'train' or 'holdout'.

    Writes the train and holdout tables (one table partitioned by ``split``) and the
    quarantine of invalid ratings; a rerun overwrites them.
    """
    return D.split_rows(spark, data_dir).select(*D.SPLIT_COLUMNS)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw seeded stratified 10% sample, before cold-start repair, with its stratum."""
    return (
        D.split_rows(spark, data_dir)
        .where(F.col("in_sample"))
        .select(*D.SPLIT_COLUMNS[:6], F.col("stratum").cast("int"))
    )


def returned_to_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled rows moved back to train because their user or film is unseen in train."""
    return (
        D.split_rows(spark, data_dir)
        .where(F.col("returned").isNotNull())
        .select(*D.SPLIT_COLUMNS[:4], F.col("returned").alias("reason"))
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of train and holdout; both rows always present."""
    counts = D.split_rows(spark, data_dir).agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "holdout").alias("holdout"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows")),
                F.struct(F.lit("holdout").alias("split"), F.col("holdout").alias("n_rows")),
            )
        ).alias("e")
    ).select("e.split", F.col("e.n_rows").cast("bigint").alias("n_rows"), F.lit(6).alias("n_columns"))


def prepare_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and holdout rows plus release year and rating month; writes the feature tables."""
    return D.feature_tables(spark, data_dir).select(*D.FEATURE_COLUMNS)
