"""Exploratory jobs over the training rows: shapes, counts, distributions and trends.

Each job aggregates the training table once (partial aggregation per task, so a guest
account holding a tenth of the rows is merged from per-task partial counts) and ranks or
reshapes only the small aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_year
from ratewise.operators import profile as P
from ratewise.plans import datasets as D
from ratewise.session import dataset_folder, materialize
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_ratings

DATA_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres"]
# Substrings looked for in the genres string.
GENRE_PATTERNS = ["Drama", "Comedy", "Thriller", "Romance"]
# Star values counted by the equality check.
CHECKED_RATINGS = [0.0, 3.0]
HEAVY_USER_MIN_ROWS = 500
FIRST_RELEASE_YEAR = 1960


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training column with its position, type name and null count."""
    return P.column_profile(D.train(spark, data_dir), DATA_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The first ``k`` training rows ordered by user, film, time and rating.

    ``limit`` after ``orderBy`` runs as a per-task top-k and a merge of those few rows, not a sort.
    """
    order = ["user_id", "item_id", "ts", "rating"]
    top = D.train(spark, data_dir).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *DATA_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct users, films and titles (a null title counts as one)."""
    return D.train(spark, data_dir).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct(F.struct("title")).alias("n_titles"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value, numbered from the most frequent."""
    counts = P.value_counts(D.train(spark, data_dir), "rating")
    return P.frequency_order(counts, "rating").select("rating", "n", "position")


def top_ratings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most common star values, ties kept."""
    counts = P.value_counts(D.train(spark, data_dir), "rating")
    return P.top_with_ties(counts, "rating", k).select("rating", "n", "position")


def count_rating_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows equal to each checked star value (0 and 3), zero when absent."""
    return P.count_equal(D.train(spark, data_dir), "rating", CHECKED_RATINGS)


def genre_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose genres contain Drama, Comedy, Thriller or Romance."""
    return P.pattern_counts(D.train(spark, data_dir), "genres", GENRE_PATTERNS)


def top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated titles in training, ties kept; films sharing a title merge."""
    counts = P.value_counts(D.train(spark, data_dir), "title")
    return P.top_with_ties(counts, "title", k).select("title", "n", "position")


def item_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per film."""
    return P.value_counts(D.train(spark, data_dir), "item_id")


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per user."""
    return P.value_counts(D.train(spark, data_dir), "user_id")


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin log10 histogram of ratings per film."""
    return P.log_histogram(item_activity_counts(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin log10 histogram of ratings per user."""
    return P.log_histogram(user_activity_counts(spark, data_dir))


def heavy_user_rows(spark: SparkSession, data_dir: str, min_rows: int = HEAVY_USER_MIN_ROWS) -> DataFrame:
    """All training rows of users with at least ``min_rows`` training rows."""
    return P.rows_of_large_groups(D.train(spark, data_dir), "user_id", min_rows).select(*DATA_COLUMNS)


def heavy_user_genre_counts(
    spark: SparkSession, data_dir: str, min_rows: int = HEAVY_USER_MIN_ROWS
) -> DataFrame:
    """Rows per single genre label among heavy users, numbered from the most frequent."""
    counts = P.label_counts(heavy_user_rows(spark, data_dir, min_rows))
    return P.frequency_order(counts, "genre").select("genre", "n", "position")


def genre_frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre label numbered by how often training rows carry it."""
    counts = P.label_counts(D.train(spark, data_dir))
    return P.frequency_order(counts, "genre").select("genre", "n", "position")


def mean_rating_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating per UTC calendar year in which the rating was given."""
    return (
        D.train(spark, data_dir)
        .groupBy(utc_year("ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    )


def rating_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic trend through the yearly mean ratings at 80 evenly spaced points."""
    return P.loess_curve(mean_rating_by_rating_year(spark, data_dir), "year", "mean_rating")


def _recent_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.train_features(spark, data_dir).where(F.col("release_year") >= FIRST_RELEASE_YEAR)


def count_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per film release year, from 1960 on."""
    return P.value_counts(_recent_release_rows(spark, data_dir), "release_year")


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating per release year from 1960 on, weighted by rating rows."""
    return _recent_release_rows(spark, data_dir).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


def genre_string_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and films per whole genre combination (the genre effect's key)."""
    return D.train(spark, data_dir).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("n_items")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and films in the whole history (1% error)."""
    return read_ratings(spark, data_dir).agg(
        F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("users_est"),
        F.approx_count_distinct("item_id", 0.01).cast("bigint").alias("items_est"),
    )


def approx_rating_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile breakpoints of valid ratings, exact at 0 and 1."""
    return P.approx_quantile_values(
        valid_ratings(read_ratings(spark, data_dir)), "rating", [0.0, 0.25, 0.5, 0.75, 1.0]
    )


def approx_top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-rated titles of the whole history, counted per film first.

    Ratings are counted per film with partial aggregation, films are mapped to titles on
    the small per-film table, and only that is ranked, so no rating row is ever joined or
    shuffled. The counts are exact, which is within any overstatement bound.
    """
    per_item = P.value_counts(valid_ratings(read_ratings(spark, data_dir)), "item_id")
    cat = D.catalogue(spark, data_dir).select("item_id", "title")
    per_title = per_item.join(cat, "item_id", "left").groupBy("title").agg(
        F.sum("n").cast("bigint").alias("n_est")
    )
    w = Window.orderBy(F.col("n_est").desc(), F.col("title").asc_nulls_last())
    return per_title.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "title", "n_est"
    )


# Profiles written by the exploratory job, in order.
EXPLORE_PROFILES = {
    "preview_rows": preview_rows,
    "column_profile": column_profile,
    "distinct_counts": distinct_counts,
    "rating_distribution": rating_distribution,
    "top_ratings": top_ratings,
    "count_rating_equals": count_rating_equals,
    "genre_pattern_counts": genre_pattern_counts,
    "top_titles": top_titles,
    "item_activity_histogram": item_activity_histogram,
    "user_activity_histogram": user_activity_histogram,
    "heavy_user_genre_counts": heavy_user_genre_counts,
    "genre_frequency_order": genre_frequency_order,
    "mean_rating_by_rating_year": mean_rating_by_rating_year,
    "rating_trend_smooth": rating_trend_smooth,
    "count_by_release_year": count_by_release_year,
    "mean_by_release_year": mean_by_release_year,
}


def explore_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every profile of the training set and writes each as its own table.

    Returns one row per profile with the folder it was written to and its row count.
    """
    summaries = []
    for name, job in EXPLORE_PROFILES.items():
        path = dataset_folder(spark, data_dir, "explore", name)
        written = materialize(job(spark, data_dir), path)
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("profile"), F.lit(path).alias("path"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, summaries)
