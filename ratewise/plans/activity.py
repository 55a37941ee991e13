"""Jobs about how and when people rate: sittings, what was known before each rating, audiences,
lasting changes of a film's rating, and cohorts of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_year
from ratewise.operators import audience, levels, time_slices
from ratewise.plans.models import GUEST_USER
from ratewise.session import dataset_folder, materialize, scratch_folder
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_ratings

# A longer pause between two ratings begins a new sitting.
SITTING_GAP = 1800


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings grouped into sittings, to see how people rate in bursts."""
    return time_slices.sittings(valid_ratings(read_ratings(spark, data_dir)), SITTING_GAP)


def rating_as_of_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with what was known about its user and film just before it, so that models
    can learn from it without seeing the future."""
    rows = valid_ratings(read_ratings(spark, data_dir)).select("user_id", "item_id", "rating", "ts")
    rows = time_slices.known_before(time_slices.known_before(rows, "user_id"), "item_id")

    def mean(key: str) -> F.Column:
        return F.when(F.col(f"{key}_n") > 0, F.col(f"{key}_total") / F.col(f"{key}_n"))

    return rows.select(
        "user_id", "item_id", "rating", "ts",
        F.col("user_id_n").alias("user_n"), mean("user_id").alias("user_mean"),
        F.col("item_id_n").alias("item_n"), mean("item_id").alias("item_mean"),
        (F.col("ts") - F.col("user_id_last")).alias("user_gap"),
    )


def distinct_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film and year with ratings, about how many different users rated it in that year,
    in its last 90 days and up to its end, all from stored daily summaries."""
    daily = audience.add_days(valid_ratings(read_ratings(spark, data_dir)), dataset_folder(spark, data_dir, "audience"))
    last_days = F.dayofyear("day") > F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) - 90
    yearly = (
        daily.withColumn("year", F.year("day"))
        .groupBy("item_id", "year")
        .agg(
            audience.different_users().alias("users_year"),
            audience.different_users(last_days).alias("users_last_90_days"),
            F.hll_union_agg("users").alias("users"),
        )
    )
    so_far = Window.partitionBy("item_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return yearly.withColumn("users_so_far", estimate).drop("users")


def film_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each film kept one mean rating, to find the months in which it changed
    for good. A film without such a month has one row."""
    return levels.mean_levels(valid_ratings(read_ratings(spark, data_dir)), "item_id")


def rating_trend_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings per year and per year in which the users began, to tell whether ratings fell
    because users grew stricter or because newcomers rate lower.

    ``mean_vs_film`` compares each rating with its film's mean, so that the choice of films does
    not count. The guest account and ratings without a time are left out.
    """
    folder = scratch_folder(spark, "cohorts")
    rows = valid_ratings(read_ratings(spark, data_dir)).where((F.col("user_id") != GUEST_USER) & (F.col("ts") != 0))
    rows = rows.select("user_id", "item_id", "rating", utc_year("ts").alias("year"))
    users = materialize(rows.groupBy("user_id").agg(F.min("year").alias("cohort_year")), f"{folder}/users")
    seen = rows.join(users, "user_id").groupBy("cohort_year", "year", "user_id", "item_id")
    seen = materialize(seen.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), f"{folder}/seen")

    films = seen.groupBy("item_id").agg((F.sum("total") / F.sum("n")).alias("film_mean"))
    per_film = seen.groupBy("cohort_year", "year", "item_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    ratings = per_film.join(films, "item_id").groupBy("cohort_year", "year").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        (F.sum(F.col("total") - F.col("n") * F.col("film_mean")) / F.sum("n")).alias("mean_vs_film"),
    )
    active = seen.select("cohort_year", "year", "user_id").distinct().groupBy("cohort_year", "year")
    return (
        ratings.join(active.agg(F.count(F.lit(1)).alias("n_active")), ["cohort_year", "year"])
        .join(users.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("n_cohort")), "cohort_year")
        .select("cohort_year", "year", "n_cohort", "n_active", "n_ratings", "mean_rating", "mean_vs_film")
    )
