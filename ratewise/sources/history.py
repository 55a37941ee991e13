"""The rating history: validation, quarantine and enrichment with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import is_valid_rating
from ratewise.operators.joins import lookup_join

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is on the half-star scale; repeats are kept."""
    return ratings.where(is_valid_rating("rating")).select(*RATING_COLUMNS)


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rows set aside before any analysis, with ``null_rating`` or ``off_scale`` as reason."""
    reason = F.when(F.col("rating").isNull(), "null_rating").otherwise("off_scale")
    return ratings.where(~is_valid_rating("rating")).select(*RATING_COLUMNS, reason.alias("reason"))


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Adds title and genres to each rating, keeping ratings whose film is not listed.

    The catalogue has one row per item_id, so the join never adds rows. It is broadcast
    when its measured size allows, else shuffled; hot films are split by adaptive skew
    handling.
    """
    return lookup_join(ratings, catalogue.select("item_id", "title", "genres"), ["item_id"]).select(
        *ENRICHED_COLUMNS
    )


def orphan_rating_items(valid: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Films that carry ratings but have no catalogue entry, with row and user counts."""
    orphans = valid.join(catalogue.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def conflicting_ratings(valid: DataFrame) -> DataFrame:
    """User and film pairs rated more than once, with the spread of their scores.

    Valid ratings are half stars, so a bit for each value counts the distinct ones in the same
    pass as the other aggregates, with one shuffle.
    """
    return (
        valid.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, cast(rating * 2 as int))"))).cast("long").alias("n_distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )
