"""Taste factors: what users and films have in common beyond their average effects."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import materialize, scratch_folder

# Low bits of monotonically_increasing_id that count the rows of one partition.
ROW_BITS = 33


def number_values(rows: DataFrame, column: str, name: str, folder: str) -> DataFrame:
    """``column, name``: the distinct values of ``column``, numbered from 0 without gaps."""
    values = rows.select(column).distinct().withColumn("_id", F.monotonically_increasing_id())
    values = materialize(values, f"{folder}/{name}").withColumn("_part", F.shiftright("_id", ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition that wrote values, so the running total is over a small table.
    parts = values.groupBy("_part").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    place = F.col("_before") + F.col("_id") - F.shiftleft("_part", ROW_BITS)
    return values.join(F.broadcast(parts), "_part").select(column, place.cast("int").alias(name))


def fit_taste_factors(residuals: DataFrame, rank: int = 8, penalty: float = 0.2, steps: int = 10) -> DataFrame:
    """``kind, id, factors`` for every user and film in ``user_id, item_id, residual``.

    The dot product of a user's and a film's factors estimates the residual. Rows with a null
    id or residual are left out, and repeated pairs count once, with their mean.
    """
    folder = scratch_folder(residuals.sparkSession, "factors")
    pairs = residuals.dropna().groupBy("user_id", "item_id").agg(F.avg("residual").alias("residual"))
    pairs = materialize(pairs, f"{folder}/pairs")
    if not pairs.head(1):
        return residuals.sparkSession.createDataFrame([], "kind string, id long, factors array<float>")
    users, items = number_values(pairs, "user_id", "user", folder), number_values(pairs, "item_id", "item", folder)
    # The solver takes 32-bit ids only.
    numbered = materialize(pairs.join(users, "user_id").join(items, "item_id").select("user", "item", "residual"), f"{folder}/numbered")
    als = ALS(rank=rank, regParam=penalty, maxIter=steps, userCol="user", itemCol="item", ratingCol="residual", seed=1)
    model = als.fit(numbered)
    found = [
        factors.join(ids.withColumnRenamed(name, "id"), "id").select(F.lit(name).alias("kind"), F.col(column).alias("id"), F.col("features").alias("factors"))
        for factors, ids, name, column in [(model.userFactors, users, "user", "user_id"), (model.itemFactors, items, "item", "item_id")]
    ]
    return materialize(found[0].unionByName(found[1]), f"{folder}/factors")
