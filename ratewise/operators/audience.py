"""Stored daily summaries of who rated a film, and estimates for any range of days from them.

A summary is a HyperLogLog sketch of the users of one film and day. Sketches can be merged, so a
user who comes back on another day counts once, and no range needs the ratings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_date
from ratewise.operators.joins import broadcast_if_small

SCHEMA = "item_id long, day date, users binary"
# Registers as a power of two: a relative error of about 0.8%.
PRECISION = 14


def read_audience(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored under ``path``."""
    return spark.read.schema(SCHEMA).parquet(path)


def add_days(ratings: DataFrame, path: str) -> DataFrame:
    """Stores summaries for the days of ``ratings`` that ``path`` does not have yet, and returns
    all of them. A day is added when it is over; stored days stay as they are."""
    spark = ratings.sparkSession
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)
    days = broadcast_if_small(read_audience(spark, path).select("day").distinct())
    new = ratings.withColumn("day", utc_date("ts")).join(days, "day", "left_anti")
    sketch = F.hll_sketch_agg("user_id", PRECISION).alias("users")
    new.groupBy("item_id", "day").agg(sketch).write.mode("append").parquet(path)
    return read_audience(spark, path)


def different_users(days: Column | None = None) -> Column:
    """An aggregate over summaries: how many different users rated on the ``days`` for which the
    condition holds, or on any."""
    sketches = F.col("users") if days is None else F.when(days, F.col("users"))
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
