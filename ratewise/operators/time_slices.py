"""What came before each rating, and sittings of ratings, in order of time per key.

Most keys have few rows, so one task passes over all rows of such a key in order. Some have far
more: a guest account holds a tenth of all rows. Rows of these are ordered only within one day of
their key, and what passes from day to day goes over one row per day, or over sittings, of which
a day has at most one per gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import SECONDS_PER_DAY
from ratewise.session import materialize, scratch_folder

# Rows of one key beyond which its days are spread over tasks.
LARGE_KEY = 100_000


def _day() -> Column:
    return F.floor(F.col("ts") / SECONDS_PER_DAY)


def _large_keys(rows: DataFrame, key: str, large: int) -> DataFrame:
    """The values of ``key`` with more than ``large`` rows: few, as each has so many."""
    counts = rows.groupBy(key).count().where(F.col("count") > large)
    return F.broadcast(materialize(counts.select(key), scratch_folder(rows.sparkSession, "large-keys")))


def known_before(rows: DataFrame, key: str, large: int = LARGE_KEY) -> DataFrame:
    """``rows`` with ``<key>_n, <key>_total, <key>_last``: number, sum of ratings and latest time
    of the rows of the same ``key`` with a smaller ``ts``. Rows of one time don't see each other.
    Rows without a key or time are left out.
    """
    n, total, last = (f"{key}_{x}" for x in ("n", "total", "last"))
    summaries = {n: F.count(F.lit(1)), total: F.sum("rating"), last: F.max("ts")}
    rows = rows.dropna(subset=[key, "ts"])
    keys = _large_keys(rows.select(key), key, large)
    # The rows of other keys lie in one slice, without a day.
    sliced = rows.join(keys.withColumn("_large", F.lit(True)), key, "left")
    sliced = sliced.withColumn("_day", F.when(F.col("_large"), _day())).drop("_large")
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day = rows.join(keys, key, "left_semi").groupBy(key, _day().alias("_day")).agg(*[s.alias(c) for c, s in summaries.items()])
    carried = day.select(
        key, "_day", F.sum(n).over(days).alias("_n"), F.sum(total).over(days).alias("_total"), F.max(last).over(days).alias("_last")
    )
    within = Window.partitionBy(key, "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    own = sliced.withColumns({c: s.over(within) for c, s in summaries.items()})
    zero, none = F.lit(0).cast("long"), F.lit(0.0)
    return own.join(carried, [key, "_day"], "left").withColumns(
        {
            n: F.col(n) + F.coalesce("_n", zero),
            total: F.coalesce(total, none) + F.coalesce("_total", none),
            last: F.coalesce(last, "_last"),
        }
    ).drop("_day", "_n", "_total", "_last")


def sittings(rows: DataFrame, gap: int, large: int = LARGE_KEY) -> DataFrame:
    """One row per sitting of a user: ratings with at most ``gap`` seconds from one to the next.

    Columns: ``user_id, start_ts, end_ts, n_ratings, n_items, mean_rating``. Rows without a user
    or time are left out.
    """
    rows = rows.dropna(subset=["user_id", "ts"])
    users = _large_keys(rows.select("user_id"), "user_id", large)
    whole = _films_by_part(rows.join(users, "user_id", "left_anti"), gap, ["user_id"])
    start = F.min("first").alias("start_ts")
    whole = whole.groupBy("user_id", "_part").agg(start, *_summary()).drop("_part")
    return whole.unionByName(_sittings_by_day(rows.join(users, "user_id", "left_semi"), gap))


def _summary() -> list[Column]:
    """What is told of a sitting, from one row per film in it."""
    return [
        F.max("last").alias("end_ts"),
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    ]


def _films_by_part(rows: DataFrame, gap: int, within: list[str]) -> DataFrame:
    """Per film of each part of ``within`` that has no longer pause than ``gap``: ``first`` and
    ``last`` time, ``n`` ratings and their ``total``. Parts are numbered by ``_part``."""
    in_order = Window.partitionBy(*within).orderBy("ts")
    starts = F.coalesce(F.col("ts") - F.lag("ts").over(in_order) > gap, F.lit(True)).cast("int")
    # Rows of one time share a range frame, so they get one number however they are ordered.
    numbered = rows.withColumn("_starts", starts).withColumn(
        "_part", F.sum("_starts").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*within, "_part", "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def _sittings_by_day(rows: DataFrame, gap: int) -> DataFrame:
    """``sittings`` of users with very many rows: parts of days that are then put together."""
    part = ["user_id", "_day", "_part"]
    films = _films_by_part(rows.withColumn("_day", _day()), gap, part[:2])
    parts = films.groupBy(*part).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    continued = F.col("first") - F.lag("last").over(in_order) <= gap
    begun = parts.withColumn("_begin", F.when(F.coalesce(continued, F.lit(False)), None).otherwise(F.col("first")))
    start = F.last("_begin", ignorenulls=True).over(in_order).alias("start_ts")
    return (
        films.join(begun.select(*part, start), part)
        .groupBy("user_id", "start_ts", "item_id")
        .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("user_id", "start_ts")
        .agg(*_summary())
    )
