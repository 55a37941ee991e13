"""Levels of a key's mean rating over time: where it changed for good.

The months of a key are cut into consecutive levels so that the squared deviations from the
levels' means, plus a charge for every further level, are lowest. The charge grows with the
key's own variance and the logarithm of its rows, so that noise alone makes no level.

Ratings are summed per key and month first, combined per task before the shuffle. What is left
of a key is one row per calendar month, however many ratings it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_date

# Variances that one further level must save, per unit of ln(rows).
CHARGE = 3.0
# Costs that differ by less, relative to the whole, are equal; then the fewer levels win.
_TIE = 1e-12


def level_starts(n: np.ndarray, total: np.ndarray, squares: int, charge: float = CHARGE) -> list[int]:
    """The places where levels begin, the first of them 0.

    ``n`` and ``total`` are counts and sums of whole-number scores per month in time order,
    ``squares`` the sum of all squared scores.
    """
    rows, whole = int(n.sum()), int(total.sum())
    spread = rows * squares - whole * whole
    if spread == 0:
        return [0]
    mean = whole / rows
    price = charge * spread / rows**2 * np.log(rows)
    counts = np.concatenate([[0], np.cumsum(n)]).astype(float)
    # Sums of deviations from the overall mean stay small, and so do their rounding errors.
    sums = np.concatenate([[0.0], np.cumsum(total - n * mean)])
    best, begin = np.zeros(len(counts)), np.zeros(len(counts), int)
    for end in range(1, len(counts)):
        saved = (sums[end] - sums[:end]) ** 2 / (counts[end] - counts[:end])
        cost = best[:end] - saved + price * (np.arange(end) > 0)
        begin[end] = np.flatnonzero(cost <= cost.min() + _TIE * spread / rows)[0]
        best[end] = cost[begin[end]]
    starts, at = [], len(n)
    while at:
        at = int(begin[at])
        starts.append(at)
    return starts[::-1]


def mean_levels(ratings: DataFrame, key: str, charge: float = CHARGE) -> DataFrame:
    """``key, level, first_month, last_month, n_ratings, mean_rating``: one row per level.

    ``ratings`` has ``rating`` in half stars and ``ts``. A key whose mean never changed has one
    row, and so has one whose ratings are all equal. Without ratings there are no rows.
    """
    score = (F.col("rating") * 2).cast("long")
    months = ratings.groupBy(key, F.trunc(utc_date("ts"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares")
    )
    series = F.sort_array(F.collect_list(F.struct("month", "n", "total")))
    histories = months.groupBy(key).agg(series.alias("months"), F.sum("squares").alias("squares"))

    @F.pandas_udf("array<int>")
    def starts(n: pd.Series, total: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([level_starts(*of_key, charge) for of_key in zip(n, total, squares)], dtype=object)

    cut = histories.withColumn("starts", starts("months.n", "months.total", "squares"))
    levels = cut.select(key, F.posexplode("starts").alias("place", "begin"), "months", "starts")
    end = F.coalesce(F.get("starts", F.col("place") + 1), F.size("months"))
    own = F.slice("months", F.col("begin") + 1, end - F.col("begin"))

    def total(field: str) -> F.Column:
        return F.aggregate("own", F.lit(0).cast("long"), lambda all_, m: all_ + m[field])

    return levels.select(key, (F.col("place") + 1).alias("level"), own.alias("own")).select(
        key,
        "level",
        F.get("own.month", F.lit(0)).alias("first_month"),
        F.element_at("own.month", -1).alias("last_month"),
        total("n").alias("n_ratings"),
        (total("total") / total("n") / 2).alias("mean_rating"),
    )
