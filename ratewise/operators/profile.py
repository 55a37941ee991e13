"""Profiling operators: counts, ranks with ties, histograms, trends and column profiles.

All of them aggregate first and rank or reshape only the aggregate, so the rating rows are
read once per profile, partially aggregated per task (hot keys never gather in one task),
and only small per-key tables are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import split_labels
from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize_counted, scratch_folder


def value_counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; null is one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequency_order(counts: DataFrame, key: str, n: str = "n", position: str = "position") -> DataFrame:
    """Numbers the values 1, 2, … by descending count, then ascending value, null last.

    The window runs over the per-value aggregate, never over rating rows.
    """
    w = Window.orderBy(F.col(n).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn(position, F.row_number().over(w).cast("int"))


def top_with_ties(counts: DataFrame, key: str, k: int, n: str = "n", position: str = "position") -> DataFrame:
    """Values whose rank (1 + number of values with a larger count) is at most ``k``.

    Ties at the boundary are all kept, so more than ``k`` rows may come back.
    """
    w = Window.orderBy(F.col(n).desc())
    return counts.withColumn(position, F.rank().over(w).cast("int")).where(F.col(position) <= k)


def count_equal(df: DataFrame, column: str, values: Sequence[float]) -> DataFrame:
    """One row per given value with the number of rows equal to it (0 when none), one pass."""
    aggs = [F.count_if(F.col(column) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(values)]
    entries = [
        F.struct(F.lit(float(v)).alias(column), F.col(f"c{i}").cast("bigint").alias("n"))
        for i, v in enumerate(values)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def pattern_counts(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` contains each pattern as a case-sensitive substring.

    One pass with one conditional count per pattern; a row counts once per pattern it
    matches; null matches nothing.
    """
    aggs = [
        F.count_if(F.coalesce(F.col(column).contains(p), F.lit(False))).alias(f"c{i}")
        for i, p in enumerate(patterns)
    ]
    entries = [
        F.struct(F.lit(p).alias("pattern"), F.col(f"c{i}").cast("bigint").alias("n"))
        for i, p in enumerate(patterns)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def rows_of_large_groups(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """All rows whose ``key`` has at least ``min_rows`` rows.

    Counted with a partial aggregation and applied with a semi join, which tolerates one key
    holding a large share of the rows, unlike a window partitioned by the key. The large keys
    are written first: when they are few, as usual, they go to the rows and no row is moved.
    """
    big = value_counts(df, key).where(F.col("n") >= min_rows).select(key)
    big, n_keys = materialize_counted(big, scratch_folder(df.sparkSession, "large-groups"))
    return df.join(broadcast_if_small(big, rows=n_keys), key, "left_semi")


def label_counts(df: DataFrame, genres: str = "genres") -> DataFrame:
    """Rows per single label of a pipe-separated string; a null string is one null label."""
    labels = df.select(F.explode_outer(split_labels(genres)).alias("genre"))
    return value_counts(labels, "genre")


def log_histogram(counts: DataFrame, n: str = "n", bins: int = 20) -> DataFrame:
    """Histogram of ``log10(n)`` with ``bins`` bins centred on multiples of the width.

    With ``w = (max − min) / (bins − 1)`` each value goes to ``b = ceil(x / w − 0.5)``, the
    right-closed interval ``((b − 0.5)w, (b + 0.5)w]``. Every bin between the smallest and
    the largest occupied one is returned, empty bins with count 0. If ``w = 0`` there is one
    bin, 0, with ``lower = upper = min``. The range is two scalars read first; the per-bin
    counts are one partial aggregation.
    """
    spark = counts.sparkSession
    x = F.log10(F.col(n).cast("double"))
    lo, hi = counts.agg(F.min(x), F.max(x)).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    w = (hi - lo) / (bins - 1)
    if w == 0:
        return counts.agg(
            F.lit(0).alias("bin"),
            F.lit(lo).alias("lower"),
            F.lit(lo).alias("upper"),
            F.count(F.lit(1)).alias("count"),
        )
    bin_of = F.ceil(x / F.lit(w) - 0.5).cast("int")
    per_bin = counts.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    first_bin = int(math.ceil(lo / w - 0.5))
    last_bin = int(math.ceil(hi / w - 0.5))
    edges = spark.range(first_bin, last_bin + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(per_bin, "bin", "left").select(
        "bin",
        ((F.col("bin") - 0.5) * F.lit(w)).alias("lower"),
        ((F.col("bin") + 0.5) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def loess_curve(
    points: DataFrame, x: str, y: str, n_eval: int = 80, span: float = 0.75
) -> DataFrame:
    """Local quadratic regression with tricube weights, evaluated at evenly spaced points.

    At each evaluation point ``x0``, ``h`` is the distance to the ``floor(span·m)``-th nearest
    of the ``m`` points; a point at distance ``d < h`` has weight ``(1 − (d/h)³)³``. The fitted
    value is the intercept of the weighted least-squares quadratic in ``x − x0``, solved by
    Cramer's rule; null when fewer than three distinct points carry weight. ``points`` is one
    row per point (a per-year aggregate); the evaluation grid is exploded onto each point,
    ``n_eval × m`` rows in all.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"))
    lo, hi, m = pts.agg(F.min("px"), F.max("px"), F.count(F.lit(1))).first()
    if not m:
        return spark.createDataFrame([], "i int, x double, fitted double")
    step = (hi - lo) / (n_eval - 1)
    pairs = pts.select(
        "px", "py", F.explode(F.sequence(F.lit(0), F.lit(n_eval - 1))).alias("i")
    ).withColumn("x0", F.lit(lo) + F.col("i") * F.lit(step))
    pairs = pairs.withColumn("d", F.abs(F.col("px") - F.col("x0")))
    q = int(math.floor(m * span))
    nearest = Window.partitionBy("i").orderBy("d")
    pairs = pairs.withColumn("_r", F.row_number().over(nearest))
    h = pairs.where(F.col("_r") == q).select("i", F.col("d").alias("h"))
    pairs = pairs.join(h, "i", "left")
    ratio = F.col("d") / F.col("h")
    wt = F.when(F.col("d") < F.col("h"), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(F.lit(0.0))
    pairs = pairs.withColumn("w", wt).withColumn("u", F.col("px") - F.col("x0"))
    sums = pairs.groupBy("i", "x0").agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow(F.col("u"), k) * F.col("py")).alias(f"t{k}") for k in range(3)],
        F.count_distinct(F.when(F.col("w") > 0, F.col("px"))).alias("k"),
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))

    def det3(a, b, c, d, e, f, g, h_, i):
        return a * (e * i - f * h_) - b * (d * i - f * g) + c * (d * h_ - e * g)

    den = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    num = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    fitted = F.when((F.col("k") >= 3) & (den != 0), num / den)
    return sums.select(F.col("i").cast("int"), F.col("x0").alias("x"), fitted.alias("fitted"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's 1-based position, name, simple type name and null count, in one pass."""
    types = dict(df.dtypes)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("n_null"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_quantile_values(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles that are values present in the data, with exact ends.

    ``percentile_approx`` keeps a bounded sketch per task (relative rank error about
    ``1/accuracy``) instead of all values, so it suits inputs of any size.
    """
    row = df.agg(
        F.percentile_approx(F.col(column), list(probs), accuracy).alias("q"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
    )
    entries = []
    for i, p in enumerate(probs):
        v: Column = F.col("q")[i]
        if p <= 0:
            v = F.col("lo")
        elif p >= 1:
            v = F.col("hi")
        entries.append(F.struct(F.lit(float(p)).alias("p"), v.cast("double").alias("value")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
