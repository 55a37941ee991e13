"""Seeded stratified holdout split and cold-start repair.

The holdout is stratified on the label: the 0, 25, 50, 75 and 100% quantiles of the label
(linear interpolation, duplicates dropped) cut it into at most four right-closed strata, and
each stratum gives up exactly ``ceil(n * fraction)`` rows. Within a stratum rows are ordered
by the md5 of ``seed:key columns`` and then by the columns themselves, which is reproducible
under any partitioning, unlike a seeded random sample.

Picking exactly the first ``q`` rows of a stratum must not sort the stratum in one task. The
hash is uniform, so the boundary is found by counting rows per hash bucket (one partial
aggregation per level over the data, results of bounded size) and descending into the one
bucket that straddles the quota until it is small. Only that bucket is ranked; identical rows
in it are counted together and re-expanded in chunks, so a row repeated millions of times
does not land in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import hash_order_key, hex_prefix_value
from ratewise.operators.joins import broadcast_if_small, lookup_join
from ratewise.session import materialize, scratch_folder

# Hash values are the first 15 hex digits (60 bits) of the md5 digest.
_HASH_BITS = 60
# Buckets per refinement level (12 bits).
_LEVEL_BITS = 12
# Rows of a straddling range that are ranked directly, without a further level.
STRADDLE_MAX_ROWS = 50_000
# Copies of one identical row re-expanded by one task.
_EXPAND_CHUNK = 100_000


# Label values beyond which quantiles and stratum sizes are computed by Spark aggregates
# instead of from the per-value counts.
_MAX_LOCAL_VALUES = 10_000
_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _interpolated(sorted_counts: list[tuple[float, int]], p: float) -> float:
    """The p-quantile at position (n − 1)·p with linear interpolation, from value counts."""
    n = sum(c for _, c in sorted_counts)
    position = (n - 1) * p
    lower, higher = math.floor(position), math.ceil(position)

    def value_at(rank: int) -> float:
        seen = 0
        for v, c in sorted_counts:
            seen += c
            if rank < seen:
                return v
        return sorted_counts[-1][0]

    lo_v, hi_v = value_at(lower), value_at(higher)
    if higher == lower:
        return lo_v
    return (higher - position) * lo_v + (position - lower) * hi_v


def label_summary(df: DataFrame, label: str) -> tuple[list[float], dict[float, int] | None]:
    """Distinct quartile breakpoints of ``label`` and, when few, its per-value counts.

    A label with few distinct values (star ratings have ten) is summarised by one grouped
    count; otherwise the exact ``percentile`` aggregate is used.
    """
    rows = df.groupBy(label).count().limit(_MAX_LOCAL_VALUES + 1).collect()
    if len(rows) <= _MAX_LOCAL_VALUES:
        counts = {r[label]: r["count"] for r in rows if r[label] is not None}
        if not counts:
            return [], counts
        ordered = sorted(counts.items())
        return sorted({_interpolated(ordered, p) for p in _PROBS}), counts
    return quantile_breakpoints(df, label), None


def quantile_breakpoints(df: DataFrame, label: str) -> list[float]:
    """Distinct 0/25/50/75/100% quantiles of ``label`` (exact, linear interpolation)."""
    row = df.agg(F.percentile(F.col(label), _PROBS).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(float(v) for v in row["q"]))


def stratum_of(value: float, breakpoints: Sequence[float]) -> int:
    return sum(1 for b in list(breakpoints)[1:-1] if value > b)


def stratum_column(label: str, breakpoints: Sequence[float]) -> F.Column:
    """Number of interior breakpoints strictly below the label: 0 for the lowest stratum."""
    interior = list(breakpoints)[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(F.col(label) > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


@dataclass
class _Range:
    lo: int
    hi: int
    need: int
    count: int


def _level_counts(ranked: DataFrame, ranges: dict[int, _Range], shift: int, limit: int) -> dict:
    active = [s for s, r in ranges.items() if r.count > limit and r.hi - r.lo > 1]
    if not active:
        return {}
    cond = None
    for s in active:
        r = ranges[s]
        c = (F.col("_stratum") == s) & (F.col("_hv") >= r.lo) & (F.col("_hv") < r.hi)
        cond = c if cond is None else cond | c
    lo_expr = F.lit(0).cast("bigint")
    for s in active:
        lo_expr = F.when(F.col("_stratum") == s, F.lit(ranges[s].lo)).otherwise(lo_expr)
    bucket = F.shiftright(F.col("_hv") - lo_expr, shift)
    rows = (
        ranked.where(cond)
        .groupBy("_stratum", bucket.alias("_bucket"))
        .count()
        .collect()
    )
    out: dict[int, dict[int, int]] = {s: {} for s in active}
    for r in rows:
        out[r["_stratum"]][r["_bucket"]] = r["count"]
    return out


def stratified_sample(
    df: DataFrame,
    label: str,
    key_cols: Sequence[str],
    fraction: float = 0.1,
    seed: int = 1,
    straddle_max_rows: int | None = None,
) -> DataFrame:
    """``df`` plus ``stratum`` (int) and ``in_sample`` (bool): the exact stratified sample.

    Within a stratum of ``n`` rows the first ``ceil(n * fraction)`` rows in the order
    (md5 of ``seed:key_cols``, then ``key_cols``, then the remaining columns) are sampled.
    Rows equal in every column are interchangeable, so the result is one fixed multiset.
    """
    limit = STRADDLE_MAX_ROWS if straddle_max_rows is None else straddle_max_rows
    spark = df.sparkSession
    cols = list(df.columns)
    order_cols = list(key_cols) + [c for c in cols if c not in key_cols]
    breakpoints, value_counts = label_summary(df, label)

    # The hash is computed once per row and written with the stratum; every later pass
    # reads the long hash prefix instead of hashing again.
    ranked = materialize(
        df.select(
            *cols,
            stratum_column(label, breakpoints).alias("_stratum"),
            hex_prefix_value(hash_order_key(seed, *key_cols), _HASH_BITS // 4).alias("_hv"),
        ),
        scratch_folder(spark, "hashed"),
    )

    if value_counts is not None:
        totals: dict[int, int] = {}
        for v, c in value_counts.items():
            s_ = stratum_of(v, breakpoints)
            totals[s_] = totals.get(s_, 0) + c
    else:
        totals = {r["_stratum"]: r["count"] for r in ranked.groupBy("_stratum").count().collect()}
    ranges = {
        s: _Range(0, 1 << _HASH_BITS, math.ceil(n * float(fraction)), n) for s, n in totals.items()
    }

    width_bits = _HASH_BITS
    while width_bits > 0:
        shift = max(width_bits - _LEVEL_BITS, 0)
        counts = _level_counts(ranked, ranges, shift, limit)
        if not counts:
            break
        for s, buckets in counts.items():
            r = ranges[s]
            before = 0
            chosen, chosen_count = max(buckets), 0
            for b in sorted(buckets):
                if before + buckets[b] >= r.need:
                    chosen, chosen_count = b, buckets[b]
                    break
                before += buckets[b]
            lo = r.lo + (chosen << shift)
            ranges[s] = _Range(lo, lo + (1 << shift), r.need - before, chosen_count)
        width_bits = shift

    # Rows below a stratum's range are sampled, rows above are not, rows inside are ranked.
    lo_expr = F.lit(None).cast("bigint")
    hi_expr = F.lit(None).cast("bigint")
    for s, r in ranges.items():
        lo_expr = F.when(F.col("_stratum") == s, F.lit(r.lo)).otherwise(lo_expr)
        hi_expr = F.when(F.col("_stratum") == s, F.lit(r.hi)).otherwise(hi_expr)
    placed = ranked.withColumn("_lo", lo_expr).withColumn("_hi", hi_expr)
    outside = placed.where((F.col("_hv") < F.col("_lo")) | (F.col("_hv") >= F.col("_hi"))).select(
        *cols, F.col("_stratum").alias("stratum"), (F.col("_hv") < F.col("_lo")).alias("in_sample")
    )

    inside = placed.where((F.col("_hv") >= F.col("_lo")) & (F.col("_hv") < F.col("_hi"))).withColumn(
        "_h", hash_order_key(seed, *key_cols)
    )
    copies = inside.groupBy("_stratum", "_h", *order_cols).agg(F.count(F.lit(1)).alias("_n"))
    need_expr = F.lit(0).cast("bigint")
    for s, r in ranges.items():
        need_expr = F.when(F.col("_stratum") == s, F.lit(r.need)).otherwise(need_expr)
    w = Window.partitionBy("_stratum").orderBy("_h", *order_cols)
    copies = copies.withColumn("_before", F.sum("_n").over(w) - F.col("_n")).withColumn(
        "_take", F.greatest(F.lit(0), F.least(F.col("_n"), need_expr - F.col("_before")))
    )
    # Copies of one row are re-expanded in chunks spread over tasks.
    chunked = copies.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / _EXPAND_CHUNK)))
    ).repartition("_h", "_chunk")
    expanded = chunked.withColumn(
        "_i",
        F.explode(
            F.sequence(
                F.col("_chunk") * _EXPAND_CHUNK,
                F.least(F.col("_n"), (F.col("_chunk") + 1) * _EXPAND_CHUNK) - 1,
            )
        ),
    ).select(
        *cols, F.col("_stratum").alias("stratum"), (F.col("_i") < F.col("_take")).alias("in_sample")
    )
    return outside.unionByName(expanded)


def unseen_keys(flagged: DataFrame, keys: Sequence[str], flag: str = "in_sample") -> DataFrame:
    """``kind, key``: values of each key column that occur only in flagged rows.

    One pass: every row contributes one entry per key column, and a partial aggregation
    per task keeps the shuffle to one row per distinct key and task.
    """
    entries = [
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("key"), (~F.col(flag)).alias("outside"))
        for k in keys
    ]
    seen = (
        flagged.select(F.explode(F.array(*entries)).alias("e"))
        .groupBy("e.kind", "e.key")
        .agg(F.max(F.col("e.outside").cast("int")).alias("_seen"))
    )
    return seen.where(F.col("_seen") == 0).select("kind", "key")


def repair_cold_start(
    flagged: DataFrame,
    unseen: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    flag: str = "in_sample",
    unseen_rows: int | None = None,
) -> DataFrame:
    """Adds ``split`` ('train'/'holdout') and ``returned`` (null, 'user', 'item', 'both').

    A sampled row stays in the holdout only if its user and its item both occur among the
    rows outside the sample; otherwise it returns to train, so every holdout key has a fitted
    effect. The decision uses the sample as drawn, before any row is returned. ``unseen``
    is the ``kind, key`` table of ``unseen_keys``; ``unseen_rows``, its known row count,
    bounds the size of both lookups so they need not be counted.
    """
    u = unseen.where(F.col("kind") == user_col).select(
        F.col("key").alias(user_col), F.lit(True).alias("_u_unseen")
    )
    i = unseen.where(F.col("kind") == item_col).select(
        F.col("key").alias(item_col), F.lit(True).alias("_i_unseen")
    )
    if unseen_rows is not None:
        u, i = broadcast_if_small(u, rows=unseen_rows), broadcast_if_small(i, rows=unseen_rows)
        j = lookup_join(lookup_join(flagged, u, [user_col]), i, [item_col])
    else:
        j = lookup_join(flagged, u, [user_col], measure=True)
        j = lookup_join(j, i, [item_col], measure=True)
    u_un = F.coalesce(F.col("_u_unseen"), F.lit(False))
    i_un = F.coalesce(F.col("_i_unseen"), F.lit(False))
    returned = (
        F.when(~F.col(flag), None)
        .when(u_un & i_un, "both")
        .when(u_un, "user")
        .when(i_un, "item")
    )
    split = F.when(F.col(flag) & ~u_un & ~i_un, "holdout").otherwise("train")
    return j.withColumn("split", split).withColumn("returned", returned).drop("_u_unseen", "_i_unseen")
