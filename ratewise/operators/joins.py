"""Key lookups with a measured broadcast decision and null-safe matching.

Effect tables, the catalogue and other per-key tables are joined to rating rows many
times. A side is broadcast only after its size was measured and found under the bound;
otherwise both sides are shuffled and adaptive execution splits skewed partitions (a guest
account or a blockbuster film). Rating rows then look up a hash table of the other side's
partition, so they are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame, rows: int | None = None) -> int:
    """Row count times an assumed row width from the schema.

    ``rows`` is a known row count (e.g. observed while the table was written); without it
    the rows are counted, one job, meant for small written tables.
    """
    width = sum(_width(f.dataType) for f in df.schema.fields) + 8
    return (df.count() if rows is None else rows) * width


def _width(dt: T.DataType) -> int:
    """Assumed bytes per value: 8 for fixed-width types, 64 for strings and nested values."""
    if isinstance(dt, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
        return 64
    return 8


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is within ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df, rows) <= max_bytes else df


def lookup_table(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, one row per key, as a side to look keys up in: broadcast when small, else hashed by
    partition, which spares the rows that look them up a sort."""
    return F.broadcast(df) if estimated_bytes(df, rows) <= BROADCAST_MAX_BYTES else df.hint("shuffle_hash")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    measure: bool = False,
) -> DataFrame:
    """Joins ``right`` to ``left`` on ``keys``; the key columns appear once in the result.

    With ``null_safe`` a null key matches a null key, so "no value" forms one group, as
    when an effect is fitted for titles without a release year. With ``measure`` the right
    side is broadcast if its measured size is small enough, else hashed (``lookup_table``).
    """
    if measure:
        right = lookup_table(right)
    if not null_safe:
        return left.join(right, list(keys), how)
    names = {k: f"_rk{i}" for i, k in enumerate(keys)}
    renamed = right.select(*[F.col(c).alias(names.get(c, c)) for c in right.columns])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])
