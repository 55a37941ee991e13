"""Sums of hundreds of computed columns per key.

Spark's aggregates update one sum after the other for each row, which is slow for a whole grid of
penalties. Here tasks compute and sum the columns over batches of rows with numpy, and Spark's
aggregate only adds up what the tasks found per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.session import setting

# Rows of sums that a task holds before it passes them on.
HELD_ROWS = 100_000
# Rows whose columns are computed together, so that a key's rows meet before they are passed on.
ROWS_AT_ONCE = 50_000


def whole_batches(spark: SparkSession) -> AbstractContextManager:
    """Inside, tasks get batches limited by their number of rows only. Spark would otherwise measure
    the batch after every row, which takes most of the time of sums over narrow rows."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))


def sum_in_batches(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str], values: Callable[[pa.RecordBatch], Iterable[np.ndarray | pa.Array]]
) -> DataFrame:
    """``keys``, the number of rows ``_n`` and the sum of each of ``names`` per key.

    ``values`` computes the named columns of a batch, all of them doubles, with NaN for null. As in
    SQL, a null key is a group, nulls add nothing and a sum over nulls alone is null. Few rows leave
    a task if it has few keys or the rows of a key side by side. Best written inside
    ``whole_batches``.
    """
    keys, names = list(keys), list(names)
    summed = ["_n", *names]

    def merged(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in summed])
        return table.select([*keys, *[f"{c}_sum" for c in summed]]).rename_columns([*keys, *summed])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in _larger(batches):
            held.append(_summed(batch, keys, summed, values(batch)))
            if sum(x.num_rows for x in held) > HELD_ROWS:
                held = [merged(held)]
                if held[0].num_rows > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    types = [(k, rows.schema[k].dataType) for k in keys] + [("_n", T.LongType())] + [(c, T.DoubleType()) for c in names]
    schema = T.StructType([T.StructField(name, kind) for name, kind in types])
    return rows.mapInArrow(partial, schema).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in summed])


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``ROWS_AT_ONCE``, none of them empty."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, size = [], 0
    if size:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _summed(batch: pa.RecordBatch, keys: list[str], names: list[str], values: Iterable[np.ndarray | pa.Array]) -> pa.Table:
    """One row per key of the batch: its rows and the sum of each column."""
    code = np.zeros(batch.num_rows, np.int64)
    for k in keys:
        column = batch.column(k).dictionary_encode(null_encoding="encode")
        code = code * len(column.dictionary) + column.indices.to_numpy()
    _, first, group = np.unique(code, return_index=True, return_inverse=True)
    n = len(first)

    def total(x: np.ndarray) -> pa.Array:
        sums = np.bincount(group, x, n) if n > 1 else x.sum(keepdims=True)
        if not np.isnan(sums).any():
            return pa.array(sums)
        known = ~np.isnan(x)
        return pa.array(np.bincount(group[known], x[known], n), mask=np.bincount(group[known], minlength=n) == 0)

    found = [batch.column(k).take(pa.array(first)) for k in keys]
    return pa.table([*found, pa.array(np.bincount(group, minlength=n)), *[total(np.asarray(x)) for x in values]], names=[*keys, *names])
