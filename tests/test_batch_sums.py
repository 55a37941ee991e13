"""Sums of computed columns per key, against plain sums."""

import pyarrow.compute as pc
import pytest

from ratewise.operators import batch_sums
from ratewise.operators.batch_sums import sum_in_batches


@pytest.mark.parametrize("held", [3, 100_000])
def test_sums_per_key_equal_plain_sums(spark, monkeypatch, held):
    monkeypatch.setattr(batch_sums, "HELD_ROWS", held)
    rows = [(i % 7 or None, "ab"[i % 2], None if i % 5 == 0 else float(i)) for i in range(200)] + [(9, "a", None)]
    data = spark.createDataFrame(rows, "k long, s string, x double").repartition(3)

    def values(batch):
        x = batch.column("x")
        return [x, pc.multiply(x, x)]

    found = {(r.k, r.s): (r["_n"], r.total, r.squares) for r in sum_in_batches(data, ["k", "s"], ["total", "squares"], values).collect()}
    expected = {}
    for k, s in {row[:2] for row in rows}:
        group = [x for a, b, x in rows if (a, b) == (k, s)]
        known = [x for x in group if x is not None]
        expected[k, s] = (len(group), sum(known) if known else None, sum(x * x for x in known) if known else None)
    assert found == expected
