"""How rows look up keys in other tables, and how partitioned tables are written."""

import pytest

from ratewise.operators import joins
from ratewise.operators.batch_sums import whole_batches
from ratewise.operators.joins import lookup_join
from ratewise.session import materialize, scratch_folder


@pytest.mark.parametrize("null_safe", [False, True])
def test_rows_are_not_sorted_to_look_up_a_large_table(spark, monkeypatch, null_safe):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, x string")
    table = spark.createDataFrame([(1, 10), (3, 30), (None, 40)], "k long, y long")
    found = lookup_join(rows, table, ["k"], null_safe=null_safe, measure=True)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    expected = [("a", 10), ("b", None), ("c", None), ("d", 40 if null_safe else None)]
    assert sorted((r.x, r.y) for r in found.collect()) == expected


def test_settings_of_the_session_are_put_back(spark):
    keys = ["spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.maxConcurrentOutputFileWriters"]
    before = [spark.conf.get(k, None) for k in keys]
    with pytest.raises(RuntimeError), whole_batches(spark):
        assert spark.conf.get(keys[0]) != before[0]
        raise RuntimeError
    # More values than files that a task keeps open.
    rows = spark.range(100).selectExpr("id", "id % 20 AS part")
    written = materialize(rows, scratch_folder(spark, "parts"), partition_by=["part"])
    assert sorted(tuple(r) for r in written.select("id", "part").collect()) == [(i, i % 20) for i in range(100)]
    assert [spark.conf.get(k, None) for k in keys] == before
