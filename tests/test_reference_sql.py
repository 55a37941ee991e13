"""Each job against its reference SQL, run in DuckDB over the same input tables."""

import pytest

from compare import assert_same_rows, duck_for
from ratewise.plans import  load, load_sql


def test_split_matches_reference_sql_at_larger_scale(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = load.build_train_holdout(spark, path).collect()
    expected = duck_for(path).execute(load_sql.BUILD_TRAIN_HOLDOUT_SQL).fetchall()
    assert_same_rows(got, expected)
