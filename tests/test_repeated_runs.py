"""Jobs that run again: new deliveries, earlier copies, unfinished versions, old files."""

import os
from datetime import datetime

import pytest

from ratewise.operators.effects import penalty_grid
from ratewise.operators.joint import fit_joint_effects
from ratewise.session import input_name, publish_version, read_published

LINES = "file_name string, line_no int, value string, received_at timestamp"


def _lines(spark, *rows):
    return spark.createDataFrame([(f, n, v, datetime(2017, 1, day)) for f, n, v, day in rows], LINES)


def test_readers_ignore_a_version_that_was_not_finished(spark, tmp_path):
    base = str(tmp_path)
    publish_version(spark.range(10), base)
    spark.range(3).write.parquet(f"{base}/version=9999999999999999999")
    assert read_published(spark, base).count() == 10


def test_a_solver_that_does_not_converge_says_so(spark):
    rows = spark.createDataFrame([(i * i % 7, i % 5, float(i % 4)) for i in range(33)], "a long, b long, rating double")
    with pytest.raises(ArithmeticError):
        fit_joint_effects(rows, {"a": "a", "b": "b"}, {}, 1.0, max_iter=1)


def test_uris_do_not_depend_on_the_working_folder():
    assert input_name("hdfs:///warehouse/x/") == "hdfs:///warehouse/x"
    assert input_name("x") == os.path.abspath("x")


def test_a_grid_stays_below_its_stop():
    assert penalty_grid(0, 1, 0.35) == [0.0, 0.35, 0.7]
    assert penalty_grid(4, 5.5, 0.1)[-1] == 5.5 and len(penalty_grid(0, 15, 0.25)) == 61
