"""Plan checks (no Python in the hot path, passes independent of the grid) and file readers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import ratewise.operators.effects as effects
import ratewise.operators.profile as profile
from ratewise.plans import datasets as D
from ratewise.plans import explore, load, models
from ratewise.sources.catalogue import latest_catalogue, parse_movie_lines
from ratewise.sources.tables import read_movie_lines, read_ratings
from ratewise.sources.textfiles import rating_file_rejects, read_catalogue_file, read_rating_file


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [load.build_train_holdout, load.enrich_ratings, explore.top_titles, explore.heavy_user_genre_counts, models.sweep_full],
)
def test_no_python_evaluation_in_job_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_windows_never_run_over_rating_rows_in_one_partition(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in [explore.top_titles, explore.rating_distribution, explore.genre_frequency_order]:
        plan = _plan(job(spark, folder))
        # Ranking windows run on per-value aggregates, after a partial and a final aggregate.
        if "Window" in plan:
            assert plan.index("Window") < plan.index("HashAggregate")


def test_sweep_passes_do_not_grow_with_the_grid(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    train = D.train_features(spark, folder).select(*models.MODEL_COLUMNS)
    writes = []
    original = effects.materialize_counted

    def counting(df, path):
        writes.append(path)
        return original(df, path)

    monkeypatch.setattr(effects, "materialize_counted", counting)
    effects.fit_effect_models(train, {"m": (models.FULL, [1.0, 2.0])})
    small = len(writes)
    writes.clear()
    effects.fit_effect_models(train, {"m": (models.FULL, models.penalty_grid(0, 15, 0.25))})
    assert len(writes) == small == len(models.FULL)


def test_scan_reads_only_the_needed_columns(spark, data_root):
    plan = _plan(explore.approx_distinct_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_text_files_round_trip_to_the_line_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="textfiles-")
    lines = read_movie_lines(spark, folder).orderBy("line_no").collect()
    with open(os.path.join(work, "movies.dat"), "w", encoding="utf-8", newline="\n") as f:
        for r in lines:
            f.write(r["value"].replace("\n", " ") + "\n")
    ratings = read_ratings(spark, folder).where(F.col("rating").isNotNull()).collect()
    with open(os.path.join(work, "ratings.dat"), "w", encoding="utf-8") as f:
        for r in ratings:
            rating = repr(r["rating"]).removesuffix(".0")
            f.write(f"{r['user_id']}::{r['item_id']}::{rating}::{r['ts']}\n")

    cat = read_catalogue_file(spark, os.path.join(work, "movies.dat"))
    assert [r["line_no"] for r in cat.orderBy("line_no").collect()] == [r["line_no"] for r in lines]
    parsed_file = sorted(tuple(r) for r in parse_movie_lines(cat).collect())
    parsed_table = sorted(tuple(r) for r in load.parse_movie_lines(spark, folder).collect())
    assert parsed_file == parsed_table

    got = sorted(tuple(r) for r in read_rating_file(spark, os.path.join(work, "ratings.dat")).collect())
    assert got == sorted(tuple(r) for r in ratings)


def test_lines_of_several_catalogue_files_follow_the_order_of_their_names(spark, tmp_path):
    # Made-up listings; the second file is larger, so Spark reads it first.
    (tmp_path / "1.dat").write_text("1::Old (1990)::A\n2::Two (1991)::B\n")
    (tmp_path / "2.dat").write_text("1::New (1990)::A\n" + "".join(f"{i}::F (2000)::C\n" for i in range(3, 500)))
    lines = read_catalogue_file(spark, str(tmp_path))
    assert sorted(r["line_no"] for r in lines.collect()) == list(range(1, 501))
    titles = {r["item_id"]: r["title"] for r in latest_catalogue(parse_movie_lines(lines)).collect()}
    assert titles[1] == "New (1990)" and titles[2] == "Two (1991)"


def test_rating_file_lines_that_are_no_ratings_are_set_aside_with_a_reason(spark, tmp_path):
    # Made-up lines, most of them broken.
    lines = ["1::2::3.5::1000000000", "user9::1::4::1", "1::2::3", "", "1::2::good::5", "1::2::3::x"]
    (tmp_path / "r.dat").write_text("\n".join(lines) + "\n")
    assert [tuple(r) for r in read_rating_file(spark, str(tmp_path)).collect()] == [(1, 2, 3.5, 1000000000)]
    rejects = {r["value"]: r["reason"] for r in rating_file_rejects(spark, str(tmp_path)).collect()}
    assert rejects == dict(zip(lines[1:], ["bad_id", "field_count", "blank", "bad_rating", "bad_ts"]))


def test_rows_stay_in_place_when_few_groups_are_large(spark):
    rows = spark.range(1000).selectExpr("id % 10 * (id % 2) AS user_id", "id")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        large = profile.rows_of_large_groups(rows, "user_id", 200)
        assert "SortMergeJoin" not in _plan(large)
        assert large.count() == 500
    finally:
        spark.conf.set(limit, before)
