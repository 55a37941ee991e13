"""Properties of the split, and brute-force checks of jobs that have no reference SQL."""

import datetime as dt
import glob
import math
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise.operators.split import repair_cold_start, stratified_sample, unseen_keys
from ratewise.plans import explore, models
from ratewise.plans import datasets as D
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_ratings

SCHEMA = "user_id long, item_id long, rating double, ts long"


def _sample_rows(df, **kw):
    out = stratified_sample(df, "rating", ["user_id", "item_id", "ts"], **kw)
    return sorted(tuple(r) for r in out.select("user_id", "item_id", "rating", "ts", "stratum", "in_sample").collect())


@pytest.fixture(scope="module")
def sample_input(spark, data_root):
    return valid_ratings(read_ratings(spark, f"{data_root}/sf0.01"))


def test_sample_is_a_partition_with_exact_quotas(spark, sample_input):
    out = stratified_sample(sample_input, "rating", ["user_id", "item_id", "ts"])
    assert out.count() == sample_input.count()
    per = out.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.count_if("in_sample").alias("k")).collect()
    assert len(per) <= 4
    for r in per:
        assert r["k"] == math.ceil(r["n"] * 0.1)


def test_hash_refinement_and_partitioning_do_not_change_the_sample(spark, sample_input):
    plain = _sample_rows(sample_input, straddle_max_rows=10_000_000)
    refined = _sample_rows(sample_input.repartition(7), straddle_max_rows=20)
    assert plain == refined


def test_identical_rows_straddling_the_quota_are_split_exactly(spark):
    # Made-up rows: one rating repeated 50 times plus a few others, all in one stratum.
    rows = [(1, 1, 4.0, 100)] * 50 + [(2, i, 4.0, 100 + i) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = stratified_sample(df, "rating", ["user_id", "item_id", "ts"], straddle_max_rows=5)
    assert out.count() == 80
    assert out.where("in_sample").count() == 8


def test_all_equal_ratings_make_one_stratum_and_a_single_row_is_held_out(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 5)], SCHEMA)
    out = stratified_sample(df, "rating", ["user_id", "item_id", "ts"]).collect()
    assert [(r["stratum"], r["in_sample"]) for r in out] == [(0, True)]


def test_cold_start_repair_returns_every_row_of_an_unseen_item(spark):
    flagged = spark.createDataFrame(
        [(1, 7, True), (2, 7, True), (1, 8, False), (2, 8, False), (1, 9, True)],
        "user_id long, item_id long, in_sample boolean",
    )
    unseen = unseen_keys(flagged, ["user_id", "item_id"])
    out = {(r["user_id"], r["item_id"]): (r["split"], r["returned"]) for r in repair_cold_start(flagged, unseen).collect()}
    assert out[(1, 7)] == ("train", "item") and out[(2, 7)] == ("train", "item")
    assert out[(1, 9)] == ("train", "item")
    assert out[(1, 8)] == ("train", None)


def test_holdout_keys_all_occur_in_train(spark, data_root):
    rows = D.split_rows(spark, f"{data_root}/sf0.01")
    train = rows.where("split = 'train'")
    hold = rows.where("split = 'holdout'")
    assert hold.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert hold.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_sweep_matches_a_plain_per_penalty_loop(spark, data_root):
    import numpy as np

    folder = f"{data_root}/sf0.001"
    tr = D.train_features(spark, folder).select("item_id", "user_id", "rating").toPandas()
    ho = D.holdout_features(spark, folder).select("item_id", "user_id", "rating").toPandas()
    curve = {r["penalty"]: r["rmse"] for r in models.sweep_item_user(spark, folder).collect()}
    mu = tr.rating.mean()
    for lam in [0.0, 2.5, 7.25, 15.0]:
        g = tr.assign(res=tr.rating - mu).groupby("item_id").res
        b1 = g.sum() / (g.count() + lam)
        tr2 = tr.assign(res=tr.rating - mu - tr.item_id.map(b1))
        g2 = tr2.groupby("user_id").res
        b2 = g2.sum() / (g2.count() + lam)
        pred = mu + ho.item_id.map(b1) + ho.user_id.map(b2)
        assert curve[lam] == pytest.approx(float(np.sqrt(((ho.rating - pred) ** 2).mean())), abs=1e-9)


def _land(spark, folder, batches):
    """Writes each batch of made-up delivered lines as one file, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for n, rows in batches:
        path = f"{folder}/part-{n:03d}.parquet"
        table = pa.table(
            {
                "file_name": [r[0] for r in rows],
                "line_no": pa.array([r[1] for r in rows], pa.int32()),
                "value": [r[2] for r in rows],
                "received_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            }
        )
        pq.write_table(table, path)
        stamp = 1_500_000_000 + n
        os.utime(path, (stamp, stamp))


def test_a_job_fits_only_the_model_it_needs(spark, data_root, tmp_path):
    for table in ("ratings", "movie_lines"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", tmp_path)
    folder = str(tmp_path)
    alone = {r["item_id"]: r["effect"] for r in models.item_effects(spark, folder).collect()}
    assert not D.has_object(spark, folder, "standard_models")
    models.standard_models(spark, folder)
    shared = {r["item_id"]: r["effect"] for r in models.item_effects(spark, folder).collect()}
    assert alone == pytest.approx(shared)


def test_explore_job_writes_every_profile(spark, data_root):
    out = explore.explore_training_set(spark, f"{data_root}/sf0.001").collect()
    assert {r["profile"] for r in out} == set(explore.EXPLORE_PROFILES)
    assert all(r["n_rows"] > 0 for r in out)


def test_trend_matches_a_direct_local_quadratic_fit(spark, data_root):
    import numpy as np

    folder = f"{data_root}/sf0.01"
    pts = sorted((r["year"], r["mean_rating"]) for r in explore.mean_rating_by_rating_year(spark, folder).collect())
    xs = np.array([p[0] for p in pts], dtype=float)
    ys = np.array([p[1] for p in pts])
    q = int(math.floor(0.75 * len(xs)))
    got = {r["i"]: r for r in explore.rating_trend_smooth(spark, folder).collect()}
    assert len(got) == 80
    for i in range(80):
        x0 = xs.min() + i * (xs.max() - xs.min()) / 79
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        u = xs - x0
        design = np.vstack([np.ones_like(u), u, u * u]).T
        coef = np.linalg.solve(design.T @ (w[:, None] * design), design.T @ (w * ys))
        assert got[i]["x"] == pytest.approx(x0, abs=1e-9)
        assert got[i]["fitted"] == pytest.approx(coef[0], abs=1e-7)


def test_error_by_activity_band_matches_pandas(spark, data_root):
    import numpy as np

    folder = f"{data_root}/sf0.001"
    got = {(r["band"], r["model"]): (r["n"], r["rmse"]) for r in models.holdout_error_by_activity(spark, folder).collect()}
    preds = models.predict_holdout(spark, folder).toPandas()
    activity = D.train(spark, folder).groupBy("user_id").count().toPandas()
    df = preds.merge(activity, on="user_id")
    df["band"] = np.floor(np.log2(df["count"].astype(float))).astype(int)
    columns = ["pred_mean", "pred_item", "pred_item_user", "pred_item_user_year", "pred_full"]
    expected = {}
    for (name, _), col in zip(models.MODEL_NAMES, columns):
        for band, part in df.groupby("band"):
            expected[(band, name)] = (len(part), float(np.sqrt(((part.rating - part[col]) ** 2).mean())))
    assert set(got) == set(expected)
    for k, (n, rmse) in expected.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(rmse, abs=1e-9)
