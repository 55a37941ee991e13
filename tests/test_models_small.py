"""Sequential effects on a hand-sized case with exact fractions, and the model rules."""

import math

import pytest
from pyspark.sql import functions as F

from ratewise.operators import effects
from ratewise.operators.effects import GROUP, effect_table, fit_effect_models, score_models
from ratewise.operators.joint import fit_joint_effects
from ratewise.operators.tuning import best_penalties, best_result_message

# Three films, three users: made-up titles and ratings small enough to solve by hand.
FILMS = {
    10: ("Action|Drama", 1995),
    20: ("Comedy", 1995),
    30: ("Comedy", 2001),
}
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 10, 4.5), (3, 20, 2.5)]
HOLDOUT = [(1, 30, 3.0), (2, 20, 2.5), (3, 30, 2.0)]


def _rows(spark, rows):
    data = [(u, i, r, FILMS[i][0], FILMS[i][1]) for u, i, r in rows]
    return spark.createDataFrame(data, "user_id long, item_id long, rating double, genres string, release_year int")


def _effects(model, stage, lam):
    st = model.stages[stage]
    return {r[st.key]: r["effect"] for r in effect_table(model, stage, lam).collect()}


def _rmse(spark, keys, lam, derived=()):
    models = fit_effect_models(_rows(spark, TRAIN), {"m": (keys, [lam])}, determined_by_first=derived)
    row = score_models(_rows(spark, HOLDOUT), models).collect()[0]
    return models["m"], row["rmse"]


def test_mean_only_rmse(spark):
    mu = 3.5
    err = [(r - mu) ** 2 for _, _, r in HOLDOUT]
    assert math.sqrt(sum(err) / 3) == pytest.approx(1.080123, abs=1e-6)


def test_item_effects_without_and_with_penalty(spark):
    m, rmse = _rmse(spark, ["item_id"], 0.0)
    assert _effects(m, 0, 0.0) == pytest.approx({10: 1.0, 20: -0.75, 30: -1.5})
    assert rmse == pytest.approx(0.595119, abs=1e-6)
    m, rmse = _rmse(spark, ["item_id"], 1.0)
    assert _effects(m, 0, 1.0) == pytest.approx({10: 0.75, 20: -0.5, 30: -0.75})
    assert rmse == pytest.approx(0.540062, abs=1e-6)


def test_user_after_item(spark):
    m, rmse = _rmse(spark, ["item_id", "user_id"], 1.0)
    assert _effects(m, 1, 1.0) == pytest.approx({1: 1 / 4, 2: -1 / 3, 3: -1 / 12})
    assert rmse == pytest.approx(0.396746, abs=1e-6)


@pytest.mark.parametrize("derived", [(), ("genres", "release_year")])
def test_year_after_item_and_user(spark, derived):
    m, rmse = _rmse(spark, ["item_id", "user_id", "release_year"], 1.0, derived)
    assert _effects(m, 2, 1.0) == pytest.approx({1995: 1 / 24, 2001: -5 / 24})
    assert rmse == pytest.approx(0.314576, abs=1e-6)


def test_a_model_takes_over_fitted_stages(spark):
    rows, keys = _rows(spark, TRAIN), ["item_id", "user_id", "release_year"]
    base = fit_effect_models(rows, {"base": (keys[:2], [0.5, 1.0])})["base"]
    model = fit_effect_models(rows, {"m": (keys, [1.0])}, fitted=base)["m"]
    assert model.stages[:2] == base.stages
    assert _effects(model, 2, 1.0) == pytest.approx({1995: 1 / 24, 2001: -5 / 24})
    assert score_models(_rows(spark, HOLDOUT), {"m": model}).first()["rmse"] == pytest.approx(0.314576, abs=1e-6)


@pytest.mark.parametrize("derived", [(), ("genres", "release_year")])
def test_full_model_fits_genre_before_year(spark, derived):
    m, rmse = _rmse(spark, ["item_id", "user_id", "genres", "release_year"], 1.0, derived)
    assert _effects(m, 2, 1.0) == pytest.approx({"Action|Drama": 11 / 48, "Comedy": -13 / 48})
    assert _effects(m, 3, 1.0) == pytest.approx({1995: 5 / 288, 2001: -7 / 96})
    assert rmse == pytest.approx(0.276872, abs=1e-6)


@pytest.mark.parametrize("derived", [(), ("genres", "release_year")])
def test_stage_order_changes_the_answer(spark, derived):
    m, rmse = _rmse(spark, ["item_id", "user_id", "release_year", "genres"], 1.0, derived)
    assert _effects(m, 3, 1.0) == pytest.approx({"Action|Drama": 19 / 96, "Comedy": -23 / 96})
    assert rmse == pytest.approx(0.288362, abs=1e-6)


def test_grid_fit_equals_one_penalty_at_a_time(spark):
    grid = [0.0, 0.5, 1.0, 2.5, 7.0]
    keys = ["item_id", "user_id", "genres", "release_year"]
    together = fit_effect_models(_rows(spark, TRAIN), {"m": (keys, grid)})
    curve = {r["penalty"]: r["rmse"] for r in score_models(_rows(spark, HOLDOUT), together).collect()}
    for lam in grid:
        _, alone = _rmse(spark, keys, lam)
        assert curve[lam] == pytest.approx(alone, abs=1e-12)


def test_large_penalty_tends_to_the_mean(spark):
    _, rmse = _rmse(spark, ["item_id", "user_id"], 1e9)
    assert rmse == pytest.approx(1.080123, abs=1e-5)


def test_unpenalized_last_stage_residuals_sum_to_zero(spark):
    m = fit_effect_models(_rows(spark, TRAIN), {"m": (["item_id", "user_id"], [0.0])})["m"]
    rows = m.attach(_rows(spark, TRAIN).withColumn(GROUP, F.lit(0)))
    per_user = rows.groupBy("user_id").agg(F.sum(F.col("rating") - m.prediction(0.0)).alias("s")).collect()
    assert all(abs(r["s"]) < 1e-12 for r in per_user)


def test_unseen_key_gives_null_prediction_and_null_rmse(spark):
    holdout = _rows(spark, HOLDOUT).union(
        spark.createDataFrame([(9, 10, 4.0, "Action|Drama", 1995)], _rows(spark, HOLDOUT).schema)
    )
    models = fit_effect_models(_rows(spark, TRAIN), {"m": (["item_id", "user_id"], [1.0])})
    row = score_models(holdout, models).collect()[0]
    assert row["rmse"] is None
    assert row["n_missing"] == 1
    assert row["n_scored"] == 3


def test_null_keys_form_one_group(spark):
    # Made-up rows: two films without a release year share one year effect.
    schema = "user_id long, item_id long, rating double, genres string, release_year int"
    train = spark.createDataFrame(
        [(1, 1, 4.0, "A", None), (2, 2, 2.0, "A", None), (1, 3, 3.0, "A", 2000), (2, 3, 3.0, "A", 2000)], schema
    )
    hold = spark.createDataFrame([(1, 2, 3.0, "A", None)], schema)
    models = fit_effect_models(train, {"m": (["item_id", "user_id", "release_year"], [1.0])})
    row = score_models(hold, models).collect()[0]
    assert row["n_missing"] == 0 and row["rmse"] is not None


def test_negative_penalty_is_rejected(spark):
    with pytest.raises(ValueError):
        fit_effect_models(_rows(spark, TRAIN), {"m": (["item_id"], [-1.0])})


def test_best_penalty_ignores_null_and_prefers_smaller_on_ties(spark):
    curve = spark.createDataFrame(
        [("a", 0.0, None), ("a", 1.0, 1.0), ("a", 2.0, 1.0), ("b", 0.0, None)],
        "model string, penalty double, rmse double",
    )
    best = {r["model"]: (r["penalty"], r["rmse"]) for r in best_penalties(curve).collect()}
    assert best == {"a": (1.0, 1.0), "b": (None, None)}


def test_best_result_message_rounds_half_even_and_prints_short_penalty(spark):
    df = spark.createDataFrame([(0.943845, 2.5), (0.9500049, 6.0), (0.864287, 4.9)], "rmse double, penalty double")
    got = [r[0] for r in df.select(best_result_message()).collect()]
    assert got == [
        "The best achieved RMSE is 0.94384 with a penalty of 2.5",
        "The best achieved RMSE is 0.95 with a penalty of 6",
        "The best achieved RMSE is 0.86429 with a penalty of 4.9",
    ]


def test_joint_effects_solve_the_normal_equations(spark):
    import numpy as np

    rows = _rows(spark, TRAIN)
    got = {
        (r["kind"], r["key"]): r["effect"]
        for r in fit_joint_effects(
            rows, {"item": "item_id", "user": "user_id"}, {"genres": "genres", "year": "release_year"}, 1.0
        ).collect()
    }
    index = {k: i for i, k in enumerate(sorted(got))}
    a = np.eye(len(index)) * 1.0
    b = np.zeros(len(index))
    mu = sum(r for _, _, r in TRAIN) / len(TRAIN)
    for u, i, r in TRAIN:
        keys = [("item", str(i)), ("user", str(u)), ("genres", FILMS[i][0]), ("year", str(FILMS[i][1]))]
        for k in keys:
            b[index[k]] += r - mu
            for k2 in keys:
                a[index[k], index[k2]] += 1
    x = np.linalg.solve(a, b)
    for k, i in index.items():
        assert got[k] == pytest.approx(x[i], rel=1e-6, abs=1e-8)


def test_film_attribute_shortcut_falls_back_when_not_a_function_of_the_film(spark):
    # Made-up rows where film 10 carries two different years, so the shortcut must not apply.
    schema = "user_id long, item_id long, rating double, genres string, release_year int"
    rows = spark.createDataFrame([(1, 10, 4.0, "A", 1990), (2, 10, 2.0, "A", 2000), (1, 20, 3.0, "B", 2000)], schema)
    keys = ["item_id", "user_id", "release_year"]
    plain = fit_effect_models(rows, {"m": (keys, [1.0])})["m"]
    short = fit_effect_models(rows, {"m": (keys, [1.0])}, determined_by_first=["release_year"])["m"]
    assert _effects(plain, 2, 1.0) == pytest.approx(_effects(short, 2, 1.0))


def test_film_attributes_are_fitted_from_few_sums(spark, monkeypatch):
    # Made-up ratings of 60 films that share two release years.
    rows = spark.range(600).selectExpr(
        "id % 10 AS user_id", "id % 60 AS item_id", "id % 7 / 2D AS rating", "'A' AS genres", "int(2000 + id % 2) AS release_year"
    )
    kept = []
    write = effects.materialize
    monkeypatch.setattr(effects, "materialize", lambda df, path: kept.append(write(df, path)) or kept[-1])
    keys = ["item_id", "user_id", "genres", "release_year"]
    fit_effect_models(rows, {"m": (keys, [1.0, 2.0])}, determined_by_first=["genres", "release_year"])
    assert [df.count() for df in kept] == [2]
