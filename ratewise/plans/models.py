"""Model jobs: the mean baseline, penalty sweeps, tuned effects, predictions and comparisons.

The four standard models add, in this order, film, user, release-year and genre effects:

* item: ``[item_id]`` over λ = 0, 0.25, …, 15
* item → user: ``[item_id, user_id]`` over the same grid
* item → user → year: ``[item_id, user_id, release_year]`` over the same grid
* full: ``[item_id, user_id, genres, release_year]`` over λ = 4, 4.1, …, 5.5 (genre before year)

All four are fitted together: the film and user stages are shared, and the stages of genre and
release year come from sums per combination of the two. The whole tuning
run is three grouped passes over the training rows plus one pass over the holdout, whatever
the number of penalties.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import split_labels
from ratewise.operators.effects import (
    GROUP,
    EffectModel,
    attach_stages,
    effect_table,
    fit_effect_models,
    penalty_grid,
    score_models,
)
from ratewise.operators.joint import fit_joint_effects
from ratewise.operators.resampling import rmse_gains
from ratewise.operators.split import repair_cold_start, stratified_sample, unseen_keys
from ratewise.operators.tuning import best_penalties as choose_best
from ratewise.operators.tuning import best_result_message
from ratewise.plans import datasets as D
from ratewise.session import materialize, scratch_folder

# The shared guest account: many people, so it gets no recommendations.
GUEST_USER = 0

ITEM = ["item_id"]
ITEM_USER = ["item_id", "user_id"]
ITEM_USER_YEAR = ["item_id", "user_id", "release_year"]
FULL = ["item_id", "user_id", "genres", "release_year"]
FULL_YEAR_FIRST = ["item_id", "user_id", "release_year", "genres"]

WIDE_GRID = penalty_grid(0.0, 15.0, 0.25)
FINE_GRID = penalty_grid(4.0, 5.5, 0.1)

SWEEPS = {
    "sweep_item": (ITEM, WIDE_GRID),
    "sweep_item_user": (ITEM_USER, WIDE_GRID),
    "sweep_item_user_year": (ITEM_USER_YEAR, WIDE_GRID),
    "sweep_full": (FULL, FINE_GRID),
}

# Model names of the comparison table, in order, with the sweep that tunes each.
MODEL_NAMES = [
    ("Baseline Naive-mean Model", None),
    ("Regularized Movie effect", "sweep_item"),
    ("Regularized Movie + User effect", "sweep_item_user"),
    ("Regularized Movie + User + Year effect", "sweep_item_user_year"),
    ("Regularized Movie+ User+ Year+ Genre", "sweep_full"),
]

MODEL_COLUMNS = ["user_id", "item_id", "rating", "genres", "release_year"]

# Key columns that come from the catalogue, so they are functions of the film.
FILM_ATTRIBUTES = ["genres", "release_year"]


def model_rows(df: DataFrame) -> DataFrame:
    return df.select(*MODEL_COLUMNS)


def sweep_curves(train: DataFrame, holdout: DataFrame, sweeps=SWEEPS, fitted: EffectModel | None = None) -> DataFrame:
    """``(model, penalty, rmse, n_missing)`` for every sweep, fitted and scored together."""
    models = fit_effect_models(model_rows(train), sweeps, determined_by_first=FILM_ATTRIBUTES, fitted=fitted)
    return score_models(model_rows(holdout), models).drop(GROUP, "n_scored", "rmse_scored")


def _named(spark: SparkSession, data_dir: str, kind: str, only: str | None) -> tuple[str, dict]:
    """Under which name a table or object of ``kind`` is kept, and the sweeps that it covers: the
    one asked for, or all four if none is or if all were fitted before."""
    if only is None or D.has_object(spark, data_dir, "standard_models"):
        return kind, SWEEPS
    return f"{kind}_{only}", {only: SWEEPS[only]}


def standard_models(spark: SparkSession, data_dir: str, only: str | None = None) -> dict[str, EffectModel]:
    """The four standard models fitted on train over their whole grids (stage tables written).

    Every effect at every grid penalty is a column of these tables, so the tuned effects and
    predictions are read from them instead of being refitted. Jobs that need one model name it as
    ``only``, which spares the rows the penalties of the others.
    """
    name, sweeps = _named(spark, data_dir, "standard_models", only)
    return D.memo_object(
        spark,
        data_dir,
        name,
        lambda: fit_effect_models(
            model_rows(D.train_features(spark, data_dir)), sweeps, determined_by_first=FILM_ATTRIBUTES
        ),
    )


def film_and_user_model(spark: SparkSession, data_dir: str) -> EffectModel:
    """The standard film → user model. Its stages hold the penalties of all four sweeps, so models
    that go on from film and user effects need not fit them again."""
    return standard_models(spark, data_dir)["sweep_item_user"]


def standard_curves(spark: SparkSession, data_dir: str, only: str | None = None) -> DataFrame:
    """The four standard sweeps on the train/holdout split, or ``only`` one, written once and reused."""

    def make() -> DataFrame:
        fitted = standard_models(spark, data_dir, only)
        scored = score_models(model_rows(D.holdout_features(spark, data_dir)), fitted)
        return scored.drop(GROUP, "n_scored", "rmse_scored")

    return D.memo_table(spark, data_dir, _named(spark, data_dir, "curves", only)[0], make)


def sweep(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One sweep's curve: ``penalty, rmse, n_missing``."""
    return standard_curves(spark, data_dir).where(F.col("model") == name).select(
        "penalty", "rmse", "n_missing"
    )


def tuned_penalties(spark: SparkSession, data_dir: str, only: str | None = None) -> dict[str, float | None]:
    """The chosen penalty of each standard sweep (four scalars), or of ``only`` one."""
    best = choose_best(standard_curves(spark, data_dir, only)).collect()
    return {r["model"]: r["penalty"] for r in best}


def mean_rating(df: DataFrame) -> float:
    return df.agg(F.avg("rating")).first()[0]


def fit_tuned(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, EffectModel]:
    """The named standard models; evaluate them at ``tuned_penalties`` (a grid value).

    Models whose curve has no score are left out.
    """
    only = names[0] if len(names) == 1 else None
    lam = tuned_penalties(spark, data_dir, only)
    fitted = standard_models(spark, data_dir, only)
    return {n: fitted[n] for n in names if lam[n] is not None}


# ---------------------------------------------------------------------------------------
# Jobs


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the training mean for every holdout rating: ``mu, rmse, n_train, n_holdout``."""
    rows = D.split_rows(spark, data_dir)
    stats = rows.groupBy().agg(
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("mu"),
        F.count_if(F.col("split") == "train").alias("n_train"),
    ).first()
    mu = stats["mu"]
    err = F.col("rating") - F.lit(mu)
    hold = rows.where(F.col("split") == "holdout").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_holdout")
    )
    return hold.select(
        F.lit(mu).cast("double").alias("mu"),
        "rmse",
        F.lit(stats["n_train"]).cast("bigint").alias("n_train"),
        F.col("n_holdout").cast("bigint"),
    )


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the film-effect model for λ = 0 … 15 by 0.25."""
    return sweep(spark, data_dir, "sweep_item")


def sweep_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the film → user model for λ = 0 … 15 by 0.25."""
    return sweep(spark, data_dir, "sweep_item_user")


def sweep_item_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the film → user → release-year model for λ = 0 … 15 by 0.25."""
    return sweep(spark, data_dir, "sweep_item_user_year")


def sweep_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the film → user → genre → year model for λ = 4 … 5.5 by 0.1."""
    return sweep(spark, data_dir, "sweep_full")


def best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best penalty and RMSE of each sweep with the printed one-line result."""
    best = choose_best(standard_curves(spark, data_dir))
    return best.select(
        F.col("model").alias("sweep"),
        "penalty",
        "rmse",
        F.when(F.col("rmse").isNotNull(), best_result_message()).alias("message"),
    )


def _stage_effects(spark, data_dir, sweep_name: str, stage: int, key: str) -> DataFrame:
    lam = tuned_penalties(spark, data_dir, sweep_name)[sweep_name]
    model = fit_tuned(spark, data_dir, [sweep_name])[sweep_name]
    return effect_table(model, stage, lam).select(
        key, F.col("n").cast("bigint"), "effect", F.lit(lam).cast("double").alias("penalty")
    )


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrunken film effects at the film model's tuned penalty."""
    return _stage_effects(spark, data_dir, "sweep_item", 0, "item_id")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effects after the film effect, at the film → user model's tuned penalty."""
    return _stage_effects(spark, data_dir, "sweep_item_user", 1, "user_id")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year effects after film and user, at that model's tuned penalty."""
    return _stage_effects(spark, data_dir, "sweep_item_user_year", 2, "release_year")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects per whole genre combination after film and user, in the final model."""
    return _stage_effects(spark, data_dir, "sweep_full", 2, "genres")


def year_effects_after_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year effects fitted after film, user and genre, in the final model."""
    return _stage_effects(spark, data_dir, "sweep_full", 3, "release_year")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's unclipped prediction for every holdout row at its tuned penalty."""
    names = ["sweep_item", "sweep_item_user", "sweep_item_user_year", "sweep_full"]
    lam = tuned_penalties(spark, data_dir)
    models = fit_tuned(spark, data_dir, names)
    mu = mean_rating(D.train_features(spark, data_dir))
    hold = D.holdout_features(spark, data_dir).select(
        "user_id", "item_id", "rating", "ts", "genres", "release_year"
    ).withColumn(GROUP, F.lit(0))
    stages = {}
    for m in models.values():
        for st in m.stages:
            stages[st.name] = st
    joined = attach_stages(hold, list(stages.values()))
    out_cols = {
        "sweep_item": "pred_item",
        "sweep_item_user": "pred_item_user",
        "sweep_item_user_year": "pred_item_user_year",
        "sweep_full": "pred_full",
    }
    preds = []
    for n, col in out_cols.items():
        if n in models:
            preds.append(models[n].prediction(lam[n]).alias(col))
        else:
            preds.append(F.lit(None).cast("double").alias(col))
    return joined.select(
        "user_id", "item_id", "rating", "ts", F.lit(mu).cast("double").alias("pred_mean"), *preds
    )


def tune_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry job: load, split, features, fits and sweeps, then the five-row comparison.

    Writes the comparison table and returns it: model, chosen penalty, unrounded holdout
    RMSE and the RMSE rounded half-even to five places.
    """

    def make() -> DataFrame:
        base = mean_baseline(spark, data_dir).select(
            F.lit(MODEL_NAMES[0][0]).alias("model"), F.lit(0.0).alias("penalty"), "rmse"
        )
        names = {sweep: name for name, sweep in MODEL_NAMES if sweep}
        mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        best = choose_best(standard_curves(spark, data_dir)).select(
            mapping[F.col("model")].alias("model"), "penalty", "rmse"
        )
        out = base.unionByName(best)
        return out.withColumn("rmse_5", F.bround("rmse", 5))

    return D.memo_table(spark, data_dir, "model_comparison", make)


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model really beats the one before it: the difference in holdout RMSE and
    its 95% interval over redraws of the holdout's users. Rows of the shared guest account come
    from many people, so each is drawn by itself."""
    predictions = ["pred_mean", "pred_item", "pred_item_user", "pred_item_user_year", "pred_full"]
    gains = rmse_gains(
        predict_holdout(spark, data_dir), "rating", predictions, unit="user_id", alone=F.col("user_id") == GUEST_USER
    )
    names = F.array(*[F.lit(name) for name, _ in MODEL_NAMES])
    return gains.select(
        names[F.col("place")].alias("model"), names[F.col("place") - 1].alias("previous_model"), "gain", "lower", "upper"
    )


def wrong_order_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's sweep with year fitted before genre, and its difference."""
    train = D.train_features(spark, data_dir)
    hold = D.holdout_features(spark, data_dir)
    wrong = {"wrong": (FULL_YEAR_FIRST, FINE_GRID)}
    curve = sweep_curves(train, hold, wrong, fitted=film_and_user_model(spark, data_dir))
    right = sweep(spark, data_dir, "sweep_full").select(
        "penalty", F.col("rmse").alias("right_rmse")
    )
    return curve.join(right, "penalty", "left").select(
        "penalty", "rmse", "n_missing", (F.col("rmse") - F.col("right_rmse")).alias("diff")
    )


def inner_split(train_rows: DataFrame, seed: int = 2, fraction: float = 0.1) -> DataFrame:
    """Splits training rows again by the holdout rule (new seed), with cold-start repair."""
    flagged = stratified_sample(
        train_rows.select("user_id", "item_id", "rating", "ts", "genres", "release_year"),
        label="rating",
        key_cols=["user_id", "item_id", "ts"],
        fraction=fraction,
        seed=seed,
    )
    folder = scratch_folder(train_rows.sparkSession, "inner-split")
    unseen = materialize(unseen_keys(flagged, ["user_id", "item_id"]), f"{folder}/unseen")
    return materialize(repair_cold_start(flagged, unseen), f"{folder}/rows")


def unbiased_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chooses each penalty on an inner split of train, then scores once on the holdout."""
    train = D.train_features(spark, data_dir)
    hold = D.holdout_features(spark, data_dir)
    inner = inner_split(train)
    inner_curves = sweep_curves(
        inner.where(F.col("split") == "train"), inner.where(F.col("split") == "holdout")
    )
    chosen = {r["model"]: r["penalty"] for r in choose_best(inner_curves).collect()}
    refit = {n: (SWEEPS[n][0], [chosen[n]]) for n in SWEEPS if chosen.get(n) is not None}
    models = fit_effect_models(model_rows(train), refit, determined_by_first=FILM_ATTRIBUTES)
    scores = score_models(model_rows(hold), models).select(
        F.col("model").alias("sweep"), "penalty", "rmse"
    )
    mu = mean_rating(train)
    err = F.col("rating") - F.lit(mu)
    base = hold.agg(F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.lit(MODEL_NAMES[0][0]).alias("model"), F.lit(0.0).alias("penalty"), "rmse"
    )
    names = {sweep: name for name, sweep in MODEL_NAMES if sweep}
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    scored = scores.select(mapping[F.col("sweep")].alias("model"), "penalty", "rmse")
    return base.unionByName(scored)


def fold_of(seed: int, k: int) -> F.Column:
    """Fold number from the first 8 hex digits of md5('seed:user:item:ts'), modulo k."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id", "item_id", "ts"))
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % k).cast("int")


def cross_validated_penalty(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated penalty curve of the final model over the training set.

    Every fold's model is fitted in the same passes: each training row is repeated once for
    each fold whose training set it belongs to, tagged with that fold, and the effect tables
    are keyed by fold. Rows of a fold are scored only where its user and film occur outside it.
    """
    rows = D.train_features(spark, data_dir).select(*MODEL_COLUMNS, fold_of(3, folds).alias("fold"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    fit_rows = rows.select(*MODEL_COLUMNS, F.explode(others).alias("cv"))
    models = fit_effect_models(
        fit_rows, {"full": (FULL, FINE_GRID)}, group="cv", determined_by_first=FILM_ATTRIBUTES
    )
    per_fold = score_models(rows, models, group="fold")
    return (
        per_fold.groupBy("penalty")
        .agg(F.avg("rmse_scored").alias("mean_rmse"), F.sum("n_scored").alias("n_scored"))
        .select("penalty", "mean_rmse", F.col("n_scored").cast("bigint"))
    )


# Penalty of the joint model, the final model's published penalty.
JOINT_PENALTY = 4.9


def joint_penalized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film, user, genre and year effects minimising one joint penalised squared error.

    Unlike the sequential models, every effect is fitted at once (λ = 4.9 on all of them),
    by preconditioned conjugate gradients over the training rows.
    """
    rows = D.train_features(spark, data_dir)
    return fit_joint_effects(
        rows, {"item": "item_id", "user": "user_id"}, {"genres": "genres", "year": "release_year"}, JOINT_PENALTY
    )


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects per single genre label, fitted after the film and user effects.

    Each training row's residual after the film and user effects (at the final model's
    tuned penalty) counts once for every label of its genres string; a label's effect is the
    shrunken mean of those residuals. A null genres string is one null label.
    """
    lam = tuned_penalties(spark, data_dir, "sweep_full")["sweep_full"]
    train = model_rows(D.train_features(spark, data_dir))
    full = standard_models(spark, data_dir, "sweep_full")["sweep_full"]
    model = replace(full, keys=ITEM_USER, stages=full.stages[:2])
    resid = model.attach(train.withColumn(GROUP, F.lit(0))).select(
        "genres", (F.col("rating") - model.prediction(lam)).alias("resid")
    )
    labels = resid.select(F.explode_outer(split_labels("genres")).alias("genre"), "resid")
    return labels.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("resid") / (F.count(F.lit(1)) + F.lit(lam))).alias("effect"),
        F.lit(lam).cast("double").alias("penalty"),
    )


def holdout_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of each tuned model per band of user activity.

    Users are banded by their number of training ratings, band b holding users with
    2^b to 2^(b+1) − 1 ratings. Shows where the user effect pays off and how much of the
    error comes from users with little history.
    """
    preds = predict_holdout(spark, data_dir)
    activity = D.train(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    rows = preds.join(activity, "user_id").withColumn(
        "band", F.floor(F.log2(F.col("n_train").cast("double"))).cast("int")
    )
    names = ["pred_mean", "pred_item", "pred_item_user", "pred_item_user_year", "pred_full"]
    labels = [name for name, _ in MODEL_NAMES]
    stacked = rows.select(
        "band",
        "rating",
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("model"), F.col(c).alias("pred")) for lbl, c in zip(labels, names)])
        ).alias("e"),
    )
    err = F.col("rating") - F.col("e.pred")
    return stacked.groupBy("band", F.col("e.model").alias("model")).agg(
        F.pow(F.lit(2), F.col("band")).cast("bigint").alias("min_train_ratings"),
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
