"""Reference SQL (DuckDB dialect) for the model jobs, in the plain long form.

Each penalty is a row of a grid table and every stage is refitted per penalty, which is the
textbook statement of the sequential shrunken effects: μ is the mean training rating and
``b_j = Σ (rating − μ − b_1 − … − b_(j−1)) / (n + λ)`` per value of key j, null keys matching.
"""

from ratewise.plans.load_sql import FEATURES_CTE, SPLIT_CTE

# Penalty grids: 0 to 15 by 0.25, and 4 to 5.5 by 0.1.
WIDE_GRID_SQL = "SELECT 0.25::DOUBLE * i AS lam FROM range(0, 61) t(i)"
FINE_GRID_SQL = "SELECT 4.0::DOUBLE + 0.1::DOUBLE * i AS lam FROM range(0, 16) t(i)"


def _stages_sql(prefix: str, keys: list[str], grid_sql: str, train: str = "train_f") -> str:
    """CTEs ``{prefix}_s1 … {prefix}_sm`` (lam, key, n, b) fitted on ``train``."""
    parts = [
        f"{prefix}_grid AS ({grid_sql})",
        f"{prefix}_mu AS (SELECT avg(rating) AS mu FROM {train})",
        f"{prefix}_r0 AS (SELECT t.*, g.lam, t.rating - m.mu AS res FROM {train} t "
        f"CROSS JOIN {prefix}_grid g CROSS JOIN {prefix}_mu m)",
    ]
    for j, k in enumerate(keys, 1):
        parts.append(
            f"{prefix}_s{j} AS (SELECT lam, {k}, CAST(count(*) AS BIGINT) AS n, "
            f"sum(res) / (count(*) + lam) AS b FROM {prefix}_r{j - 1} GROUP BY lam, {k})"
        )
        parts.append(
            f"{prefix}_r{j} AS (SELECT r.* EXCLUDE (res), r.res - s.b AS res "
            f"FROM {prefix}_r{j - 1} r JOIN {prefix}_s{j} s "
            f"ON s.lam = r.lam AND s.{k} IS NOT DISTINCT FROM r.{k})"
        )
    return ",\n".join(parts)


def _curve_sql(prefix: str, keys: list[str], grid_sql: str, holdout: str = "holdout_f") -> str:
    """CTEs as in ``_stages_sql`` plus ``{prefix}_curve`` (penalty, rmse, n_missing)."""
    joins = " ".join(
        f"LEFT JOIN {prefix}_s{j} s{j} ON s{j}.lam = g.lam AND s{j}.{k} IS NOT DISTINCT FROM h.{k}"
        for j, k in enumerate(keys, 1)
    )
    total = " + ".join(["m.mu"] + [f"s{j}.b" for j in range(1, len(keys) + 1)])
    return (
        _stages_sql(prefix, keys, grid_sql)
        + f""",
{prefix}_pred AS (SELECT g.lam, h.rating, {total} AS p FROM {holdout} h
  CROSS JOIN {prefix}_grid g CROSS JOIN {prefix}_mu m {joins}),
{prefix}_curve AS (SELECT lam AS penalty,
  CASE WHEN count(*) FILTER (WHERE p IS NULL) = 0 THEN sqrt(avg((rating - p) * (rating - p))) END AS rmse,
  CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS n_missing
  FROM {prefix}_pred GROUP BY lam),
{prefix}_best AS (SELECT first(penalty ORDER BY rmse, penalty) AS penalty, min(rmse) AS rmse
  FROM {prefix}_curve WHERE rmse IS NOT NULL)"""
    )


ITEM = ["item_id"]
ITEM_USER = ["item_id", "user_id"]
ITEM_USER_YEAR = ["item_id", "user_id", "release_year"]
FULL = ["item_id", "user_id", "genres", "release_year"]
FULL_YEAR_FIRST = ["item_id", "user_id", "release_year", "genres"]

_ALL_CURVES_CTE = ",\n".join(
    [
        FEATURES_CTE,
        _curve_sql("mi", ITEM, WIDE_GRID_SQL),
        _curve_sql("miu", ITEM_USER, WIDE_GRID_SQL),
        _curve_sql("miuy", ITEM_USER_YEAR, WIDE_GRID_SQL),
        _curve_sql("mf", FULL, FINE_GRID_SQL),
    ]
)

MEAN_BASELINE_SQL = (
    "WITH"
    + SPLIT_CTE
    + r""",
mu AS (SELECT avg(rating) AS mu, CAST(count(*) AS BIGINT) AS n_train FROM train)
SELECT mu.mu, sqrt(avg((h.rating - mu.mu) * (h.rating - mu.mu))) AS rmse, mu.n_train,
       CAST(count(*) AS BIGINT) AS n_holdout
FROM holdout h CROSS JOIN mu GROUP BY mu.mu, mu.n_train"""
)

SWEEP_ITEM_SQL = "WITH" + FEATURES_CTE + ",\n" + _curve_sql("mi", ITEM, WIDE_GRID_SQL) + "\nSELECT * FROM mi_curve"
SWEEP_ITEM_USER_SQL = (
    "WITH" + FEATURES_CTE + ",\n" + _curve_sql("miu", ITEM_USER, WIDE_GRID_SQL) + "\nSELECT * FROM miu_curve"
)
SWEEP_ITEM_USER_YEAR_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("miuy", ITEM_USER_YEAR, WIDE_GRID_SQL)
    + "\nSELECT * FROM miuy_curve"
)
SWEEP_FULL_SQL = "WITH" + FEATURES_CTE + ",\n" + _curve_sql("mf", FULL, FINE_GRID_SQL) + "\nSELECT * FROM mf_curve"

BEST_PENALTIES_SQL = (
    "WITH"
    + _ALL_CURVES_CTE
    + r"""
SELECT 'sweep_item' AS sweep, penalty, rmse FROM mi_best
UNION ALL SELECT 'sweep_item_user', penalty, rmse FROM miu_best
UNION ALL SELECT 'sweep_item_user_year', penalty, rmse FROM miuy_best
UNION ALL SELECT 'sweep_full', penalty, rmse FROM mf_best"""
)

TUNE_AND_COMPARE_MODELS_SQL = (
    "WITH"
    + _ALL_CURVES_CTE
    + r""",
base AS (SELECT sqrt(avg((h.rating - m.mu) * (h.rating - m.mu))) AS rmse
         FROM holdout_f h CROSS JOIN mi_mu m),
rows_ AS (
  SELECT 'Baseline Naive-mean Model' AS model, 0.0::DOUBLE AS penalty, rmse FROM base
  UNION ALL SELECT 'Regularized Movie effect', penalty, rmse FROM mi_best
  UNION ALL SELECT 'Regularized Movie + User effect', penalty, rmse FROM miu_best
  UNION ALL SELECT 'Regularized Movie + User + Year effect', penalty, rmse FROM miuy_best
  UNION ALL SELECT 'Regularized Movie+ User+ Year+ Genre', penalty, rmse FROM mf_best)
SELECT model, penalty, rmse, round_even(rmse, 5) AS rmse_5 FROM rows_"""
)

ITEM_EFFECTS_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("mi", ITEM, WIDE_GRID_SQL)
    + "\nSELECT s.item_id, s.n, s.b AS effect, s.lam AS penalty FROM mi_s1 s JOIN mi_best b ON s.lam = b.penalty"
)
USER_EFFECTS_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("miu", ITEM_USER, WIDE_GRID_SQL)
    + "\nSELECT s.user_id, s.n, s.b AS effect, s.lam AS penalty FROM miu_s2 s JOIN miu_best b ON s.lam = b.penalty"
)
YEAR_EFFECTS_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("miuy", ITEM_USER_YEAR, WIDE_GRID_SQL)
    + "\nSELECT s.release_year, s.n, s.b AS effect, s.lam AS penalty FROM miuy_s3 s JOIN miuy_best b ON s.lam = b.penalty"
)
GENRE_EFFECTS_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("mf", FULL, FINE_GRID_SQL)
    + "\nSELECT s.genres, s.n, s.b AS effect, s.lam AS penalty FROM mf_s3 s JOIN mf_best b ON s.lam = b.penalty"
)
YEAR_EFFECTS_AFTER_GENRE_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("mf", FULL, FINE_GRID_SQL)
    + "\nSELECT s.release_year, s.n, s.b AS effect, s.lam AS penalty FROM mf_s4 s JOIN mf_best b ON s.lam = b.penalty"
)

WRONG_ORDER_FULL_MODEL_SQL = (
    "WITH"
    + FEATURES_CTE
    + ",\n"
    + _curve_sql("mf", FULL, FINE_GRID_SQL)
    + ",\n"
    + _curve_sql("mw", FULL_YEAR_FIRST, FINE_GRID_SQL)
    + r"""
SELECT w.penalty, w.rmse, w.n_missing, w.rmse - f.rmse AS diff
FROM mw_curve w LEFT JOIN mf_curve f ON abs(w.penalty - f.penalty) < 1e-9"""
)
