"""Sequential shrunken effects, fitted for a whole grid of penalties at once.

For ordered keys ``k1 … km`` and a penalty λ, with μ the mean training label::

    b_j(v) = Σ over training rows with k_j = v of (label − μ − b_1 − … − b_(j−1)) / (n_v + λ)
    prediction = μ + b_1 + … + b_m

Earlier effects are looked up by each row's own keys and never refitted; a null key value is
one group that matches null. One λ is shared by all stages.

Fitting one λ at a time would repeat every pass over the ratings per λ. Instead each stage is
one grouped aggregation that carries every λ as its own column (the wide form), so the
number of passes depends on the number of stages, not on the size of the grid. These columns
are computed and summed over batches of rows (``batch_sums``). The first
stage does not depend on λ at all beyond its denominator, so it is stored as ``(n, Σ label)``
and turned into effects by expression. Models that share a key prefix share its stage tables
(item → user is fitted once for three models). Each stage table is written out before the next
stage reads it, so plans stay short and survive executor loss.

An optional group column fits independent models side by side in the same passes, e.g. the
folds of a cross-validation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.batch_sums import sum_in_batches, whole_batches
from ratewise.operators.joins import lookup_join, lookup_table
from ratewise.session import materialize, materialize_counted, scratch_folder

GROUP = "_g"


def _lit(x: float) -> str:
    """A double literal in SQL text that reads back as exactly ``x``."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def penalty_grid(start: float, stop: float, step: float) -> list[float]:
    """``start + i·step`` for every i with the value at most ``stop``, as far as rounding tells."""
    n = math.floor((stop - start) / step + 1e-9)
    return [round(start + i * step, 10) for i in range(n + 1)]


def _norm(lam: float) -> float:
    return round(float(lam), 10)


@dataclass
class Stage:
    """One fitted stage: a table keyed by ``(_g, key)`` and the λ columns it holds."""

    key: str
    table: DataFrame
    columns: dict[float, str] = field(default_factory=dict)
    first: bool = False
    name: str = ""

    def effect_sql(self, lam: float, mu: str) -> str:
        """The stage's effect at ``lam`` as SQL text; ``mu`` is the mean's SQL text."""
        if self.first:
            n = f"{self.name}_n"
            return f"(({self.name}_sr - {n} * {mu}) / ({n} + {_lit(lam)}))"
        return self.columns[_norm(lam)]

    def missing_sql(self) -> str:
        return f"({self.name}_n IS NULL)"


@dataclass
class EffectModel:
    """Fitted sequential effects for one key list over a set of penalties.

    ``optional`` names stages whose unseen keys add 0; any other makes a prediction null.
    """

    keys: list[str]
    penalties: list[float]
    stages: list[Stage]
    mu: dict
    optional: set[str] = field(default_factory=set)

    def mu_column(self) -> Column:
        return F.expr(mu_sql(self.mu))

    def attach(self, rows: DataFrame) -> DataFrame:
        """``rows`` with every stage's columns joined on the row's own keys."""
        return attach_stages(rows, self.stages)

    def prediction_sql(self, lam: float) -> str:
        mu = mu_sql(self.mu)
        effects = [
            f"coalesce({st.effect_sql(lam, mu)}, 0D)" if st.name in self.optional else st.effect_sql(lam, mu)
            for st in self.stages
        ]
        return "(" + " + ".join([mu] + effects) + ")"

    def prediction(self, lam: float) -> Column:
        """μ plus every stage's effect at ``lam``; null when a key has no fitted group."""
        return F.expr(self.prediction_sql(lam))

    def missing_sql(self) -> str:
        return "(" + " OR ".join(st.missing_sql() for st in self.stages if st.name not in self.optional) + ")"

    def any_missing(self) -> Column:
        return F.expr(self.missing_sql())


def mu_sql(mu: Mapping) -> str:
    """The training mean of the row's group as SQL text."""
    items = list(mu.items())
    if len(items) == 1:
        return _lit(items[0][1])
    cases = " ".join(f"WHEN {GROUP} = {int(g)} THEN {_lit(m)}" for g, m in items)
    return f"(CASE {cases} END)"


def attach_stages(rows: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    out = rows
    for st in stages:
        out = lookup_join(out, st.table, [GROUP, st.key], how="left", null_safe=True)
    return out


def with_group(df: DataFrame, group: str | None) -> DataFrame:
    return df.withColumn(GROUP, F.col(group) if group else F.lit(0))


def fit_effect_models(
    train: DataFrame,
    models: Mapping[str, tuple[Sequence[str], Sequence[float]]],
    label: str = "rating",
    group: str | None = None,
    determined_by_first: Sequence[str] = (),
    fitted: EffectModel | None = None,
) -> dict[str, EffectModel]:
    """Fits every model ``name -> (keys, penalties)`` on ``train`` and returns them.

    Stages with the same key prefix are fitted once, carrying the union of the penalties
    of the models that share them; no pass is repeated per penalty.

    ``determined_by_first`` names key columns that are functions of the models' common
    first key (genres and release year of a film), so that they have few combinations of
    values. Stages of such keys at the end of a model come from one pass over the rows, which
    sums per combination what the earlier stages leave unexplained.

    ``fitted`` is a model of the same rows. Models that begin with its keys take over its stages
    instead of fitting them again; these must hold their penalties.
    """
    spark = train.sparkSession
    folder = scratch_folder(spark, "effects")
    rows = with_group(train, group)
    prefixes: dict[tuple, list[float]] = {}
    for keys, grid in models.values():
        for j in range(1, len(keys) + 1):
            p = tuple(keys[:j])
            prefixes.setdefault(p, [])
            prefixes[p] = sorted(set(prefixes[p]) | {_norm(x) for x in grid})
    if any(x < 0 for grid in prefixes.values() for x in grid):
        raise ValueError("penalties must be non-negative")
    used = {k for keys, _ in models.values() for k in keys[1:]}
    attributes = [k for k in determined_by_first if k in used]

    stages: dict[tuple, Stage] = {}
    left: dict[tuple, tuple[DataFrame, dict[float, str]]] = {}
    mu: dict = {}
    if fitted:
        mu = fitted.mu
        stages = {tuple(fitted.keys[: j + 1]): st for j, st in enumerate(fitted.stages)}
    free = (f"s{i}" for i in itertools.count() if f"s{i}" not in {st.name for st in stages.values()})
    for p in sorted(prefixes, key=len):
        if p in stages:
            continue
        key = p[-1]
        name = next(free)
        if len(p) == 1:
            table = rows.groupBy(GROUP, key).agg(
                F.count(F.lit(1)).alias(f"{name}_n"), F.sum(F.col(label)).alias(f"{name}_sr")
            )
            table, n_keys = materialize_counted(table, f"{folder}/{name}")
            if not mu:
                totals = table.groupBy(GROUP).agg(F.sum(f"{name}_sr").alias("sr"), F.sum(f"{name}_n").alias("n"))
                mu = {r[GROUP]: r["sr"] / r["n"] for r in totals.collect()}
            stages[p] = Stage(key, lookup_table(table, rows=n_keys), first=True, name=name)
            continue
        earlier = [stages[p[:j]] for j in range(1, len(p))]
        mu_s = mu_sql(mu)
        columns = {lam: f"{name}_e{i}" for i, lam in enumerate(prefixes[p])}
        base = _row_level(p, attributes)
        if len(base) < len(p):
            if base not in left:
                grid = sorted({x for q, g in prefixes.items() if len(q) > len(base) and _row_level(q, attributes) == base for x in g})
                left[base] = _left_by_attributes(rows, label, [stages[base[:j]] for j in range(1, len(base) + 1)], grid, attributes, mu_s, folder)
            sums, left_cols = left[base]
            after = earlier[len(base) :]
            sums = attach_stages(sums, after)
            aggs = [F.sum("_n").alias(f"{name}_n")]
            for lam, col_name in columns.items():
                rest = " - ".join([left_cols[lam]] + [f"_n * {st.effect_sql(lam, mu_s)}" for st in after])
                aggs.append(F.expr(f"sum({rest}) / (sum(_n) + {_lit(lam)}) AS {col_name}"))
            table = sums.groupBy(GROUP, key).agg(*aggs)
        else:
            # With the rows of a user side by side, a task passes on one row of sums per user. A very
            # frequent key is split over tasks.
            sums = _sum_left(rows, label, earlier, columns, [key], mu_s, together=len(p) == 2)
            effects = [F.expr(f"{c} / (_n + {_lit(lam)}) AS {c}") for lam, c in columns.items()]
            table = sums.select(GROUP, key, F.col("_n").alias(f"{name}_n"), *effects)
        with whole_batches(spark):
            table, n_keys = materialize_counted(table, f"{folder}/{name}")
        stages[p] = Stage(key, lookup_table(table, rows=n_keys), columns=columns, name=name)

    out = {}
    for model_name, (keys, grid) in models.items():
        chain = [stages[tuple(keys[:j])] for j in range(1, len(keys) + 1)]
        out[model_name] = EffectModel(list(keys), [_norm(x) for x in grid], chain, mu)
    return out


def _row_level(keys: tuple, attributes: Sequence[str]) -> tuple:
    """``keys`` without the attributes at their end."""
    end = len(keys)
    while end > 1 and keys[end - 1] in attributes:
        end -= 1
    return keys[:end]


def _left_by_attributes(
    rows: DataFrame, label: str, stages: Sequence[Stage], grid: Sequence[float], attributes: Sequence[str], mu_s: str, folder: str
) -> tuple[DataFrame, dict[float, str]]:
    """Per combination of attributes, the rows (``_n``) and the sum of what ``stages`` leave of
    the label at each penalty, with the column of each penalty."""
    columns = {lam: f"_left{i}" for i, lam in enumerate(grid)}
    name = "-".join(st.name for st in stages)
    sums = _sum_left(rows, label, stages, columns, attributes, mu_s, together=False)
    with whole_batches(rows.sparkSession):
        return materialize(sums, f"{folder}/left-{name}"), columns


def _sum_left(
    rows: DataFrame, label: str, stages: Sequence[Stage], columns: Mapping[float, str], by: Sequence[str], mu_s: str, together: bool
) -> DataFrame:
    """Per group and value of ``by``, the rows (``_n``) and, in the column of each penalty, the sum
    of what ``stages`` leave of the label. ``together`` first brings rows of the same value together."""
    stages = [_at_penalties(st, columns) for st in stages]
    keys = list(dict.fromkeys([*[st.key for st in stages], *by]))
    joined = rows.select(GROUP, F.col(label).cast("double").alias(label), *keys, F.expr(mu_s).alias("_mu"))
    joined = _attach_packed(joined, stages).drop(*[k for k in keys if k not in by])
    if together:
        joined = joined.hint("rebalance", *by).sortWithinPartitions(*by)
    grid, effects, sizes = list(columns), _places(stages, columns), _sizes(stages)
    return sum_in_batches(
        joined, [GROUP, *by], list(columns.values()), lambda batch: _left(batch, label, "_mu", grid, effects, _unpacked(batch, sizes))
    )


def _at_penalties(stage: Stage, penalties: Iterable[float]) -> Stage:
    """The stage with the columns of these penalties only, so that no others are read and joined."""
    wanted = {_norm(x) for x in penalties}
    return replace(stage, columns={lam: c for lam, c in stage.columns.items() if lam in wanted})


def _attach_packed(rows: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """``attach_stages`` with the effects of a stage at all its penalties in one array, which costs
    far less per row than a column for each."""
    packed = [
        st if st.first else replace(
            st, table=st.table.select(GROUP, st.key, f"{st.name}_n", F.array(*st.columns.values()).alias(f"{st.name}_packed"))
        )
        for st in stages
    ]
    return attach_stages(rows, packed)


def _places(stages: Sequence[Stage], grid: Iterable[float], optional: Sequence[str] = ()) -> list[tuple]:
    """Each stage's name, the places of the penalties in its packed effects (none for a first
    stage), and whether a missing effect counts as 0."""
    return [
        (st.name, None if st.first else [list(st.columns).index(_norm(lam)) for lam in grid], st.name in optional)
        for st in stages
    ]


def _sizes(stages: Iterable[Stage]) -> dict[str, int]:
    return {st.name: len(st.columns) for st in stages if not st.first}


def _unpacked(batch: pa.RecordBatch, sizes: Mapping[str, int]) -> dict[str, np.ndarray]:
    """The packed effects of a batch by stage, one row for each penalty; NaN where missing."""
    columns = {}
    for name, size in sizes.items():
        packed = batch.column(f"{name}_packed")
        values = packed.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        if packed.null_count:
            known = values
            values = np.full((len(packed), size), np.nan)
            values[packed.is_valid().to_numpy(zero_copy_only=False)] = known
        columns[name] = np.ascontiguousarray(values.T)
    return columns


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column as doubles, with NaN for null."""
    return batch.column(column).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def _left(
    batch: pa.RecordBatch, label: str, mu: str, grid: Sequence[float], effects: Sequence[tuple], unpacked: Mapping[str, np.ndarray]
) -> Iterator[np.ndarray]:
    """For each penalty the label without the mean and the effects; NaN where one is missing."""
    mean = _numbers(batch, mu)
    above = _numbers(batch, label) - mean
    first = {}
    for name, places, _ in effects:
        if places is None:
            n = _numbers(batch, f"{name}_n")
            first[name] = n, _numbers(batch, f"{name}_sr") - n * mean
    for i, lam in enumerate(grid):
        left = above
        for name, places, optional in effects:
            if places is None:
                n, total = first[name]
                effect = total / (n + lam)
            else:
                effect = unpacked[name][places[i]]
            left = left - (np.nan_to_num(effect) if optional else effect)
        yield left


def score_models(
    holdout: DataFrame,
    models: Mapping[str, EffectModel],
    label: str = "rating",
    group: str | None = None,
) -> DataFrame:
    """Holdout RMSE of every model at each of its penalties, in one pass over ``holdout``.

    Returns ``(_g, model, penalty, rmse, n_missing, n_scored, rmse_scored)``. ``n_missing``
    counts rows whose prediction is null because a key value has no training group; ``rmse``
    is then null, rather than a score over a subset, while ``rmse_scored`` is the RMSE over
    the rows that have a prediction.
    """
    rows = with_group(holdout, group)
    scored = {lam for m in models.values() for lam in m.penalties}
    needed: dict[str, Stage] = {}
    keys: list[str] = []
    for m in models.values():
        for st in m.stages:
            needed[st.name] = _at_penalties(st, scored)
            if st.key not in keys:
                keys.append(st.key)
    means = [F.expr(mu_sql(m.mu)).alias(f"_mu{mi}") for mi, m in enumerate(models.values())]
    joined = rows.select(GROUP, F.col(label).cast("double").alias(label), *keys, *means)
    joined = _attach_packed(joined, list(needed.values())).drop(*keys)
    names, entries, parts, required, sizes = [], [], [], [], _sizes(needed.values())
    for mi, (model_name, m) in enumerate(models.items()):
        names.append(f"m{mi}_missing")
        required.append([f"{st.name}_n" for st in m.stages if st.name not in m.optional])
        parts.append((m.penalties, _places([needed[st.name] for st in m.stages], m.penalties, m.optional)))
        for li, lam in enumerate(m.penalties):
            names.append(f"m{mi}_sse{li}")
            quoted = model_name.replace("'", "''")
            entries.append(
                f"named_struct('model', '{quoted}', 'penalty', {_lit(lam)}, "
                f"'sse', m{mi}_sse{li}, 'n_missing', m{mi}_missing)"
            )

    def errors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        unpacked = _unpacked(batch, sizes)
        for mi, (counts, (grid, effects)) in enumerate(zip(required, parts)):
            yield np.any([np.isnan(_numbers(batch, c)) for c in counts], axis=0).astype(np.float64)
            for error in _left(batch, label, f"_mu{mi}", grid, effects, unpacked):
                yield error * error

    totals = sum_in_batches(joined, [GROUP], names, errors).withColumnRenamed("_n", "n_rows")
    with whole_batches(holdout.sparkSession):
        totals = materialize(totals, scratch_folder(holdout.sparkSession, "scores"))
    long = totals.select(
        GROUP, "n_rows", F.expr(f"explode(array({', '.join(entries)})) AS e")
    ).select(GROUP, "n_rows", "e.*")
    rmse = F.when(
        (F.col("n_missing") == 0) & (F.col("n_rows") > 0), F.sqrt(F.col("sse") / F.col("n_rows"))
    )
    return long.select(
        GROUP,
        "model",
        "penalty",
        rmse.alias("rmse"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.col("n_rows") - F.col("n_missing")).alias("n_scored"),
        F.sqrt(F.col("sse") / (F.col("n_rows") - F.col("n_missing"))).alias("rmse_scored"),
    )


def effect_table(model: EffectModel, stage: int, lam: float) -> DataFrame:
    """Stage ``stage`` (0-based) of ``model`` at penalty ``lam``: ``key, n, effect``."""
    st = model.stages[stage]
    return st.table.select(
        F.col(GROUP),
        F.col(st.key),
        F.col(f"{st.name}_n").alias("n"),
        F.expr(st.effect_sql(lam, mu_sql(model.mu))).alias("effect"),
    )
