"""Jointly penalised additive effects, solved by preconditioned conjugate gradients.

The effects ``b`` of several keys minimise

    Σ over rows (label − μ − Σ_k b_k(row's key k))² + λ Σ_k Σ_v b_k(v)²

with μ the mean label (not penalised). The minimiser solves ``(AᵀA + λI) b = Aᵀ(label − μ)``,
where ``A`` has one 1 per row and key. A step of the iteration needs one product with ``AᵀA``.

Some keys are attributes of the first one, as a film's genres and release year are. Their part
of the product comes from sums per film, so a pass over the rows looks up and sums two keys,
not four. An attribute also overlaps with its films: a shift of all films of a genre can be
undone by the genre. A diagonal preconditioner leaves such directions to many small steps. This
one eliminates the films' effects first and then scales what is left of the attributes, which
takes 25 to 30 steps from thousands of rows to a million.

Vectors live in one table keyed by ``(kind, id)``, written every step, so the plan never grows
with the iterations and a lost executor costs one step.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small, lookup_join
from ratewise.session import materialize, scratch_folder

KEY = ["kind", "id"]


def _per_key(rows: DataFrame, keys: Mapping[str, str], **sums: Column) -> DataFrame:
    """Sums over the rows of each key: ``kind, id`` and one column per sum."""
    entries = [F.struct(F.lit(kind).alias("kind"), F.col(c).cast("long").alias("id")) for kind, c in keys.items()]
    return (
        rows.select(F.explode(F.array(*entries)).alias("k"), *[v.alias(c) for c, v in sums.items()])
        .groupBy("k.kind", "k.id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def _attributes(rows: DataFrame, first: str, attributes: Mapping[str, str], folder: str) -> tuple[DataFrame, DataFrame]:
    """``member, kind, id`` for each value of the first key and attribute, and ``kind, id, key``
    with the text behind each attribute's id."""
    schema = "member long, kind string, key string"
    if not attributes:
        none = rows.sparkSession.createDataFrame([], f"{schema}, id long")
        return none.select("member", *KEY), none.select(*KEY, "key")
    values = rows.select(
        F.col(first).cast("long").alias("member"),
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("key")) for kind, c in attributes.items()
        ])).alias("a"),
    ).select("member", "a.*").distinct()
    values = materialize(values, f"{folder}/values")
    if values.groupBy("member", "kind").count().where("count > 1").head(1):
        raise ValueError(f"{list(attributes.values())} must have one value for each {first}")
    names = materialize(
        values.select("kind", "key").distinct().withColumn("id", F.monotonically_increasing_id()), f"{folder}/names"
    )
    members = lookup_join(values, names, ["kind", "key"], null_safe=True).select("member", *KEY)
    return materialize(members, f"{folder}/members"), names


def _to_attributes(members: DataFrame, table: DataFrame, first: str, *columns: str) -> DataFrame:
    """Sums of the first key's ``columns`` over the members of each attribute value."""
    own = table.where(F.col("kind") == first).select(F.col("id").alias("member"), *columns)
    return lookup_join(members, own, ["member"], null_safe=True).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in columns])


def _to_members(members: DataFrame, table: DataFrame, first: str, column: str) -> DataFrame:
    """The sum of ``column`` over the attributes of each value of the first key."""
    total = lookup_join(members, table.select(*KEY, column), KEY).groupBy("member").agg(F.sum(column).alias("_sum"))
    return total.select(F.lit(first).alias("kind"), F.col("member").alias("id"), "_sum")


def _precondition(state: DataFrame, members: DataFrame, first: str, column: str, out: str) -> DataFrame:
    """Adds ``out``: ``column`` solved for the attributes with the first key eliminated, then
    for the first key. ``pivot`` is what scales each key's equation after the elimination."""
    share = state.withColumn("_share", F.col("n") * F.col(column) / F.col("pivot"))
    taken = _to_attributes(members, share, first, "_share")
    solved = lookup_join(state, taken, KEY, null_safe=True).withColumn(
        out, (F.col(column) - F.coalesce("_share", F.lit(0.0))) / F.col("pivot")
    )
    back = _to_members(members, solved, first, out)
    return lookup_join(solved, back, KEY, null_safe=True).withColumn(
        out, F.col(out) - F.coalesce(F.col("n") * F.col("_sum") / F.col("pivot"), F.lit(0.0))
    ).drop("_share", "_sum")


def fit_joint_effects(
    rows: DataFrame,
    keys: Mapping[str, str],
    attributes: Mapping[str, str],
    penalty: float,
    label: str = "rating",
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """``kind, key, effect``: the joint penalised effects of all keys, each key as a string.

    ``keys`` maps kinds to whole-number columns, ``attributes`` to columns that have one value
    for each value of the first key. A null key is one group. ``penalty`` must be positive.
    ``rows`` are read in every step, so they should come from a written table.

    The iteration ends when no key's equation is off by more than ``tol`` of its own weight
    (rows plus penalty), and raises ``ArithmeticError`` if ``max_iter`` steps don't get there.
    """
    if penalty <= 0:
        raise ValueError("the joint problem needs a positive penalty")
    first = next(iter(keys))
    folder = scratch_folder(rows.sparkSession, "joint")
    members, names = _attributes(rows, keys[first], attributes, folder)
    sums = materialize(_per_key(rows, keys, n=F.lit(1.0), s=F.col(label)), f"{folder}/sums")
    totals = {r["kind"]: r for r in sums.groupBy("kind").agg(F.count("*").alias("keys"), F.sum("n").alias("n"), F.sum("s").alias("s")).collect()}
    if not totals:
        return sums.select("kind", F.col("id").cast("string").alias("key"), F.col("s").alias("effect"))
    mu = totals[first]["s"] / totals[first]["n"]

    # x: solution, r: residual, z: preconditioned residual, q: previous direction.
    lam = F.lit(float(penalty))
    own = sums.select(*KEY, "n", (F.col("s") - F.col("n") * mu).alias("r"), (F.col("n") + lam).alias("pivot"))
    left = own.withColumn("pivot", F.col("n") * lam / (F.col("n") + lam))
    groups = _to_attributes(members, left, first, "n", "r", "pivot").withColumn("pivot", F.col("pivot") + lam)
    start = materialize(own.unionByName(groups), f"{folder}/start")
    state = _precondition(start, members, first, "r", "z").withColumns({"x": F.lit(0.0), "q": F.lit(0.0)})
    state = materialize(state, f"{folder}/step0")
    beta = 0.0

    for step in range(1, max_iter + 1):
        current = state.withColumn("p", F.col("z") + F.lit(beta) * F.col("q"))
        looked = rows
        for i, (kind, column) in enumerate(keys.items()):
            part = current.where(F.col("kind") == kind).select(*KEY, "p")
            if kind == first:
                part = lookup_join(part, _to_members(members, current, first, "p"), KEY, null_safe=True)
                part = part.withColumn("p", F.col("p") + F.coalesce("_sum", F.lit(0.0)))
            part = part.select(F.col("id").alias(column), F.col("p").alias(f"_p{i}"))
            looked = lookup_join(looked, broadcast_if_small(part, rows=totals[kind]["keys"]), [column], null_safe=True)
        row_sum = reduce(Column.__add__, [F.col(f"_p{i}") for i in range(len(keys))])
        product = materialize(_per_key(looked, keys, ap=row_sum), f"{folder}/product{step}")
        product = product.unionByName(_to_attributes(members, product, first, "ap"))
        moved = lookup_join(current, product, KEY, null_safe=True).withColumn("ap", F.col("ap") + lam * F.col("p"))
        # The step's scalars are observed while it is written. The next preconditioned residual
        # is z - alpha * w, so what makes the next direction conjugate follows from sums known here.
        seen = Observation(f"conjugate-gradient-step-{step}")
        moved = _precondition(moved, members, first, "ap", "w").observe(
            seen,
            F.sum(F.col("p") * F.col("r")).alias("p_r"),
            F.sum(F.col("p") * F.col("ap")).alias("p_ap"),
            F.sum(F.col("r") * F.col("w")).alias("r_w"),
            F.sum(F.col("ap") * F.col("w")).alias("ap_w"),
            F.max(F.abs("r") / (F.col("n") + lam)).alias("worst"),
        )
        moved = materialize(moved, f"{folder}/step{step}")
        got = seen.get
        if got["worst"] <= tol:
            break
        if not math.isfinite(got["worst"]):
            raise ArithmeticError(f"the joint effects diverged in step {step}")
        alpha = got["p_r"] / got["p_ap"]
        beta = (alpha * got["ap_w"] - got["r_w"]) / got["p_ap"]
        state = moved.select(
            *KEY, "n", "pivot",
            (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
            (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"),
            (F.col("z") - F.lit(alpha) * F.col("w")).alias("z"),
            F.col("p").alias("q"),
        )
    else:
        raise ArithmeticError(f"the joint effects did not converge in {max_iter} steps")
    text = F.when(F.col("kind").isin(list(attributes)), F.col("key")).otherwise(F.col("id").cast("string"))
    return lookup_join(state, names, KEY, null_safe=True).select("kind", text.alias("key"), F.col("x").alias("effect"))
