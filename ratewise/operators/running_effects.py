"""Film and user effects that follow changed ratings without a refit.

With n ratings of sum S, a film's effect at penalty λ and overall mean μ is

    b = (S − n·μ) / (n + λ) = a − μ·c,   a = S / (n + λ),   c = n / (n + λ)

so the sum of film effects over a user's ratings is A − μ·C, with A and C the sums of a and c
over the user's films. Kept per film are n and S, per user n, S, A and C. A changed rating moves
n and S of its film and user; a changed film moves A and C of the users who rated it; a new mean
moves nothing that is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted

SCHEMA = "kind string, id long, n long, total double, a double, c double"


def _shares(penalty: float) -> tuple[Column, Column]:
    # A film without ratings has no share, also where the penalty is 0.
    weight = F.col("n") + F.lit(float(penalty))
    return F.when(F.col("n") > 0, F.col("total") / weight).otherwise(0.0), F.when(
        F.col("n") > 0, F.col("n") / weight
    ).otherwise(0.0)


def statistics(ratings: DataFrame, penalty: float, folder: str) -> DataFrame:
    """``kind, id, n, total, a, c`` for every film and user, from all ratings.

    For films ``a`` and ``c`` are their own shares, for users the sums over their films.
    """
    totals = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")]
    a, c = _shares(penalty)
    films = ratings.groupBy(F.col("item_id").alias("id")).agg(*totals).select("*", a.alias("a"), c.alias("c"))
    films, count = materialize_counted(films, f"{folder}/films")
    shares = films.select(F.col("id").alias("item_id"), "a", "c")
    users = (
        ratings.join(broadcast_if_small(shares, rows=count), "item_id")
        .groupBy(F.col("user_id").alias("id"))
        .agg(*totals, F.sum("a").alias("a"), F.sum("c").alias("c"))
    )
    return _together(films, users)


def _together(films: DataFrame, users: DataFrame) -> DataFrame:
    return films.select(F.lit("item").alias("kind"), "*").unionByName(users.select(F.lit("user").alias("kind"), "*"))


def _added(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sums the columns of two tables by ``id``; those that a table lacks count as 0."""
    columns = [x for x in old.columns if x != "id"]
    rows = old.unionByName(new, allowMissingColumns=True).fillna(0, columns)
    return rows.groupBy("id").agg(*[F.sum(x).alias(x) for x in columns])


def updated_statistics(
    stored: DataFrame, changes: DataFrame, ratings_before: DataFrame, penalty: float, folder: str
) -> DataFrame:
    """``statistics`` after ``changes``, which hold ``user_id, item_id, old_rating, rating``: a
    null ``old_rating`` for a new rating, a null ``rating`` for one that was withdrawn.

    Of ``ratings_before`` only those of changed films are used.
    """
    changes = materialize(
        changes.select(
            "user_id",
            "item_id",
            (F.col("rating").isNotNull().cast("long") - F.col("old_rating").isNotNull().cast("long")).alias("n"),
            (F.coalesce("rating", F.lit(0.0)) - F.coalesce("old_rating", F.lit(0.0))).alias("total"),
        ),
        f"{folder}/changes",
    )
    moved = changes.groupBy(F.col("item_id").alias("id")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    films = stored.where("kind = 'item'").drop("kind")
    a, c = _shares(penalty)
    after = _added(films.drop("a", "c"), moved).select("id", "n", "total", a.alias("a"), c.alias("c"))
    after = materialize(after, f"{folder}/films")

    old = films.select("id", F.col("a").alias("old_a"), F.col("c").alias("old_c"))
    shifts = after.join(moved.select("id"), "id").join(old, "id", "left").fillna(0.0, ["old_a", "old_c"])
    shifts = shifts.select(
        F.col("id").alias("item_id"), "a", "c", (F.col("a") - F.col("old_a")).alias("da"), (F.col("c") - F.col("old_c")).alias("dc")
    )
    shifts, count = materialize_counted(shifts, f"{folder}/shifts")
    shifts = broadcast_if_small(shifts, rows=count)
    # Who rated a changed film before gets its shift; who is new to it, its whole new share.
    known = ratings_before.select("user_id", "item_id").join(shifts, "item_id").select("user_id", F.col("da").alias("a"), F.col("dc").alias("c"))
    new = changes.join(shifts, "item_id").select(
        "user_id", "n", "total", (F.col("n") * F.col("a")).alias("a"), (F.col("n") * F.col("c")).alias("c")
    )
    part = known.unionByName(new, allowMissingColumns=True).withColumnRenamed("user_id", "id")
    users = _added(stored.where("kind = 'user'").drop("kind"), part)
    return _together(after, users).where("n > 0")


def effects(stats: DataFrame, penalty: float) -> DataFrame:
    """``kind, id, n, effect`` at the mean of all ratings behind ``stats``."""
    mean = stats.where("kind = 'item'").agg((F.sum("total") / F.sum("n")).alias("mean"))
    film = F.col("a") - F.col("mean") * F.col("c")
    user = (F.col("total") - F.col("n") * F.col("mean") - film) / (F.col("n") + F.lit(float(penalty)))
    effect = F.when(F.col("kind") == "item", film).otherwise(user).alias("effect")
    # One row, so that every row of ``stats`` learns the mean.
    return stats.join(F.broadcast(mean)).select("kind", "id", "n", effect)
