"""Top-k unseen items per user for an additive model.

With ``score(user, item) = user part + item part``, a user's ranking of items is the global
ranking of the item part with the items the user has seen removed. So a user with ``s``
seen items needs only the first ``k + s`` items of the global ranking: at most ``s`` of
them are seen, leaving at least ``k``. Candidates are generated by exploding each user's
rank range and looking the ranks up in the (catalogue-sized) ranked item table, which emits
``k + s`` rows per user, linear in the ratings, and never pairs every user with every item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize_counted, scratch_folder

# Item parts closer than this may give equal scores once a user's part is added.
_ROUNDING = "1e-12D"


def top_unseen_items(
    item_scores: DataFrame,
    user_scores: DataFrame,
    seen: DataFrame,
    k: int = 10,
) -> DataFrame:
    """``user_id, rank, item_id, score`` for the ``k`` best unseen items of each user.

    ``item_scores``: ``item_id, item_part``; ``user_scores``: ``user_id, user_part``;
    ``seen``: distinct ``user_id, item_id`` pairs. Ranked by score descending, then
    item_id ascending, where score = user_part + item_part.
    """
    order = Window.orderBy(F.col("item_part").desc(), F.col("item_id").asc())
    near = f"OVER (ORDER BY item_part DESC RANGE BETWEEN CURRENT ROW AND {_ROUNDING} FOLLOWING)"
    ranked = item_scores.withColumn("grank", F.row_number().over(order))
    # Equal item parts give equal scores, in the order of the ranking; only unequal ones that
    # may round to one score call for candidates beyond the cut.
    alike = F.expr(f"min(item_part) {near}") == F.col("item_part")
    last = F.when(alike, F.col("grank")).otherwise(F.expr(f"max(grank) {near}")).alias("last")
    ranked, n_items = materialize_counted(
        ranked.select("item_id", "item_part", "grank", last), scratch_folder(item_scores.sparkSession, "ranked-items")
    )
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    cut = F.least(F.lit(n_items), F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0))).cast("int")
    users = (
        user_scores.join(n_seen, "user_id", "left")
        .withColumn("grank", cut)
        .join(broadcast_if_small(ranked.select("grank", "last"), rows=n_items), "grank")
        .select("user_id", "user_part", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("grank"))
    )
    cands = users.join(broadcast_if_small(ranked.drop("last"), rows=n_items), "grank").join(seen, ["user_id", "item_id"], "left_anti")
    score = F.col("user_part") + F.col("item_part")
    per_user = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        cands.withColumn("score", score)
        .withColumn("rank", F.row_number().over(per_user).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "item_id", "score")
    )
