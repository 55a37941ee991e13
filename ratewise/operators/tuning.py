"""Choosing penalties from RMSE curves, and the printed one-line result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import shortest_number


def best_penalties(curves: DataFrame, by: str = "model") -> DataFrame:
    """The lowest non-null RMSE per curve and its penalty; the smaller penalty wins a tie.

    Selection is on the unrounded RMSE. A curve whose scores are all null gives null
    penalty and RMSE.
    """
    best = curves.groupBy(by).agg(
        F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "penalty"))).alias("b")
    )
    return best.select(by, F.col("b.penalty").alias("penalty"), F.col("b.rmse").alias("rmse"))


def best_result_message(rmse: str = "rmse", penalty: str = "penalty") -> F.Column:
    """'The best achieved RMSE is <rmse to 5 places, half-even> with a penalty of <λ>'."""
    return F.concat(
        F.lit("The best achieved RMSE is "),
        shortest_number(F.bround(F.col(rmse), 5)),
        F.lit(" with a penalty of "),
        shortest_number(F.col(penalty)),
    )

