"""Mixing sources to target weights by repeating documents.

The mix holds ``volume`` times the words of the whole corpus, shared among the sources by
weight. A source cannot give more than ``max_repeats`` times its own words; what it cannot
take is shared again by weight among the others, until none is above its limit. The target
over the source's words is its repetition rate: every document is taken floor(rate) times,
and once more with probability equal to the fraction, decided by a hash of its id. A few long
documents could carry a source far off its target, so those that hold more than a thousandth
of their source's words are drawn in turn instead of each by itself.

Defined results: a null text has no words; a null source is a source of its own, last in
order; a source without words has target 0 and its documents are not taken. The choice
depends on the rows and ``seed`` only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.joins import lookup_join
from ratewise.session import materialize, scratch_folder

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Documents with more than one in so many of their source's words are long.
LONG_SHARE = 1000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """``source, source_size, target, rate`` for a table of ``source, size``.

    Sources in code-point order, null last, take the weights in turn. In order of limit
    per weight, the sources that reach their limit come first: each source compares its
    limit with the share it would get if all before it were at theirs.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("total", volume * F.sum("source_size").over(everything))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source that stays below its limit sets the level of all that do.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("limit"), common * F.col("weight")))
    return levelled.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def _uniform(seed: int, column: str) -> Column:
    """53 bits of a hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(column)), 11) / F.lit(2.0**53)


def long_draws(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``source, id, drawn``: the draws of long documents, fewer than ``LONG_SHARE`` per source.

    They are lined up by size, and the running sum of their fractions, from a hashed start on,
    draws a document whenever it passes a whole number. Each is drawn with its fraction as
    probability, and one that is drawn makes up for the one before that was not.
    """
    sized = lookup_join(sizes, targets, ["source"], null_safe=True, measure=True)
    long = sized.where(F.col("size") * LONG_SHARE > F.col("source_size"))
    long = long.groupBy("source", "id").agg(F.max("size").alias("size"), F.max(F.col("rate") % 1).alias("fraction"))
    by_size = Window.partitionBy("source").orderBy(F.desc("size"), F.xxhash64(F.lit(seed), "id"), "id")
    place = F.row_number().over(by_size)

    def whole(n: Column) -> Column:
        return F.floor(n * F.col("fraction") + _uniform(seed, "source"))

    return long.select("source", "id", (whole(place) - whole(place - 1)).alias("drawn"))


def _with_copies(docs: DataFrame, rows: DataFrame, text_col: str, id_col: str, source_col: str, seed: int, **shares) -> DataFrame:
    """``rows`` (which have ``id, source``) or else the sizes of ``docs``, with ``copies``,
    ``source_size`` and ``target``."""
    folder = scratch_folder(docs.sparkSession, "mix")
    sizes = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")),
        f"{folder}/sizes",
    )
    targets = materialize(source_targets(sizes, **shares), f"{folder}/targets")
    long = materialize(long_draws(sizes, targets, seed), f"{folder}/long")
    known = lookup_join(sizes if rows is None else rows, targets, ["source"], null_safe=True, measure=True)
    drawn = F.coalesce("drawn", (_uniform(seed, "id") < F.col("rate") % 1).cast("long"))
    known = lookup_join(known, long, ["source", "id"], null_safe=True, measure=True)
    return known.withColumn("copies", F.floor("rate") + drawn)


def copies_taken(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
    **shares,
) -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, copies``.

    ``shares`` are the options of ``source_targets``.
    """
    return _with_copies(docs, None, text_col, id_col, source_col, seed, **shares).select(
        "id", "source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
    **shares,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken. Texts are not
    shuffled unless there are too many sources to broadcast."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source")
    )
    return (
        _with_copies(docs, rows, text_col, id_col, source_col, seed, **shares)
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("row.*")
    )
