"""Jobs that follow delivered ratings instead of starting from the whole history again.

* ``upsert_rating_buckets`` merges deliveries into the stored current ratings, bucket by bucket.
* ``effects_from_changes`` updates the published film and user effects from what changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import running_effects
from ratewise.operators.buckets import RatingBuckets
from ratewise.plans.deliveries import REFRESH_PENALTY
from ratewise.session import (
    dataset_folder,
    input_state,
    publish_version,
    published_versions,
    read_published,
    scratch_folder,
)
from ratewise.sources import deliveries as V
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_rating_lines, read_ratings


def _merged_buckets(spark: SparkSession, data_dir: str) -> tuple[RatingBuckets, int]:
    """The current ratings after all deliveries, and the version with the history alone.

    A changed history starts another table; deliveries that came since the last run are merged.
    """
    history = hashlib.sha1(repr(input_state(spark, data_dir, ["ratings"])).encode()).hexdigest()[:12]
    store = RatingBuckets(spark, dataset_folder(spark, data_dir, "rating_buckets", history))
    versions = store.versions()
    if not versions:
        store.create(valid_ratings(read_ratings(spark, data_dir)))
        versions = store.versions()
    store.merge(V.accepted_ratings(V.parse_rating_lines(read_rating_lines(spark, data_dir))).select(*V.KEY))
    return store, versions[0]


def upsert_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the deliveries changed in the current ratings: new pairs of user and film, and those
    with another rating or time than in the history."""
    store, history = _merged_buckets(spark, data_dir)
    return store.changes(history)


def effects_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film and user effects before and after the deliveries.

    The statistics of the history are computed once and stored; those after the deliveries come
    from the changed ratings. Both kinds of effects are published as one version.
    """
    store, history = _merged_buckets(spark, data_dir)
    base, folder = f"{store.base}/effects", scratch_folder(spark, "effects-from-changes")
    if not published_versions(spark, f"{base}/history"):
        stats = running_effects.statistics(store.read(history), REFRESH_PENALTY, folder)
        publish_version(stats, f"{base}/history")
    stored = read_published(spark, f"{base}/history")
    stats = running_effects.updated_statistics(
        stored, store.changes(history), store.read(history), REFRESH_PENALTY, folder
    )
    after = running_effects.effects(stats, REFRESH_PENALTY)
    publish_version(after, f"{base}/current")
    before = running_effects.effects(stored, REFRESH_PENALTY).select(
        "kind", "id", F.col("n").alias("n_before"), F.col("effect").alias("effect_before")
    )
    return (
        read_published(spark, f"{base}/current")
        .join(before, ["kind", "id"], "left")
        .select(
            "kind",
            "id",
            F.coalesce("n_before", F.lit(0).cast("long")).alias("n_before"),
            "effect_before",
            F.col("n").alias("n_after"),
            F.col("effect").alias("effect_after"),
        )
    )
