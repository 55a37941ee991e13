"""Exact deduplication with an extendible-hash index on shared files.

Every text gets a 64-bit key. The index holds one slot per distinct key, so a text with
millions of copies is one slot. A directory over the leading key bits doubles until no
bucket holds more than ``capacity`` slots; buckets that fit together stay merged. One owner
task writes the slots of each bucket, a contiguous range of keys, sorted by key. Texts whose
keys repeat are then compared byte by byte and chained under their key, so two different
texts with one key never count as copies.

Defined results: a null text counts as empty, and empty texts are copies of each other. The
row with the largest id stays; rows that repeat an id are all marked like that id. A null id
never stays before another id. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder

# Slots per bucket: 32 bytes each, so a bucket is about 32 MB.
BUCKET_CAPACITY = 1_000_000


def _slot(key: str, depth: int) -> Column:
    """The leading ``depth`` bits of a key: its place in a directory of 2**depth entries."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(slots: DataFrame, count: int, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """Directory entries ``entry, bucket, local_depth`` and the global depth.

    The directory doubles while some entry holds more than ``capacity`` slots. Then each
    entry points to the largest bucket around it that still fits, as if only overfull
    buckets had been split.
    """
    depth = max(0, math.ceil(math.log2(max(count, 1) / capacity)))
    while True:
        loads = slots.groupBy(_slot("key", depth).alias("entry")).agg(F.count(F.lit(1)).alias("load"))
        if depth == 63 or (loads.agg(F.max("load")).first()[0] or 0) <= capacity:
            break
        depth += 1
    local, bucket = F.lit(depth), F.col("entry")
    for d in range(depth - 1, -1, -1):
        around = F.shiftrightunsigned("entry", depth - d)
        fits = F.sum("load").over(Window.partitionBy(around)) <= capacity
        local = F.when(fits, F.lit(d)).otherwise(local)
        bucket = F.when(fits, F.shiftleft(around, depth - d)).otherwise(bucket)
    return loads.select("entry", bucket.alias("bucket"), local.alias("local_depth")), depth


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_CAPACITY,
    key_of: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the rows with the same text. ``key_of`` maps a text
    to its 64-bit key.
    """
    folder = scratch_folder(docs.sparkSession, "exact-index")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", key_of(F.col("text")))
    rows = materialize(texts.select("id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), f"{folder}/rows")

    slots, count = materialize_counted(
        rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("last_id")), f"{folder}/slots"
    )
    entries, depth = directory(slots, count, capacity)
    index = materialize(
        slots.withColumn("entry", _slot("key", depth))
        .join(broadcast_if_small(entries), "entry")
        .drop("entry")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key"),
        f"{folder}/index",
    )

    # Copies are summed up per task before the shuffle, so a text with very many copies
    # never gathers in one task.
    repeated, n_repeated = materialize_counted(index.where("copies > 1").select("key"), f"{folder}/repeated")
    chains = (
        texts.join(broadcast_if_small(repeated, rows=n_repeated), "key", "left_semi")
        .groupBy("key", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    chains, n_chains = materialize_counted(chains, f"{folder}/chains")
    alone = F.col("group_size").isNull()
    return rows.join(broadcast_if_small(chains, rows=n_chains), ["key", "digest"], "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id repeats. Of rows that
    repeat an id one stays."""
    folder = scratch_folder(docs.sparkSession, "exact-copies")
    ids = exact_groups(docs, id_col, text_col).groupBy(F.col("id").alias(id_col))
    ids = ids.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("NOT kept OR rows > 1")
    ids, count = materialize_counted(ids, folder)
    once = docs.join(broadcast_if_small(ids, rows=count), id_col, "left_anti")
    again = docs.join(broadcast_if_small(ids.where("kept"), rows=count), id_col, "left_semi").dropDuplicates([id_col])
    return once.unionByName(again).select(*docs.columns)
