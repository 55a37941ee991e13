"""Similarity join of texts on their word shingles, by chosen paths.

Texts are sets of five-word shingles; two are linked if the Jaccard similarity of their sets
is at least ``similarity``. Equal sets are joined first and then count as one with a weight.

Every set gets a signature of sampled shingles: for each of many hash functions the shingle
with the least value, which two sets share with a probability equal to their similarity. A
run puts sets that share one sampled shingle into a bucket. A large bucket is split again by
two more sampled shingles, chosen by the path that led to it, and so on, until buckets are
small or hold sets so alike that they do not fall apart. All pairs inside a bucket are
compared exactly, large buckets in blocks spread over tasks, and runs repeat until a pair at
the threshold is missed with less than ``miss`` probability.

Pairs never leave their task: each set gets its number of links and a link to the first
set of its group in the task, which is enough to find the classes. A pair that shares several buckets counts
in the first of them.

Defined results: words are lower-case runs without white space; a text of fewer than five
words is one shingle; a null text or one without words is like no other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import components
from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISS = 1e-5
SAMPLED = 32
# Buckets of more sets are split.
BUCKET_SETS = 256
# Sets on one side of a cell, where the sets of a bucket that stayed large are compared.
BLOCK_SETS = 1024
# A part that keeps this share of its bucket shows that the bucket does not fall apart.
STAYS_TOGETHER = 0.6
DEEPEST = 8

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 2**32, SAMPLED, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SAMPLED, dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of a text's shingles as 32-bit hashes."""
    words = (text or "").lower().encode().split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(codes))
    if not n:
        return np.array([], np.uint32)
    mixed = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ codes[k : len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(16)).astype(np.uint32))


def signature(items: np.ndarray) -> np.ndarray:
    """For each hash function the least value among the items."""
    out = np.full(SAMPLED, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(items), 4096):
        some = items[at : at + 4096]
        np.minimum(out, (some[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(1), out=out)
    return out


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame(
            {
                "id": batch["id"],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "sampled": [signature(s).astype(np.int64) for s in sets],
            }
        )


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "items": [shingles(t).tobytes() for t in batch["text"]]})


def buckets(sets: DataFrame, runs: int, folder: str) -> DataFrame:
    """``bucket, id, n``: the buckets of at least two sets, ``n`` sets each, equal ones once.

    ``sets`` has ``id`` and ``sampled``.
    """

    def counted(members: DataFrame, path: str) -> tuple[DataFrame, int]:
        """Members of buckets with company, with the number and a digest of the members."""
        sizes = members.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.max("was").alias("was")
        )
        sizes, count = materialize_counted(sizes.where("n > 1"), f"{path}-sizes")
        return sizes, count

    first = F.explode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.xxhash64(r, F.get("sampled", r))))
    members = sets.select(first.alias("bucket"), "id").withColumn("was", F.lit(None).cast("long"))
    final = []
    for depth in range(DEEPEST + 1):
        sizes, count = counted(members, f"{folder}/bucket-{depth}")
        done = (F.col("n") <= BUCKET_SETS) | F.coalesce(F.col("n") >= STAYS_TOGETHER * F.col("was"), F.lit(False))
        if depth == DEEPEST:
            done = F.lit(True)
        # Buckets with the same members hold the same pairs: one of them is enough.
        kept = sizes.where(done).groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
        final.append(members.join(kept.select("bucket", "n"), "bucket").select("bucket", "id", "n"))
        open_sizes = sizes.where(~done).select("bucket", "n")
        if depth == DEEPEST or not open_sizes.head(1):
            break
        path = [F.pmod(F.xxhash64("bucket", F.lit(k)), F.lit(SAMPLED)).cast("int") for k in (1, 2)]
        parts = F.explode(F.array(*[F.xxhash64("bucket", c, F.get("sampled", c)) for c in path]))
        open_members = members.join(broadcast_if_small(open_sizes), "bucket").select("bucket", "id", "n").join(sets, "id")
        # Both shingles may be the same one; then there is one part.
        members = materialize(
            open_members.select(parts.alias("bucket"), "id", F.col("n").alias("was")).distinct(), f"{folder}/split-{depth}"
        )
    result = final[0]
    for some in final[1:]:
        result = result.unionByName(some)
    return result


def compare(items: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets are similar, as a square of booleans."""
    n = len(items)
    sizes = np.array([len(s) for s in items])
    values, column, times = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    row, column = row[shared], number[column[shared]]
    common, width = np.zeros((n, n), np.float32), 8192
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        part = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        common += part @ part.T
    either = sizes[:, None] + sizes[None, :] - common
    return common >= similarity * either


def _similar(similarity: float):
    """A function that compares the sets of one cell: ``id, smallest linked id, links``."""

    def cell(rows: list[tuple]) -> list[tuple]:
        ids, weights, sides, paths, items, keys = zip(*rows)
        if len(ids) < 2:
            return []
        bucket, left, right = keys[0]
        like = compare([np.frombuffer(x, np.uint32) for x in items], similarity)
        np.fill_diagonal(like, False)
        side = np.array(sides)
        if left != right:
            like &= side[:, None] != side[None, :]
        if not like.any():
            return []
        group = _groups(np.array(ids), like)
        # A pair belongs to the first bucket that both sets are in.
        for pairs in _earlier(paths, bucket):
            like[pairs] = False
        links = like @ np.array(weights)
        return [(int(i), int(g), int(n)) for i, g, n in zip(ids, group, links) if n or i != g]

    return cell


def _groups(ids: np.ndarray, like: np.ndarray) -> np.ndarray:
    """The smallest id that each set is linked with, directly or over others in the cell."""
    a, b = np.nonzero(like)
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        if (least == before).all():
            return least


def _earlier(paths: tuple, bucket: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Squares of pairs that share a bucket before this one."""
    members: dict[int, list[int]] = {}
    for i, path in enumerate(paths):
        for other in path:
            if other < bucket:
                members.setdefault(other, []).append(i)
    for rows in members.values():
        if len(rows) > 1:
            yield np.ix_(rows, rows)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, miss: float = MISS
) -> DataFrame:
    """One row per document: ``id, class_id, n_links``.

    ``class_id`` is the smallest id of all documents linked with this one, directly or over
    others; ``n_links`` counts the other documents that are similar to it. Ids are longs.
    """
    folder = scratch_folder(docs.sparkSession, "near-copies")
    runs = math.ceil(math.log(miss) / math.log(1 - similarity)) if similarity < 1 else 1
    if runs > SAMPLED:
        raise ValueError(f"a similarity of {similarity} takes {runs} runs to miss {miss} of the links; there are {SAMPLED}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInPandas(_signatures, "id long, digest binary, sampled array<long>"), f"{folder}/rows")
    sets = materialize(
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("sampled").alias("sampled")),
        f"{folder}/sets",
    )
    found = materialize(buckets(sets.select("id", "sampled"), runs, folder), f"{folder}/found")
    paths, count = materialize_counted(
        found.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("paths")), f"{folder}/paths"
    )
    wanted = paths.join(sets.select("id", "weight"), "id")
    items = texts.join(broadcast_if_small(paths.select("id"), rows=count), "id", "left_semi").mapInPandas(
        _sets, "id long, items binary"
    )
    items = materialize(items.join(wanted, "id"), f"{folder}/items")

    # A bucket is a triangle of cells, each comparing two of its blocks.
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (
        found.withColumn("blocks", blocks)
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "id", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"))
    )
    cell = _similar(similarity)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = [], None
        for batch in batches:
            out = []
            for b, left, right, *row in batch.itertuples(index=False, name=None):
                if (b, left, right) != key:
                    out += cell(held) if len(held) > 1 else []
                    held, key = [], (b, left, right)
                held.append((*row, key))
            yield pd.DataFrame(out, columns=["id", "near", "links"])
        yield pd.DataFrame(cell(held) if len(held) > 1 else [], columns=["id", "near", "links"])

    links = materialize(
        cells.join(items, "id")
        .repartition("bucket", "left", "right")
        .sortWithinPartitions("bucket", "left", "right")
        .select("bucket", "left", "right", "id", "weight", "side", "paths", "items")
        .mapInPandas(compared, "id long, near long, links long"),
        f"{folder}/links",
    )
    classes = components(links.select(F.col("id").alias("a"), F.col("near").alias("b")), f"{folder}/classes")
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id", "left")
    named = sets.select("digest", "id", "weight").join(linked, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    return rows.select("id", "digest").join(named, "digest", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
