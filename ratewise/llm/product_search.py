"""Exact top-k search by integer inner product with MaxScore pruning.

Candidates are dealt to shards and queries to blocks; one task holds one shard and one block.
A shard keeps a posting list of rows and values per term (vector component). For each query
the terms are ordered by the most they can add to a score. The smallest of them that cannot
reach the current k-th best score together are non-essential: only the postings of the
others are traversed, and the non-essential terms are looked up for rows that can still
compete. The best rows of each shard are merged per query.

Defined results: vectors that are null or hold a null component take no part; shorter
vectors count as padded with zeros; equal scores go to the smaller id; a query never finds
its own id; a query with fewer than k candidates gets all of them; of rows that repeat an id
one counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
# Rows with the largest values of a query's strongest term, scored first to set a threshold.
SEED_ROWS = 64


class Shard:
    """Posting lists, columns and value ranges of one shard of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.rows, self.columns = ids, vectors, np.ascontiguousarray(vectors.T)
        self.postings = [(r := np.flatnonzero(c), c[r]) for c in self.columns]
        # An absent value counts as zero, so ranges include it.
        self.high, self.low = np.maximum(vectors.max(0), 0), np.minimum(vectors.min(0), 0)
        by_value = np.argsort(self.columns, axis=1, kind="stable")
        self.lowest, self.highest = by_value[:, :SEED_ROWS], by_value[:, -SEED_ROWS:]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows."""
        bound = np.maximum(query * self.high, query * self.low)
        order = np.argsort(bound, kind="stable")
        strongest = order[-1]
        seeds = (self.highest if query[strongest] > 0 else self.lowest)[strongest]
        seeds = seeds[self.ids[seeds] != query_id]
        first = np.sort(self.rows[seeds] @ query)
        threshold = first[-k] if len(first) >= k else None

        reach = np.cumsum(bound[order])
        split = 0 if threshold is None else int(np.searchsorted(reach, threshold, side="left"))
        scores = np.zeros(len(self.ids), np.int64)
        for term in order[split:]:
            if query[term]:
                rows, values = self.postings[term]
                scores[rows] += query[term] * values
        alive = self.ids != query_id
        rest = int(reach[split - 1]) if split else 0
        if threshold is not None:
            alive &= scores + rest >= threshold
        alive = np.flatnonzero(alive)
        total = scores[alive]
        for term in order[:split][::-1]:
            total = total + query[term] * self.columns[term][alive]
            rest -= int(bound[term])
            keep = total + rest >= threshold
            alive, total = alive[keep], total[keep]
        best = np.lexsort((self.ids[alive], -total))[:k]
        return self.ids[alive[best]], total[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, id, score`` for the k best rows of ``vectors`` for each query.

    Both tables have ``id`` (long) and ``vector`` (array of longs).
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        )

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def grid(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        # Rows that repeat an id came to the same shard and block.
        rows, asked = rows.drop_duplicates("id"), asked.drop_duplicates("id")
        width = max([0, *map(len, rows["vector"]), *map(len, asked["vector"])])
        if len(rows) and len(asked) and width:
            shard = Shard(rows["id"].to_numpy(), _matrix(rows["vector"], width))
            for query_id, query in zip(asked["id"].to_numpy(), _matrix(asked["vector"], width)):
                ids, scores = shard.search(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({c: np.array([], np.int64) for c in ("query_id", "id", "score")})

    best = (
        grid(vectors, "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(grid(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
