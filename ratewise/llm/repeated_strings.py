"""Finds every string of ``length`` bytes that starts more than once in a corpus.

A suffix array over the corpus would answer this but not fit in memory, so suffixes are
sorted one bucket at a time, with a cover sample for long ties. The cover is chosen by
content: in every string of ``length`` bytes the 32-byte piece with the least hash is a
sample point. Equal strings thus have their sample point at the same place, as with an
arithmetic difference cover, but one to two positions in a hundred are sampled instead of
one in ten.

1. Each text gives its sample points and the string starts that each of them serves.
2. Sample points whose piece occurs once in the corpus serve no repeated string and go.
3. The others form buckets by piece. A task reads whole buckets and ranks their points twice:
   by the bytes from the point on and by the bytes before it, backwards, with the common
   length of neighbours in both orders. The string that starts d bytes before a point equals
   another if both are in one rank group of d bytes to the left and of ``length - d`` bytes
   to the right. That compares bytes, not hashes, and sorts no string twice.

A bucket that is too full for one task is not gathered. Its strings are told apart by digests
instead, many at once: those that begin within one stretch before their sample point share a
core and lie in one hull. Equal hulls settle all of them as repeated, a core that occurs once
settles them as not repeated, and only what lies between is halved and looked at again. Counts
are summed up per task first, so a passage that most texts hold meets in no single task.

Texts that are equal as a whole enter once; all of their strings are repeated.

Defined results: a null text is empty; texts shorter than ``length`` hold no such string;
matches never cross texts. Rows that repeat an id have to repeat its text. Ids are longs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder

LENGTH = 200
PIECE = 32
# Bytes of text that are hashed in one go: about 50 bytes of memory for each.
_AT_ONCE = 2_000_000
# The same number of hash bits decides everywhere; the others hold the place in what is hashed.
_PLACE_BITS = np.uint64(22)
# Sample points ranked in one go, whole buckets at a time: about 50 MB. Fuller buckets are split.
RANKED_TOGETHER = 30_000

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each position on."""
    if len(_tables.get("up", ())) < len(data):
        _tables.update(up=_powers(_BASE, len(data)), down=_powers(pow(_BASE, -1, 2**64), len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _tables["up"][: len(data)], out=sums[1:])
    hashed = (sums[PIECE:] - sums[:-PIECE]) * _tables["down"][: len(data) - PIECE + 1]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def sample_points(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pieces and, for each start of a string, the place of its sample point."""
    hashed = piece_hashes(data)
    # The place in the low bits breaks ties and survives taking the minimum.
    bits = _PLACE_BITS
    least = (hashed >> bits << bits) | np.arange(len(hashed), dtype=np.uint64)
    window, reach = length - PIECE + 1, 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return hashed, (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _sampled(length: int):
    """Per text: digest, size and sample points ``piece, at, first, last`` (starts served)."""

    def text_pieces(data: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
        group, size = [], 0
        for i, raw in enumerate(data):
            for base in range(0, len(raw) - length + 1, _AT_ONCE):
                group.append((i, base, raw[base : base + _AT_ONCE + length - 1]))
                size += len(group[-1][2])
                if size >= _AT_ONCE:
                    yield group
                    group, size = [], 0
        if group:
            yield group

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [t.encode() if t else b"" for t in batch["text"]]
            found = [[[np.array([], np.int64)] for _ in data] for _ in range(4)]
            for group in text_pieces(data):
                hashed, point = sample_points(np.frombuffer(b"".join(p for _, _, p in group), np.uint8), length)
                offset = 0
                for i, base, piece in group:
                    own = point[offset : offset + len(piece) - length + 1]
                    first = np.flatnonzero(np.diff(own, prepend=-1))
                    last = np.append(first[1:], len(own)) - 1
                    for out, values in zip(
                        found, (hashed[own[first]].view(np.int64), own[first] - offset + base, first + base, last + base)
                    ):
                        out[i].append(values)
                    offset += len(piece)
            columns = {c: [np.concatenate(x) for x in out] for c, out in zip(("piece", "at", "first", "last"), found)}
            digests = [hashlib.blake2b(x, digest_size=16).digest() for x in data]
            yield pd.DataFrame({"id": batch["id"], "digest": digests, "n_bytes": [len(x) for x in data], **columns})

    return sample


def _common(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and for each the bytes it has in common with the one before."""
    order = np.array(sorted(range(len(parts)), key=parts.__getitem__))
    sizes = np.array([len(p) for p in parts])[order]
    table = np.frombuffer(b"".join(parts[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    same = np.zeros(len(parts), np.int64)
    differ = table[1:] != table[:-1]
    same[1:] = np.where(differ.any(1), differ.argmax(1), width)
    same[1:] = np.minimum(same[1:], np.minimum(sizes[1:], sizes[:-1]))
    return order, same


def repeated_starts(contexts: list[bytes], leads: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which strings of each context occur again in this or another context.

    Context ``i`` holds the ``counts[i]`` strings that start at its first bytes; their sample
    point lies ``leads[i]`` bytes in. Returns a table of contexts by starts.
    """
    n, reach = len(contexts), int(leads.max()) + 1
    right, right_same = _common([c[d:] for c, d in zip(contexts, leads)], length)
    left, left_same = _common([c[:d][::-1] for c, d in zip(contexts, leads)], reach)
    again = np.zeros((n, reach), bool)
    group_right, group_left = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(reach):
        own = np.flatnonzero((leads >= before) & (leads - counts < before))
        if len(own) < 2:
            continue
        group_right[right] = np.cumsum(right_same < length - before)
        group_left[left] = np.cumsum(left_same < before)
        group = group_right[own] * (n + 1) + group_left[own]
        order = np.argsort(group)
        equal = group[order[1:]] == group[order[:-1]]
        hit = np.zeros(len(own), bool)
        hit[order[1:]] |= equal
        hit[order[:-1]] |= equal
        own = own[hit]
        again[own, leads[own] - before] = True
    return again


def _ranked(length: int):
    """From contexts, whole buckets together, to runs of repeated starts ``id, first, last``."""

    def runs(rows: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(rows)
        counts = (rows["last"] - rows["first"]).to_numpy() + 1
        again = repeated_starts(list(rows["context"]), (rows["at"] - rows["first"]).to_numpy(), counts, length)
        edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        _, end = np.nonzero(edge == -1)
        first = rows["first"].to_numpy()[row]
        return pd.DataFrame({"id": rows["id"].to_numpy()[row], "first": first + begin, "last": first + end - 1})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            if size >= RANKED_TOGETHER:
                # The bucket that was cut off by the end of the last batch stays together.
                same = int((batch["piece"] == held[-1]["piece"].iloc[-1]).to_numpy().argmin()) if len(batch) else 0
                whole = len(batch) and batch["piece"].iloc[-1] != held[-1]["piece"].iloc[-1]
                if whole:
                    yield runs([*held, batch.iloc[:same]])
                    held, size, batch = [], 0, batch.iloc[same:]
            if len(batch):
                held.append(batch)
                size += len(batch)
        if held:
            yield runs(held)

    return rank


def _contexts(length: int):
    """Cuts the bytes around each sample point: all strings that it serves."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, points in zip(batch["id"], batch["text"], batch["points"]):
                data = text.encode()
                for p in points:
                    first, last = p["first"], p["last"]
                    out.append((doc, p["piece"], p["at"], first, last, p["split"], data[first : last + length]))
            yield pd.DataFrame(out, columns=["id", "piece", "at", "first", "last", "split", "context"])

    return cut


def _counted(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` with the number of rows that have their ``key``, as ``n_<key>``."""
    several = rows.groupBy(key).agg(F.count(F.lit(1)).alias(f"n_{key}")).where(f"n_{key} > 1")
    several, count = materialize_counted(several, f"{folder}/{key}")
    return rows.join(broadcast_if_small(several, rows=count), key, "left").fillna(1, [f"n_{key}"])


def repeated_in_full_buckets(contexts: DataFrame, length: int, folder: str) -> DataFrame:
    """Runs ``id, first, last`` of repeated starts from ``id, piece, at, first, last, context``.

    ``near`` and ``far`` are the distances of a row's starts from its sample point. They stay
    within one stretch of ``width`` distances that begins at a multiple of it.
    """
    width = 1 << (length - PIECE).bit_length()
    rows = contexts.select(
        "id", "piece", "at", (F.col("at") - F.col("first")).alias("lead"), "context",
        (F.col("at") - F.col("last")).alias("near"), (F.col("at") - F.col("first")).alias("far"),
    )
    runs = contexts.select("id", "first", "last").where("false")
    while width > 1:
        width //= 2
        stretch = F.sequence(F.floor(F.col("near") / width), F.floor(F.col("far") / width))
        rows = rows.withColumn("low", F.explode(F.transform(stretch, lambda number: number * width))).withColumns(
            {"near": F.greatest("near", "low"), "far": F.least("far", F.col("low") + width - 1)}
        )
        hull = F.substring("context", (F.col("lead") - F.col("far") + 1).cast("int"), (F.col("far") - F.col("near") + length).cast("int"))
        core = F.substring("context", (F.col("lead") - F.col("low") + 1).cast("int"), F.lit(length - width + 1))
        rows = rows.withColumns(
            {
                "hull": F.md5(F.concat(F.concat_ws(" ", "piece", "near", "far", F.lit("")).cast("binary"), hull)),
                "core": F.md5(F.concat(F.concat_ws(" ", "piece", "low", F.lit("")).cast("binary"), core)),
            }
        )
        step = f"{folder}/{width}"
        rows, count = materialize_counted(rows, f"{step}/rows")
        if not count:
            break
        rows = _counted(_counted(rows, "hull", step), "core", step)
        rows = materialize(rows.where("n_core > 1"), f"{step}/met")
        settled = F.col("n_hull") > 1
        runs = runs.unionByName(
            rows.where(settled).select("id", (F.col("at") - F.col("far")).alias("first"), (F.col("at") - F.col("near")).alias("last"))
        )
        # One row of each settled hull stays, as others may share some of its strings.
        rows = rows.where(~settled).unionByName(rows.where(settled).dropDuplicates(["hull"]))
        rows = rows.select("id", "piece", "at", "lead", "context", "near", "far")
    return runs


def _merged(length: int):
    """From sorted runs of starts to the maximal spans of bytes they cover."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            begins, ends = [], []
            for first, last in zip(batch["first"], batch["last"]):
                last = np.maximum.accumulate(last) + length
                new = np.append(True, first[1:] > last[:-1])
                begins.append(first[new])
                ends.append(last[np.append(new[1:], True)])
            yield pd.DataFrame({"id": batch["id"], "begin": begins, "end": ends})

    return merge


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, bucket: int = RANKED_TOGETHER
) -> DataFrame:
    """``id, begin, end`` for every text with repeated strings: the maximal spans of bytes that
    such strings cover, as two arrays (``end`` is exclusive). Buckets of more than ``bucket``
    sample points are split."""
    folder = scratch_folder(docs.sparkSession, "repeated-strings")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = ", ".join(f"{c} array<long>" for c in ("piece", "at", "first", "last"))
    rows = materialize(
        texts.mapInPandas(_sampled(length), f"id long, digest binary, n_bytes long, {numbers}"), f"{folder}/rows"
    )
    own = materialize(
        rows.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        f"{folder}/texts",
    )
    copied = own.where("copies > 1").select("digest")
    whole = (
        rows.join(copied, "digest")
        .select("id", F.array(F.lit(0).cast("long")).alias("begin"), F.array("n_bytes").alias("end"))
        .distinct()
    )

    points = (
        rows.where(F.col("n_bytes") >= length)
        .join(own.select("digest", "id"), ["digest", "id"])
        .dropDuplicates(["digest"])
        .select("id", F.explode(F.arrays_zip("piece", "at", "first", "last")).alias("p"))
        .select("id", "p.*")
    )
    points = materialize(points, f"{folder}/points")
    seen = points.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    serving = (
        points.join(seen, "piece")
        .groupBy("id")
        .agg(F.collect_list(F.struct("piece", "at", "first", "last", (F.col("n") > bucket).alias("split"))).alias("points"))
    )
    # A text can have thousands of sample points, so the planner decides by their size on disk.
    serving = materialize(serving, f"{folder}/serving")
    contexts = texts.join(serving, "id").mapInPandas(
        _contexts(length), "id long, piece long, at long, first long, last long, split boolean, context binary"
    )
    contexts = materialize(contexts, f"{folder}/contexts")
    ranked = (
        contexts.where("NOT split")
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInPandas(_ranked(length), "id long, first long, last long")
    )
    runs = ranked.unionByName(repeated_in_full_buckets(contexts.where("split").drop("split"), length, f"{folder}/full"))
    partly = (
        runs.groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
        .join(whole.select("id"), "id", "left_anti")
        .select("id", "runs.first", "runs.last")
        .mapInPandas(_merged(length), "id long, begin array<long>, end array<long>")
    )
    return materialize(partly.unionByName(whole), f"{folder}/spans")


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, begin, end, kept`` for every row of ``docs``: the bytes outside its spans."""

    @F.pandas_udf("binary")
    def outside(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        kept = []
        for text, begin, end in zip(texts, begins, ends):
            data = text.encode()
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)])))
        return pd.Series(kept, dtype=object)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    cut = texts.join(spans, "id").select("id", size, "begin", "end", outside("text", "begin", "end").alias("kept"))
    none = F.array().cast("array<long>")
    whole = texts.join(broadcast_if_small(spans.select("id")), "id", "left_anti").select(
        "id", size, none.alias("begin"), none.alias("end"), F.col("text").cast("binary").alias("kept")
    )
    return cut.unionByName(whole)
