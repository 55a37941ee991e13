"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so tokens are compared by where they start and end. Per
batch, each token start finds the token of the other side that covers it, with an as-of merge
keyed by document. The union of both directions holds every pair of tokens that overlap, once
where two of them start together. Where tokens of both sides end at the same byte, a group
ends: the smallest pieces of text that both sides cut out whole.

One side is a byte-level tokenizer given as ranks, the other a sentence-piece model, which puts
a space before each text; the first one gets that space too. Strings of special tokens inside
texts are plain text.

Defined results: a null or empty text has no tokens, nor has one that a tokenizer doesn't give
back byte for byte. Rows that repeat an id are aligned each by itself.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.batches import by_text_size
from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder

# How byte-level tokenizers of this family split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space after anything but white space begins a new chunk: no token crosses there.
_CHUNK = re.compile(rf" (?:[^ ]+|(?<=[{_SPACE}]) )*")
# Chunks remembered per Python worker, about 100 MB, and chunks encoded as one text.
REMEMBERED = 500_000
_JOINED = 200

_ALIGNED = """n_a long, n_b long, n_groups long, n_links long, groups string,
    a array<int>, b array<int>, times array<int>"""


class Side:
    """One tokenizer. ``encode`` gives the ids of strings that begin with a space; ``pieces``
    are the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)

    def encoded(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks and how many each has, -1 if their bytes are not the chunk's."""
        if not chunks:
            return np.array([], np.int64), np.array([], np.int64)
        texts = ["".join(chunks[at : at + _JOINED]) for at in range(0, len(chunks), _JOINED)]
        ids = np.fromiter(chain.from_iterable(self.encode(texts)), np.int64)
        if b"".join(map(self.pieces.__getitem__, ids.tolist())) == "".join(texts).encode():
            until = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(c.encode()) for c in chunks]))
            return ids, np.diff(until, prepend=-1)
        if len(chunks) == 1:
            return ids[:0], np.array([-1])
        half = len(chunks) // 2
        return tuple(map(np.append, self.encoded(chunks[:half]), self.encoded(chunks[half:])))


class TokenTable:
    """Token ids of texts with a space before them, by several tokenizers.

    Texts are cut into chunks. The first ``REMEMBERED`` of them, the common ones among them,
    stay in a table with their tokens; others leave it after the texts that hold them.
    """

    def __init__(self, sides: Sequence[Side]):
        self.sides = sides
        self.row: dict[str, int] = {}
        nothing = np.array([], np.int64)
        self.kept = self.table = [(nothing, nothing) for _ in sides]

    def _learn(self, chunks: list[str]) -> None:
        # Chunks with white space at their end could join with the next one.
        chunks.sort(key=lambda c: c[-1].isspace())
        joined = next((i for i, c in enumerate(chunks) if c[-1].isspace()), len(chunks))
        self.table = []
        for side, (ids, counts) in zip(self.sides, self.kept):
            parts = [side.encoded(chunks[:joined]), *[side.encoded([c]) for c in chunks[joined:]]]
            self.table.append(tuple(np.concatenate(x) for x in zip((ids, counts), *parts)))

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer, the ids of all texts and how many each text has. A text that one of
        the tokenizers doesn't give back has none."""
        split = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.row))
        self._learn(new)
        row = self.row | dict(zip(new, range(len(self.row), len(self.row) + len(new))))
        rows = np.fromiter(map(row.__getitem__, chain.from_iterable(split)), np.int64)
        doc = np.repeat(np.arange(len(texts)), list(map(len, split)))
        wrong = np.any([counts[rows] < 0 for _, counts in self.table], axis=0)
        right = ~np.isin(doc, doc[wrong])
        rows, doc = rows[right], doc[right]
        found = []
        for ids, counts in self.table:
            sizes = counts[rows]
            shift = np.cumsum(np.maximum(counts, 0))[rows] - np.cumsum(sizes)
            own = ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]
            found.append((own, np.bincount(doc, sizes, len(texts)).astype(np.int64)))
        if not self.row or len(row) <= REMEMBERED:
            self.row, self.kept = row, self.table
        return found


@lru_cache(4)
def byte_side(ranks_file: str) -> Side:
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    tokenizer = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    names = {rank: token for token, rank in ranks.items()}
    pieces = [names.get(i, b"") for i in range(max(names) + 1)]
    return Side(lambda texts: list(map(tokenizer.encode_ordinary, texts)), pieces)


@lru_cache(4)
def piece_side(model_file: str) -> Side:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [
        bytes([int(name[1:-1], 16)]) if model.is_byte(i)
        else b"" if model.is_control(i) or model.is_unknown(i)
        else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    space = [model.piece_to_id("▁")]

    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{model_file} has pieces that reach from one word into the next")

    def encode(texts: list[str]) -> list[list[int]]:
        # The model puts the first space itself, but not before an empty text.
        return [ids or space for ids in model.encode([t[1:] for t in texts], num_threads=1)]

    return Side(encode, pieces)


def _laid_out(ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray, side: str) -> pd.DataFrame:
    """One row per token: its document, id, and first byte and end in the whole batch."""
    end = np.cumsum(sizes[ids])
    doc = np.repeat(np.arange(len(counts)), counts)
    return pd.DataFrame({"doc": doc, "start": end - sizes[ids], side: np.arange(len(ids)), "id": ids, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all overlapping tokens of ``a`` and ``b``."""
    covered = pd.merge_asof(a[["doc", "start", "a"]], b[["doc", "start", "b"]], on="start", by="doc")
    covering = pd.merge_asof(b[["doc", "start", "b"]], a[["doc", "start", "a"]], on="start", by="doc")
    own, other = covering["a"].to_numpy(), covering["b"].to_numpy()
    # Two tokens that start together were already found from the side of ``a``.
    later = a["start"].to_numpy()[own] < b["start"].to_numpy()[other]
    return np.append(covered["a"], own[later]), np.append(covered["b"], other[later])


def groups_as_text(a: pd.DataFrame, b: pd.DataFrame, side_a: Side, side_b: Side, n_docs: int) -> tuple[np.ndarray, list[str]]:
    """The number of groups per document, and each document's groups written like
    ``1,2|3;4|5,6``: ids of ``a``, then ids of ``b``, groups in order."""
    last_a, last_b = np.isin(a["end"], b["end"]), np.isin(b["end"], a["end"])
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    until_a, until_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
    # A group's tokens of ``a`` stand after all earlier ones of ``b``; those of ``b`` follow.
    place_a = np.arange(len(a)) + until_b[group_a]
    place_b = np.arange(len(b)) + until_a[group_b]
    width_a, width_b = len(side_a.pieces), len(side_b.pieces)
    order = np.empty(len(a) + len(b), np.int64)
    order[place_a] = a["id"] + width_a * last_a
    order[place_b] = b["id"] + 2 * width_a + width_b * last_b
    written = _numbers(side_a, ",", "|") + _numbers(side_b, ",", ";")
    cuts = np.cumsum(np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs))
    texts = ["".join(map(written.__getitem__, part.tolist()))[:-1] for part in np.split(order, cuts[:-1])]
    return np.bincount(a["doc"][last_a], minlength=n_docs), texts


@lru_cache(4)
def _numbers(side: Side, *ends: str) -> list[str]:
    return [str(i) + end for end in ends for i in range(len(side.pieces))]


def align_batch(texts: list[str], table: TokenTable) -> pd.DataFrame:
    """The columns of ``_ALIGNED``: counts, groups, and each document's distinct pairs of
    overlapping ids with how often they overlap."""
    side_a, side_b = table.sides
    (ids_a, n_a), (ids_b, n_b) = table.tokens(texts)
    a, b = _laid_out(ids_a, n_a, side_a.sizes, "a"), _laid_out(ids_b, n_b, side_b.sizes, "b")
    n_groups, groups = groups_as_text(a, b, side_a, side_b, len(texts))

    link_a, link_b = overlaps(a, b)
    doc = a["doc"].to_numpy()[link_a]
    # Document and both ids as one number; equal ones are counted.
    width_a, width_b = len(side_a.pieces), len(side_b.pieces)
    links = (doc * width_a + a["id"].to_numpy()[link_a]) * width_b + b["id"].to_numpy()[link_b]
    links, times = np.unique(links, return_counts=True)
    cuts = np.searchsorted(links, np.arange(1, len(texts)) * width_a * width_b)
    ids_a, ids_b = (links // width_b % width_a).astype(np.int32), (links % width_b).astype(np.int32)
    return pd.DataFrame(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": np.bincount(doc, minlength=len(texts)),
            "groups": groups,
            "a": np.split(ids_a, cuts),
            "b": np.split(ids_b, cuts),
            "times": np.split(times.astype(np.int32), cuts),
        }
    )


@lru_cache(1)
def _token_table(ranks_file: str, model_file: str) -> TokenTable:
    return TokenTable([byte_side(ranks_file), piece_side(model_file)])


def aligned(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a, n_b, n_groups, n_links``, the groups as text, and
    the arrays ``a, b, times`` of its linked ids."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _token_table(ranks_file, model_file)
        for part in by_text_size(batches, "text"):
            found = align_batch([t or "" for t in part["text"]], table)
            found.insert(0, "id", part["id"].to_numpy())
            yield found

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(align, f"id {id_type}, {_ALIGNED}")


def link_counts(documents: DataFrame) -> DataFrame:
    """``a, b, total, best``: how often two ids overlap in all documents, and whether no other
    ``a`` overlaps this ``b`` more often. ``documents`` has the arrays of ``aligned``."""
    links = documents.select(F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("total"))
    return counts.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def compare(documents: DataFrame) -> DataFrame:
    """Adds to each row of ``aligned`` how usual its links are in the corpus: ``n_best``, its
    links whose ``a`` is the most frequent one of their ``b``, and ``count_sum``, the sum of
    their counts. The arrays go."""
    folder = scratch_folder(documents.sparkSession, "token-alignment")
    documents = materialize(documents.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    counts, n = materialize_counted(link_counts(documents), f"{folder}/counts")
    usual = (
        documents.select("row", F.inline(F.arrays_zip("a", "b", "times")))
        .join(broadcast_if_small(counts, rows=n), ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("total")).alias("count_sum"),
        )
    )
    return documents.drop("a", "b", "times").join(usual, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
