"""Packing documents into token sequences of a fixed length, online and in bounded space.

Each task tokenizes its documents and keeps at most ``open_windows`` unfinished sequences.
What is left of a document after its full sequences goes to the open window it fills best.
When none has room for it, the fullest takes as much as it can hold and is emitted, and the
rest is placed again. At its end a task has one unfinished sequence; these leftovers are
merged in groups, level by level, until one is left.

Defined results: a null text is empty and holds the end token only; repeated rows are packed
each time; ids are cut at any place and each lies in exactly one piece. The tokenizer must
drop white space and split words at punctuation, so that words can be encoded one by one and
remembered.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ratewise.session import materialize, scratch_folder

# Words remembered per Python worker, and as many runs of letters: about 100 MB.
REMEMBERED_WORDS = 250_000
# Texts split into words at once: a few MB, as most words are held as a string of their own.
_TEXTS_AT_ONCE = 512
# Leftover sequences merged by one task.
MERGED_TOGETHER = 1024
# Sequence numbers of one task: level and task above, its own count below.
_TASK_BITS = 32

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, part long"


class Remembered(dict):
    """Keeps the first ``REMEMBERED_WORDS`` words, the common ones among them, and others for
    as long as the texts at hand need them."""

    def __init__(self):
        super().__init__()
        self.others: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.others[word]

    def learn(self, words: list[str], ids: Iterator[bytes]) -> None:
        room = max(0, REMEMBERED_WORDS - len(self))
        self.update(zip(words[:room], ids))
        self.others = dict(zip(words[room:], ids))


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, encoding each new word once.

    Most words are a run of letters and perhaps punctuation. If the tokenizer lowers the case,
    texts are lowered as a whole; a run of letters then needs neither its normalizer nor its
    splitting rules, which take most of its time, and a copy without them encodes it.
    """

    def __init__(self, tokenizer_file: str):
        # A task has one core; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        rules = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in rules["added_tokens"]]
        steps = rules["pre_tokenizer"].get("pretokenizers", [])
        self.plain = None
        if _lowers(rules["normalizer"]) and any(x["type"] == "Split" for x in steps):
            rules["pre_tokenizer"]["pretokenizers"] = [x for x in steps if x["type"] != "Split"]
            self.plain = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "added_tokens": []}))
        self.words, self.runs = Remembered(), Remembered()

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {}
        if self.plain:
            # The lower case of a capital sigma would depend on its place in the word.
            lowered = [unicodedata.normalize("NFC", t).replace("\u03a3", "\u03c3").lower() for t in texts]
            # Special tokens count only as they are written, not in capitals.
            whole = {i: texts[i] for i, t in enumerate(lowered) if any(s in t for s in self.special)}
            texts = ["" if i in whole else t for i, t in enumerate(lowered)]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.words))
        self.words.learn(new, self._encoded(new) if self.plain else _ids(self.tokenizer, new))
        get = self.words.__getitem__
        encoded = [b"".join(map(get, words)) for words in split]
        for i, ids in zip(whole, _ids(self.tokenizer, list(whole.values()))):
            encoded[i] = ids
        return encoded

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        runs = [w.rstrip(string.punctuation) for w in words]
        rests = [w[len(r) :] if r.isalpha() else w for w, r in zip(words, runs)]
        runs = [r if r.isalpha() else "" for r in runs]
        new = list(set(runs).difference(self.runs))
        self.runs.learn(new, _ids(self.plain, new))
        other = list(set(rests))
        marked = dict(zip(other, _ids(self.tokenizer, other)))
        return map(bytes.__add__, map(self.runs.__getitem__, runs), map(marked.__getitem__, rests))


def _lowers(normalizer: dict | None) -> bool:
    steps = (normalizer or {}).get("normalizers", [])
    return [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase"]


def _ids(tokenizer, words: list[str]) -> Iterator[bytes]:
    for at in range(0, len(words), 10_000):
        for found in tokenizer.encode_batch_fast(words[at : at + 10_000], add_special_tokens=False):
            yield array("I", found.ids).tobytes()


_encoders: dict[str, WordEncoder] = {}


class Packer:
    """Places pieces of documents into windows; a piece is ``(doc, start, ids, doc_tokens)``."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.most, self.next_id = length, open_windows, first_id
        self.windows: list[list] = []  # [free tokens, pieces]
        self.done: list[tuple] = []

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.length:
            self._emit([(doc, start, ids[: self.length], total)])
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            fits = [w for w in self.windows if w[0] >= len(ids)]
            if fits:
                window = min(fits, key=lambda w: w[0])
            elif len(self.windows) < self.most:
                window = [self.length, []]
                self.windows.append(window)
            else:
                window = min(self.windows, key=lambda w: w[0])
            taken = ids[: window[0]]
            window[0] -= len(taken)
            window[1].append((doc, start, taken, total))
            start, ids = start + len(taken), ids[len(taken) :]
            if not window[0]:
                self.windows.remove(window)
                self._emit(window[1])

    def finish(self) -> list[tuple]:
        """Packs the open windows one after the other; returns the pieces of the last."""
        pieces = [p for w in self.windows for p in w[1]]
        self.windows, self.most = [], 1
        for piece in pieces:
            self.add(*piece)
        return self.windows[0][1] if self.windows else []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def _frame(id_col: str, placed: list[tuple], with_ids: bool, part: int | None = None) -> pd.DataFrame:
    doc, start, ids, total, sequence, offset = zip(*placed) if placed else [()] * 6
    raw = [x.tobytes() for x in ids]
    return pd.DataFrame(
        {
            id_col: pd.Series(doc, dtype=object),
            "start": pd.Series(start, dtype="int64"),
            "length": pd.Series([len(x) for x in ids], dtype="int64"),
            "ids_crc32": pd.Series([zlib.crc32(x) for x in raw], dtype="int64"),
            "doc_tokens": pd.Series(total, dtype="int64"),
            "sequence_id": pd.Series(sequence, dtype="int64"),
            "offset": pd.Series(offset, dtype="int64"),
            "ids": pd.Series(raw if with_ids or part is not None else [None] * len(raw), dtype=object),
            "part": pd.Series([part] * len(raw), dtype="Int64"),
        }
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_token: int = 1,
    open_windows: int = 32,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers, or null without
    ``with_ids``.
    """
    folder = scratch_folder(docs.sparkSession, "packing")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), *T._parse_datatype_string(_PIECE).fields])
    end = np.array([end_token], "<u4").tobytes()

    columns = to_arrow_schema(schema)

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        part = TaskContext.get().partitionId()
        packer = Packer(length, open_windows, part << _TASK_BITS)

        def pieces() -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), _TEXTS_AT_ONCE):
                    found, texts = (c.to_pylist() for c in batch.slice(at, _TEXTS_AT_ONCE).columns)
                    for doc, raw in zip(found, encoder.encode([t or "" for t in texts])):
                        ids = np.frombuffer(raw + end, "<u4")
                        packer.add(doc, 0, ids, len(ids))
                    yield _frame(id_col, packer.take(), with_ids)
            yield from leftovers(packer, part)

        for frame in pieces():
            yield pa.RecordBatch.from_pandas(frame, columns, preserve_index=False)

    def leftovers(packer: Packer, part: int) -> Iterator[pd.DataFrame]:
        last = packer.finish()
        yield _frame(id_col, packer.take(), with_ids)
        packer._emit(last)
        yield _frame(id_col, packer.take(), with_ids, part)

    def merger(level: int):
        def merge(rows: pd.DataFrame) -> pd.DataFrame:
            group = int(rows["part"].iloc[0]) // MERGED_TOGETHER
            packer = Packer(length, 1, (level << 56) + (group << _TASK_BITS))
            for r in rows.sort_values(["part", "offset"]).itertuples(index=False):
                packer.add(r[0], r.start, np.frombuffer(r.ids, "<u4"), r.doc_tokens)
            return pd.concat(leftovers(packer, group))

        return merge

    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    packed = materialize(texts.mapInArrow(pack_texts, schema), f"{folder}/0")
    finished, level = [packed.where("part IS NULL")], 0
    parts = (packed.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        level += 1
        merged = packed.where("part IS NOT NULL").groupBy((F.col("part") / MERGED_TOGETHER).cast("long"))
        packed = materialize(merged.applyInPandas(merger(level), schema), f"{folder}/{level}")
        finished.append(packed.where("part IS NULL"))
        parts = -(-parts // MERGED_TOGETHER)
    result = packed.where("part IS NOT NULL")
    for some in finished:
        result = result.unionByName(some)
    return result.drop("part") if with_ids else result.withColumn("ids", F.lit(None).cast("binary")).drop("part")
