"""Exact BPE encoding by backtracking, and decoding with an offset table.

A byte-pair tokenizer merges the pair of lowest rank first, wherever it is in the word. The
same tokens come out of one pass from left to right: a sequence of tokens is the right one if
and only if no merge would ever join two neighbours across their border. So the encoder takes
the longest token that matches at each place and fits the token before it, a shorter one if it
doesn't, and steps back when none does. A place that was left once is never entered again,
which keeps the time in proportion to the length of the word.

Matches come from an Aho-Corasick automaton over the reversed tokens, which names all tokens
that begin at a place, longest first. Which pairs of tokens fit is looked up in a table that
fills as pairs turn up.

Tokenizers of this kind have a byte-level alphabet, merges in the order of their ranks and
perhaps a mark on the last symbol of each word. Words are remembered, as most repeat.

Defined results: a null text has no tokens, nor has an empty one; special tokens written out
in a text become their own ids.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Words remembered per Python worker, and as many chunks of text: about 100 MB.
REMEMBERED = 200_000
# Documents coded in one go.
_TEXTS_AT_ONCE = 512
# Pairs of tokens whose fit is remembered.
_PAIRS = 200_000
# Symbols of a word that are matched in one go.
_BLOCK = 65_536
# Tokens decoded in one go.
_DECODED = 1_000_000
# The last symbol of a word is another symbol than the same byte before its end.
_LAST = 0x1000
# Bytes that are no printable characters, as the byte-level alphabet writes them.
_MOVED = {byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])}

_SIMPLE = re.compile(rf"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(string.punctuation)}]*)")


class BpeCodec:
    """Token ids of texts and back, for one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        # A task has one core; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        with open(tokenizer_file, encoding="utf-8") as f:
            rules = json.load(f)
        self.mark = rules["model"]["end_of_word_suffix"] or ""
        vocabulary = rules["model"]["vocab"]
        self._read_merges(vocabulary, rules["model"]["merges"])

        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Without a decoder of its own a tokenizer writes its tokens with spaces between them.
        names = {i: t for t, i in (vocabulary | special).items()}
        written = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.offsets = np.cumsum([0, *map(len, written)])

        # Lower case, white space dropped, words parted at punctuation: common chunks of such
        # text need neither the normalizer nor the splitting rules.
        steps = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
        self.lowers = steps == ["NFC", "Replace", "Lowercase"] and bool(self.mark)

        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.fits = lru_cache(_PAIRS)(self._fits)

    def _symbols(self, token: str) -> str:
        """A token as a string with one character per symbol."""
        if self.mark and token.endswith(self.mark):
            token = token[: -len(self.mark)]
            return token[:-1] + chr(ord(token[-1]) + _LAST)
        return token

    def _read_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, rank
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.size = {i: len(self._symbols(t)) for t, i in vocabulary.items()}
        self.longest = max(self.size.values())
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.automaton.add_word(self._symbols(token)[::-1], i)
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, last one first,
        each with the rank of the merge that used it up."""
        used = float("inf")
        while True:
            yield token, used
            if token not in self.parts:
                return
            used = self.parts[token][2]
            token = self.parts[token][side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge joins the two across their border. Of equal merges the first one
        in the text comes first, so a merge inside ``left`` goes before one at the border."""
        rights = list(self._edge(right, 0))
        for a, a_used in self._edge(left, 1):
            for b, b_used in rights:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def _matches(self, symbols: str) -> Callable[[int], list[int]]:
        """A function from a place to the tokens that begin there, longest first."""

        @lru_cache(2)
        def block(number: int) -> list[list[int]]:
            begin = number * _BLOCK
            text = symbols[begin : begin + _BLOCK + self.longest]
            found: list[list[int]] = [[] for _ in text]
            for at, token in self.automaton.iter(text[::-1]):
                found[-1 - at].append(token)
            return found

        if len(symbols) <= _BLOCK:
            return block(0).__getitem__
        return lambda at: block(at // _BLOCK)[at % _BLOCK]

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given in the tokenizer's byte-level alphabet."""
        symbols = word[:-1] + chr(ord(word[-1]) + _LAST) if self.mark else word
        matches, size, fits = self._matches(symbols), self.size, self.fits
        tokens: list[int] = []
        left_once: set[int] = set()
        at, end = 0, len(symbols)
        while at < end:
            before = tokens[-1] if tokens else None
            for token in matches(at):
                after = at + size[token]
                if after not in left_once and (before is None or fits(before, token)):
                    tokens.append(token)
                    at = after
                    break
            else:
                left_once.add(at)
                at -= size[tokens.pop()]
        return tokens

    @staticmethod
    def letters(word: str) -> str:
        """Letters up to U+00FF in the byte-level alphabet."""
        if word.isascii():
            return word
        return word.encode().decode("latin-1").translate(_MOVED)

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = array("I", self.encode_word(word)).tobytes()
            if len(self.words) < REMEMBERED:
                self.words[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Any text without special tokens, split into words by the tokenizer's own rules."""
        words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text) if self.normalizer else text)
        return b"".join([self._word(word) for word, _ in words])

    def _chunk(self, text: str) -> bytes:
        """A text without spaces: letters and punctuation after them, or anything else."""
        simple = self.lowers and _SIMPLE.fullmatch(text)
        if simple:
            word, rest = simple.groups()
            ids = self._word(self.letters(word.lower()))
            return ids + self._cached(rest) if rest else ids
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            out += [self._plain(text[at : found.start()]), self.special[found.group()]]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def _cached(self, chunk: str) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            ids = self._chunk(chunk)
            if len(self.chunks) < REMEMBERED:
                self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if not self.lowers:
            return self._chunk(text)
        # This kind of tokenizer drops white space and never joins what it parts.
        return b"".join(map(self._cached, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> bytes:
        """The text of token ids, in UTF-8: a copy of each token's bytes in the table."""
        tokens, out = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(tokens), _DECODED):
            begin = self.offsets[tokens[at : at + _DECODED]]
            sizes = self.offsets[tokens[at : at + _DECODED] + 1] - begin
            ends = np.cumsum(sizes)
            out.append(self.written[np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1]


@lru_cache(4)
def _codec(tokenizer_file: str) -> BpeCodec:
    return BpeCodec(tokenizer_file)


def coded(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, its token ``ids`` as little-endian 32-bit integers, and
    ``decoded``, the text that these stand for."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("ids binary, decoded string").fields])
    columns = to_arrow_schema(schema)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                some = batch.slice(at, _TEXTS_AT_ONCE)
                ids = [codec.encode(text or "") for text in some["text"].to_pylist()]
                texts = pa.array([codec.decode(i) for i in ids], pa.binary()).cast(columns.field("decoded").type)
                arrays = [some["id"].cast(columns.field("id").type), pa.array(ids, columns.field("ids").type), texts]
                yield pa.RecordBatch.from_arrays(arrays, schema=columns)

    return rows.mapInArrow(code, schema)
