"""Groups spelling variants of words with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character turns one into the other.

1. The grams of all words are counted, from two characters up to ``LONGEST``. Those that make
   up more than one in ``FREQUENT_SHARE`` of their length form the dictionary of frequent
   grams, which thus has fewer than ``FREQUENT_SHARE`` entries for each length.
2. Every place of a word gives one gram: it begins there with two characters and grows while it
   is frequent. So common beginnings give long grams, and their lists stay short.
3. One edit affects the grams that hold its place, and no others. For every place that could
   be edited, the rarest gram that would not be affected is looked up: these few lists hold
   every near word. As one edit leaves the word whole on one side of that gram, the list is
   split by the text on that side.
4. Words that meet in a list are compared before they leave the join.

A word's form is its most frequent near word, if that is at least ``ratio`` times as frequent;
following forms leads to the root of its group.

Defined results: null texts have no words; words shorter than ``SHORTEST`` or too rare take no
part; repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize, materialize_counted, scratch_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
# The shortest word in which some gram escapes every edit.
SHORTEST = 6
LONGEST = 6
FREQUENT_SHARE = 20_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs_of_letters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, run``: every run of letters in the texts, in lower case from A to Z."""
    lowered = F.translate(F.col(text_col), _CAPITALS, _SMALL)
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("run"))


def count_words(words: DataFrame, at_least: int = 5) -> DataFrame:
    """``word, n`` of the words in the column ``word`` that are long and frequent enough."""
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= at_least)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: how often each frequent gram occurs in the distinct ``words``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = Counter(
                word[at : at + size]
                for word in batch["word"]
                for size in range(2, LONGEST + 1)
                for at in range(len(word) - size + 1)
            )
            yield pd.DataFrame({"gram": list(grams.keys()), "n": list(grams.values())})

    grams = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = materialize(grams, scratch_folder(words.sparkSession, "grams"))
    size = F.length("gram")
    totals = grams.groupBy(size.alias("size")).agg(F.sum("n").alias("total"))
    often = grams.join(F.broadcast(totals), size == F.col("size")).where(F.col("n") * FREQUENT_SHARE > F.col("total"))
    return {row["gram"]: row["n"] for row in often.select("gram", "n").collect()}


def lists_to_search(word: str, frequent: dict[str, int], longest: int, insert: bool) -> set[str]:
    """The lists in which every word that differs by one edit of ``word`` is found.

    The edit replaces or deletes one of its characters or, with ``insert``, puts a new one
    between two of them. ``longest`` has to be the same for both words and leave two characters
    of the shorter one.
    """
    size = len(word)
    grams = []
    for at in range(size - 1):
        end = at + 2
        while end < size and end - at < longest and word[at:end] in frequent:
            end += 1
        gram = word[at:end]
        grams.append((frequent.get(gram, 0), gram, at, end))
    grams.sort()
    lists = set()
    for edit in range(size + insert):
        for often, _, at, end in grams:
            if at > edit or (insert and at == edit):
                lists.add(">" + word[at:])
                break
            # At the end of the word a frequent gram would grow by a new character.
            if end <= edit and (end < size or not often or end - at == longest):
                lists.add("<" + word[:end])
                break
    return lists


def _indexed(frequent: dict[str, int]):
    """Entries ``role, list, word, n``. Words of equal length meet in the role ``same``; the
    shorter and the longer of two words meet in the lists of the shorter one's length."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                size = len(word)
                for role, shorter in (("same", size), ("short", size), ("long", size - 1)):
                    longest = min(LONGEST, shorter - 2)
                    for name in lists_to_search(word, frequent, longest, role == "short"):
                        rows.append((role, f"{shorter}{name}", word, n))
            yield pd.DataFrame(rows, columns=["role", "list", "word", "n"])

    return index


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every two near words of the table ``word, n``, both ways."""
    folder = scratch_folder(words.sparkSession, "near-words")
    entries = words.mapInPandas(_indexed(frequent_grams(words)), "role string, list string, word string, n long")
    entries = materialize(entries.repartition("list"), f"{folder}/index")
    a, b = entries.alias("a"), entries.alias("b")
    met = a.join(
        b,
        (F.col("a.list") == F.col("b.list"))
        & F.expr("a.role = 'same' AND b.role = 'same' AND a.word < b.word OR a.role = 'short' AND b.role = 'long'")
        & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1),
    )
    pairs = met.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    pairs = materialize(pairs, f"{folder}/pairs")
    return pairs.unionByName(pairs.toDF("other", "other_n", "word", "n"))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word, root`` for words with a form. Each step doubles how far a word has been followed;
    the counts along a chain grow by ``ratio``, which bounds its length."""
    folder = scratch_folder(forms.sparkSession, "roots")
    roots, count = materialize_counted(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    for step in range(1, 1 + math.ceil(math.log2(max(2.0, math.log(max(most, 1), ratio) + 1)))):
        onward = broadcast_if_small(roots.toDF("root", "next"), rows=count)
        followed = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = materialize(followed, f"{folder}/{step}")
    return roots


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word of the table ``word, n``: ``word, n, form, form_n, n_near, root``."""
    folder = scratch_folder(words.sparkSession, "spelling")
    words = materialize(words.select("word", "n"), f"{folder}/words")
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other").alias("form"))).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))
    )
    near = words.join(best, "word", "left")
    taken = F.col("form_n") >= ratio * F.col("n")
    near = materialize(
        near.select(
            "word",
            "n",
            F.when(taken, F.col("form")).alias("form"),
            F.when(taken, F.col("form_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        ),
        f"{folder}/near",
    )
    roots = _roots(near.where("form IS NOT NULL"), near.agg(F.max("n")).first()[0] or 0, ratio)
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
