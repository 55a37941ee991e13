"""Token alignment, BPE coding and spelling groups against plain Python, and odd rows."""

import itertools
import os
import random
from array import array
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratewise.llm import bpe_codec, exact_index, packing, product_search, revisits, spelling, token_alignment

# Made up for these tests: control strings, odd white space, long words and broken spellings.
ODD = [None, "", " ", "a", "Hello world", "<|endoftext|>x", "<|ENDOFTEXT|>", "</s> [INST]", "x▁y", "\n \n a  b ", "\x1c\x85　z",
       "naïve Ωσς İstanbul 日本語のテキスト", "aaa" * 900, "it's 'S 12345", "été", "\x00\x7f", "Hello world"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    pieces = [" ", "  ", "\n", "th", "ing", "é", "É", "'s", "0", "!", "日", "<|", "word", "▁", "\t", "ß"]
    return ODD + ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, id long").repartition(3)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_file(name))


def test_token_ids_and_decoded_texts_are_those_of_the_library(docs, texts):
    library = _library("word_bpe_49k.json")
    for row in bpe_codec.coded(docs, _file("word_bpe_49k.json")).collect():
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert array("I", bytes(row.ids)).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_longer_than_a_block_are_encoded_alike(monkeypatch):
    monkeypatch.setattr(bpe_codec, "_BLOCK", 16)
    codec, library = bpe_codec.BpeCodec(_file("word_bpe_49k.json")), _library("word_bpe_49k.json")
    draw = random.Random(2)
    for _ in range(300):
        word = "".join(draw.choices("abeinrst", k=draw.randint(10, 90)))
        assert array("I", codec.encode(word)).tolist() == library.encode(word, add_special_tokens=False).ids


def test_packing_keeps_special_tokens_written_in_capitals_apart(texts):
    encoder, library = packing.WordEncoder(_file("word_bpe_49k.json")), _library("word_bpe_49k.json")
    found = encoder.encode([t or "" for t in texts])
    for text, ids in zip(texts, found):
        assert array("I", ids).tolist() == library.encode(text or "", add_special_tokens=False).ids


def _plain_alignment(text, library, model):
    """Ids of both sides, linked pairs of tokens, and groups, one token after the other."""
    a = library.encode(" " + text, add_special_tokens=False)
    pieces = [
        bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i in model.encode(text) for p in [model.id_to_piece(i)]
    ]
    if b"".join(pieces) != (" " + text).encode():
        return [], [], [], ""
    b = model.encode(text)
    # Offsets count characters and may overlap inside one; bytes come from the byte alphabet.
    ends_a = list(itertools.accumulate(len(t) for t in a.tokens))
    ends_b = list(itertools.accumulate(map(len, pieces)))
    starts_a, starts_b = [0, *ends_a[:-1]], [0, *ends_b[:-1]]
    links = [
        (a.ids[i], b[j]) for i in range(len(a.ids)) for j in range(len(b)) if starts_a[i] < ends_b[j] and starts_b[j] < ends_a[i]
    ]
    groups, begin = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own = [",".join(str(x) for x, e in zip(ids, ends) if begin < e <= end) for ids, ends in ((a.ids, ends_a), (b, ends_b))]
        groups.append("|".join(own))
        begin = end
    return a.ids, b, links, ";".join(groups)


def test_alignment_equals_a_comparison_of_all_tokens(docs, texts):
    import sentencepiece

    library = _library("byte_bpe_50k.json")
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    short = [t if t and len(t) < 500 else "" for t in texts]
    plain = [_plain_alignment(t, library, model) if t else ([], [], [], "") for t in short]
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = token_alignment.compare(
        token_alignment.aligned(
            docs.withColumn("text", F.when(F.length("text") < 500, F.col("text"))),
            _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model"),
        )
    ).collect()
    assert len(found) == len(texts)
    for row in found:
        a, b, links, groups = plain[row.id]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a), len(b), len(links), groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)
        assert row.count_sum == sum(counts[x] for x in links)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("share", [spelling.FREQUENT_SHARE, 50])
def test_spelling_groups_equal_a_comparison_of_all_words(spark, monkeypatch, share):
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", share)
    draw = random.Random(5)
    words = {"".join(draw.choices("aab", k=draw.randint(6, 9))) for _ in range(400)}
    words |= {"".join(draw.choices(["tion", "in", "th", "é", "er", "a"], k=4)) for _ in range(400)}
    words = {w: draw.choice([5, 6, 25, 30, 125, 700]) for w in sorted(words) if len(w) >= 6} | {"abcdefgh" * 40: 5, "abcdefgh" * 40 + "i": 25}
    near = defaultdict(list)
    for a, b in itertools.combinations(words, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: o for w, o in best.items() if words[o] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = {w: (n, form.get(w), words.get(form.get(w)), len(near[w]), root(w)) for w, n in words.items()}
    assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in found} == expected
    assert any(root(w) != form.get(w, root(w)) for w in words)


def test_runs_of_letters_and_their_counts(spark):
    rows = [(1, "Spelling SPELLING, spelling's éÉ×ÿz"), (2, None), (3, ""), (4, "spelling spelling")]
    runs = spelling.runs_of_letters(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.run for r in runs.collect()) == {"spelling": 5, "s": 1, "éÉ×ÿz": 1}
    counted = spelling.count_words(runs.select(F.col("run").alias("word")))
    assert [tuple(r) for r in counted.collect()] == [("spelling", 5)]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert bpe_codec.coded(none, _file("word_bpe_49k.json")).count() == 0
    aligned = token_alignment.aligned(none, _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model"))
    assert token_alignment.compare(aligned).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_repeated_queries_and_candidates_are_found_once(spark):
    vectors = spark.createDataFrame([(i, [i % 7, i % 5, 1]) for i in range(20)], "id long, vector array<long>")
    once = product_search.top_products(vectors, vectors.where("id < 3"), k=4)
    twice = product_search.top_products(vectors.union(vectors), vectors.union(vectors).where("id < 3"), k=4)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_repeated_rows_leave_exact_dedup_once(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "b"), (4, None), (5, "")]
    kept = exact_index.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "a"), (3, "b"), (5, "")]


def test_revisits_match_weak_validators_and_other_forms_of_a_url(spark):
    def capture(number, url, second, status, etag):
        return (number, url, datetime(2020, 1, 1, 0, 0, second), status, {"etag": etag}, "text" if status == 200 else None)

    rows = [
        capture(1, "http://a.org/%7eb?y=2&x=1", 0, 200, '"q"'),
        capture(2, "https://www.A.org/~b?x=1&y=2#top", 5, 304, 'W/"q"'),
        capture(3, "http://a.org/%7Eb?x=1&y=2", 6, 304, '"other"'),
        capture(4, "http://a.org/%zz", 7, 304, '"q"'),
    ]
    schema = "id long, url string, at timestamp, status int, headers map<string,string>, content string"
    found = revisits.resolve_revisits(spark.createDataFrame(rows + rows, schema)).collect()
    assert Counter((r.id, r.outcome, r.content) for r in found) == {
        (2, "resolved", "text"): 2, (3, "changed", None): 2, (4, "no response", None): 2
    }
