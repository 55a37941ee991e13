"""The corpus operators against plain Python over small made-up rows with odd cases."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import chat_template, exact_index, mixing, near_copies, packing, product_search, quality_votes
from ratewise.llm import repeated_strings, reply_trees, revisits

DOCS = "doc_id long, text string, source string, id long, key string"


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, repeated rows, ties, a long text, near copies and a shared passage."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=5)) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [None, "", "", "one two", "one two", "x\ny", "aa " * 300]
    texts += [" ".join(draw.choices(words, k=120)) for _ in range(12)]
    texts += [texts[-1] + " more", texts[-2], texts[-3] + " " + passage, passage + texts[-4], " ".join(draw.choices(words, k=9000))]
    return [(i, t, [None, "a", "b", "é"][i % 4], 7, "k") for i, t in enumerate(texts)] + [(4, "one two", "a", 7, "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda t: (F.length(t) % 3).cast("long")])
def test_exact_groups_compare_bytes_even_when_keys_collide(docs, rows, key_of):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_index.exact_groups(docs, capacity=4, key_of=key_of).collect())) == want


def test_mix_takes_what_was_drawn_and_meets_its_targets(docs, rows):
    taken = mixing.copies_taken(docs).collect()
    assert all(r["size"] == len((rows[r["id"]][1] or "").split()) and r["copies"] <= 2 for r in taken)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in taken}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    assert all(t <= 2 * s for t, s in targets.values())
    assert mixing.mix(docs).count() == sum(r["copies"] for r in taken)
    for source, (target, _) in targets.items():
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in own)


def test_reply_trees_rank_branches_and_leave_out_cycles(spark):
    # Made-up messages: a tree with two branches, a message without its parent, a cycle.
    text = "</s>[INST] <|im_end|>\n \\ [/INST]"
    found = [(1, 1, None, "user", text, 1.0), (1, 2, 1, "assistant", "low", 0.0), (1, 3, 1, "assistant", text, 5.0),
             (1, 4, 3, "us\ner", None, None), (2, 9, 8, None, "alone", None), (3, 1, 2, "user", "a", 0.0),
             (3, 2, 1, "user", "b", 0.0), (3, 3, 1, "user", "below", 0.0), (1, 1, None, "user", text, 1.0)]
    messages = spark.createDataFrame(found, "tree long, message long, parent long, role string, text string, score double")
    out = reply_trees.conversations(messages).withColumn("read", chat_template.read_turns(F.col("formatted")))
    out = out.withColumn("loss", chat_template.read_spans(F.col("formatted"), F.col("loss_spans")))
    got = {(r["tree"], r["leaf"]): (r["branch_rank"], [tuple(t) for t in r["read"]], r["loss"]) for r in out.collect()}
    assert got == {
        (1, 4): (1, [("user", text), ("assistant", text), ("us\ner", "")], [text]),
        (1, 2): (2, [("user", text), ("assistant", "low")], ["low"]),
        (2, 9): (1, [("", "alone")], []),
    }


def test_top_products_equal_a_full_search(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.integers(-3, 4, 6).tolist()) for i in range(300)] + [(300, None), (301, [1, None]), (302, [2])]
    df = spark.createDataFrame(vectors, "id long, vector array<long>")
    got = product_search.top_products(df, df.where("id % 50 = 0"), k=5).collect()
    full = {i: np.array(v + [0] * (6 - len(v))) for i, v in vectors if v and None not in v}
    want = [(q, r + 1, i, s) for q in range(0, 300, 50)
            for r, (s, i) in enumerate(sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5])]
    assert sorted((r[0], r[1], r[2], -r[3]) for r in got) == sorted(want)


@pytest.mark.parametrize("bucket", [repeated_strings.RANKED_TOGETHER, 1])
def test_repeated_strings_equal_a_count_of_all(docs, rows, bucket):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(d[i : i + 40] for r in rows for d in [(r[1] or "").encode()] for i in range(len(d) - 39))
    left = repeated_strings.remove_spans(docs, repeated_strings.repeated_spans(docs, length=40, bucket=bucket)).collect()
    for r in left:
        gone = {j for i in range(len(data[r["id"]]) - 39) if seen[data[r["id"]][i : i + 40]] > 1 for j in range(i, i + 40)}
        assert bytes(r["kept"]) == bytes(b for j, b in enumerate(data[r["id"]]) if j not in gone)
    assert len(left) == len(rows)


def test_near_copies_equal_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = (r[1] or "").lower().split()
        sets.append({tuple(w[i : i + min(5, len(w))]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = near_copies.near_copies(docs).collect()
    assert sorted((r["id"], r["n_links"]) for r in got) == sorted((r[0], n) for r, n in zip(rows, links))


def test_packed_pieces_cover_every_token_once(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.WordEncoder(file).tokenizer
    pieces = packing.pack(docs.where("doc_id <> 4"), file, length=64, open_windows=3).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*whole.encode(rows[doc][1] or "", add_special_tokens=False).ids, 1]
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes < 64).sum() <= 1 and sizes.max() == 64


def test_quality_votes_recognise_held_out_junk(spark):
    draw = random.Random(5)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(40)) for _ in range(80)]
    texts = [(i, t.upper() + "!!" if i % 2 else t) for i, t in enumerate(plain)]
    df = spark.createDataFrame([*texts, (90, None), (91, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(41, None)], "doc_id long, good int")
    model = quality_votes.train(df, labels, "good")
    got = {r[0]: r[1] for r in df.select("doc_id", quality_votes.quality(model, df)).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(40, 80)) and got[90] == got[91] == 0.5


def test_revisits_find_the_latest_earlier_response(spark):
    made = [(1, "http://A.org/x/", 10, 200, {"etag": "1", "age": "5"}, "old"), (2, "https://a.org/x#t", 5000, 200, {"etag": "2"}, "new"),
            (3, "http://www.a.org/x", 6000, 304, {"etag": "2", "content-length": "0", "date": "d"}, None),
            (4, "http://a.org/x", 5000, 304, {"etag": "9"}, None), (5, "http://a.org/x", 10, 304, None, None), (6, None, 9, 304, None, None)]
    df = spark.createDataFrame(made, "id long, url string, t long, status int, headers map<string,string>, content string")
    got = {r["id"]: r for r in revisits.resolve_revisits(df.withColumn("at", F.timestamp_seconds("t"))).collect()}
    assert [got[i]["outcome"] for i in (3, 4, 5, 6)] == ["resolved", "changed", "no response", "no response"]
    assert got[3]["content"] == "new" and got[3]["headers"] == {"etag": "2", "date": "d"}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_index.exact_groups(none).count() == mixing.copies_taken(none).count() == near_copies.near_copies(none).count() == 0
    assert repeated_strings.repeated_spans(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
