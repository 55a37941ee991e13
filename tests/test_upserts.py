"""Current ratings merged bucket by bucket, and effects that follow the changes."""

import random

import pandas as pd
import pytest

from ratewise.operators import running_effects
from ratewise.operators.buckets import RatingBuckets
from ratewise.sources.history import valid_ratings

SCHEMA = "user_id long, item_id long, rating double, ts long"


def _ratings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _current(store, version=None):
    return {(r.user_id, r.item_id): (r.rating, r.ts) for r in store.read(version).collect()}


@pytest.fixture
def store(spark, tmp_path):
    store = RatingBuckets(spark, str(tmp_path), buckets=8)
    rows = [(u, i, 3.0, 100 * i) for u in range(40) for i in (1, 2)]
    store.create(_ratings(spark, [*rows, (1, 1, 5.0, 100), (1, 1, 1.0, 50)]))
    return store


def test_a_table_starts_with_the_latest_then_greatest_rating(store):
    assert len(_current(store)) == 80
    assert _current(store)[1, 1] == (5.0, 100)


def test_a_small_delivery_replaces_only_the_buckets_of_its_users(spark, store):
    before = store.folders()
    assert store.merge(_ratings(spark, [(7, 1, 4.0, 500), (7, 9, 2.0, 500), (8, 1, 1.0, 99)])) == 1
    after = store.folders()
    assert sum(after[b] != before[b] for b in before) == 1
    assert _current(store)[7, 1] == (4.0, 500)
    assert _current(store)[8, 1] == (3.0, 100)


def test_changes_name_inserts_and_updates_but_no_losers_and_no_equal_ratings(spark, store):
    (first,) = store.versions()
    store.merge(_ratings(spark, [(3, 1, 4.0, 100), (3, 2, 3.0, 200), (3, 1, 4.5, 99), (50, 1, 1.0, 1), (4, 1, 5.0, 9)]))
    assert sorted(map(tuple, store.changes(first).collect())) == [
        (3, 1, "update", 3.0, 100, 4.0, 100),
        (50, 1, "insert", None, None, 1.0, 1),
    ]


def test_a_repeated_merge_writes_no_new_version(spark, store):
    delivery = _ratings(spark, [(3, 1, 4.0, 100), (3, 2, 3.0, 200)])
    store.merge(delivery)
    versions = store.versions()
    assert store.merge(delivery) == 0
    assert store.versions() == versions


def test_deliveries_in_turn_equal_one_delivery_of_all(spark, store):
    # At equal times a delivered rating wins over the history, then the greater one does.
    store.merge(_ratings(spark, [(3, 1, 3.0, 100)]))
    store.merge(_ratings(spark, [(3, 1, 2.0, 100)]))
    assert _current(store)[3, 1] == (3.0, 100)


def test_readers_keep_the_old_table_while_a_merge_stops_halfway(spark, store, monkeypatch):
    before = _current(store)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("ratewise.operators.buckets.publish_version", stop)
    with pytest.raises(RuntimeError):
        store.merge(_ratings(spark, [(3, 1, 4.0, 900)]))
    assert _current(store) == before


def test_an_empty_table_takes_its_first_ratings_from_a_delivery(spark, tmp_path):
    store = RatingBuckets(spark, str(tmp_path), buckets=4)
    store.create(_ratings(spark, []))
    assert _current(store) == {}
    assert store.merge(_ratings(spark, [])) == 0
    store.merge(_ratings(spark, [(1, 2, 3.0, 4)]))
    assert _current(store) == {(1, 2): (3.0, 4)}


def _refit(ratings, penalty):
    mean = ratings.rating.mean()
    films = ratings.groupby("item_id").rating.agg(["sum", "count"])
    film = (films["sum"] - films["count"] * mean) / (films["count"] + penalty)
    rest = (ratings.rating - mean - ratings.item_id.map(film)).groupby(ratings.user_id).agg(["sum", "count"])
    user = rest["sum"] / (rest["count"] + penalty)
    return {("item", i): e for i, e in film.items()} | {("user", u): e for u, e in user.items()}


@pytest.mark.parametrize("penalty", [0.0, 5.25])
def test_effects_after_new_changed_and_withdrawn_ratings_equal_a_refit(spark, tmp_path, penalty):
    draw = random.Random(5)
    before = {(u, i): draw.randint(1, 10) / 2 for u in range(30) for i in draw.sample(range(12), 4)}
    after = dict(before)
    for pair in draw.sample(sorted(before), 15):
        after[pair] = draw.randint(1, 10) / 2
    for pair in draw.sample(sorted(before), 10):
        del after[pair]
    after = {pair: r for pair, r in after.items() if pair[1] != 3} | {(99, 1): 4.0, (99, 77): 2.5, (5, 77): 1.0}
    changes = [(*p, before.get(p), after.get(p)) for p in before.keys() | after.keys() if before.get(p) != after.get(p)]

    def table(ratings):
        return pd.DataFrame([(*p, r) for p, r in ratings.items()], columns=["user_id", "item_id", "rating"])

    old = spark.createDataFrame(table(before))
    stored = running_effects.statistics(old, penalty, f"{tmp_path}/a")
    changed = spark.createDataFrame(changes, "user_id long, item_id long, old_rating double, rating double")
    stats = running_effects.updated_statistics(stored, changed, old, penalty, f"{tmp_path}/b")
    found = {(r.kind, r.id): r.effect for r in running_effects.effects(stats, penalty).collect()}
    assert found == pytest.approx(_refit(table(after), penalty), abs=1e-9)
