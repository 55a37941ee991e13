"""Sittings, as-of features and audiences against plain loops over the ratings."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from ratewise.operators import audience
from ratewise.operators.time_slices import known_before, sittings
from ratewise.plans import activity
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_ratings

SCHEMA = "user_id long, item_id long, rating double, ts long"
DAY = 86_400


@pytest.fixture(params=["sf0.001", "odd"])
def sample(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, [tuple(r) for r in valid_ratings(read_ratings(spark, folder)).select("user_id", "item_id", "rating", "ts").collect()]


def _plain_sittings(rows, gap):
    by_user = defaultdict(list)
    for user, item, rating, ts in rows:
        by_user[user].append((ts, item, rating))
    found = []
    for user, given in by_user.items():
        parts = []
        for row in sorted(given):
            if not parts or row[0] - parts[-1][-1][0] > gap:
                parts.append([])
            parts[-1].append(row)
        for p in parts:
            mean = sum(r for _, _, r in p) / len(p)
            found.append((user, p[0][0], p[-1][0], len(p), len({i for _, i, _ in p}), round(mean, 9)))
    return sorted(found)


def test_sittings_equal_a_plain_loop(spark, sample):
    folder, rows = sample
    found = activity.rating_sessions(spark, folder).collect()
    assert sorted((*r[:5], round(r[5], 9)) for r in found) == _plain_sittings(rows, 1800)


def test_a_sitting_passes_midnight_and_ends_after_more_than_the_gap(spark):
    rows = [(1, 1, 3.0, DAY - 10), (1, 2, 4.0, DAY + 10), (1, 1, 5.0, DAY + 40), (1, 1, 5.0, DAY + 40), (1, 3, 1.0, DAY + 71)]
    rows += [(2, 1, 3.0, day * DAY) for day in range(3)]
    found = sittings(spark.createDataFrame(rows, SCHEMA), 30)
    assert sorted(map(tuple, found.collect())) == _plain_sittings(rows, 30)
    long = sittings(spark.createDataFrame(rows, SCHEMA), 2 * DAY)
    assert sorted(map(tuple, long.collect())) == _plain_sittings(rows, 2 * DAY)
    assert sittings(spark.createDataFrame([], SCHEMA), 30).count() == 0


def test_only_users_with_very_many_rows_are_spread_over_days(spark):
    rows = [(user, n % 3, 3.0, n * 7000) for user, times in ((1, 40), (2, 5)) for n in range(times)]
    ratings = spark.createDataFrame([*rows, *rows[:4]], SCHEMA)
    for large in (0, 10, 100):
        found = sittings(ratings, 7000, large)
        assert sorted(map(tuple, found.collect())) == _plain_sittings([*rows, *rows[:4]], 7000)
        known = known_before(ratings, "user_id", large).where("user_id = 1 AND ts = 91000").first()
        assert (known["user_id_n"], known["user_id_total"], known["user_id_last"]) == (17, 51.0, 84000)


def _replay(rows):
    """Every row with what earlier moments have shown, one moment after the other."""
    moments = defaultdict(list)
    for row in rows:
        moments[row[3]].append(row)
    users, items, last = defaultdict(list), defaultdict(list), {}
    found = []
    for ts in sorted(moments):
        for user, item, rating, _ in moments[ts]:
            u, i = users[user], items[item]
            means = [round(sum(x) / len(x), 9) if x else None for x in (u, i)]
            found.append((user, item, rating, ts, len(u), means[0], len(i), means[1], ts - last[user] if user in last else None))
        for user, item, rating, _ in moments[ts]:
            users[user].append(rating)
            items[item].append(rating)
            last[user] = ts
    return Counter(found)


def _rounded(row):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


def test_features_equal_a_replay_of_all_ratings(spark, sample):
    folder, rows = sample
    assert Counter(map(_rounded, activity.rating_as_of_features(spark, folder).collect())) == _replay(rows)


def test_rows_of_one_time_do_not_see_each_other(spark):
    rows = [(1, 1, 3.0, 5), (1, 2, 4.0, 5), (1, 1, 3.0, 5), (1, 1, 5.0, DAY + 5)]
    found = known_before(spark.createDataFrame(rows, SCHEMA), "user_id").orderBy("ts").collect()
    assert [(r.user_id_n, r.user_id_total, r.user_id_last) for r in found] == [(0, 0.0, None)] * 3 + [(3, 10.0, 5)]


def test_audiences_are_close_to_exact_counts(spark, sample):
    folder, rows = sample
    days = defaultdict(set)
    for user, item, _, ts in rows:
        days[item].add((date(1970, 1, 1) + timedelta(days=ts // DAY), user))

    def exact(item, first, last):
        return len({user for day, user in days[item] if first <= day <= last})

    found = activity.distinct_users_any_period(spark, folder).collect()
    assert {(r.item_id, r.year) for r in found} == {(item, day.year) for item, seen in days.items() for day, _ in seen}
    far = 0
    for r in found:
        end = date(r.year, 12, 31)
        for estimate, first in ((r.users_year, date(r.year, 1, 1)), (r.users_last_90_days, date(r.year, 10, 3)), (r.users_so_far, date.min)):
            n = exact(r.item_id, first, end)
            assert abs(estimate - n) <= max(1, 0.1 * n)
            far += abs(estimate - n) > 0.05 * n
    assert far <= 0.01 * 3 * len(found)


def test_new_days_add_summaries_and_leave_old_ones(spark, tmp_path):
    def ts(day):
        return int(datetime(2010, 1, day, 12, tzinfo=timezone.utc).timestamp())

    path = f"{tmp_path}/audience"
    first = [(u, 1, 3.0, ts(1)) for u in range(5)]
    audience.add_days(spark.createDataFrame(first, SCHEMA), path)
    more = [*first, (9, 1, 3.0, ts(1)), *[(u, 1, 3.0, ts(2)) for u in range(3, 8)]]
    stored = audience.add_days(spark.createDataFrame(more, SCHEMA), path)
    assert stored.count() == 2
    assert stored.agg(audience.different_users()).first()[0] == 8
    plan = stored.agg(audience.different_users())._jdf.queryExecution().toString()
    assert "user_id" not in plan
