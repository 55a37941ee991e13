"""Lasting changes of a film's rating, cohorts, best films and tastes against plain loops."""

import math
from collections import defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pytest

from ratewise.operators.levels import mean_levels
from ratewise.plans import activity
from ratewise.sources.history import valid_ratings
from ratewise.sources.tables import read_ratings

SCHEMA = "item_id long, rating double, ts long"
MONTH = 31 * 86_400


def _day(ts):
    return datetime.fromtimestamp(ts, timezone.utc).date()


def _cost(levels, price):
    spread = 0.0
    for months in levels:
        scores = [r for m in months for r in m]
        mean = sum(scores) / len(scores)
        spread += sum((r - mean) ** 2 for r in scores)
    return spread + price * (len(levels) - 1)


def _lowest_cost(months):
    """The lowest cost over every way to cut the months."""
    scores = [r for m in months for r in m]
    mean = sum(scores) / len(scores)
    price = 3 * sum((r - mean) ** 2 for r in scores) / len(scores) * math.log(len(scores))
    inner = range(1, len(months))
    cuts = [(0, *c, len(months)) for k in range(len(months)) for c in combinations(inner, k)]
    return min(_cost([months[a:b] for a, b in zip(c, c[1:])], price) for c in cuts), price


def test_levels_have_the_lowest_cost_of_all_cuts(spark):
    # Made up for the test: a lasting fall, a passing dip, constant scores, one rating, a gap of years.
    shapes = {
        1: [[5.0, 4.5] * 5] * 5 + [[2.0, 2.5] * 5] * 5,
        2: [[4.0, 3.0]] * 4 + [[1.0]] + [[4.0, 3.0]] * 4,
        3: [[3.5]] * 9,
        4: [[2.0]],
        5: [[1.0] * 20, [5.0] * 20, [3.0, 2.5] * 15, [3.0] * 3],
    }
    rows = [(i, r, m * MONTH * (9 if i == 5 else 1) + 9) for i, months in shapes.items() for m, some in enumerate(months) for r in some]
    found = defaultdict(list)
    for r in mean_levels(spark.createDataFrame(rows, SCHEMA), "item_id").orderBy("item_id", "level").collect():
        found[r["item_id"]].append(r)
    assert {i: len(levels) for i, levels in found.items()} == {1: 2, 2: 1, 3: 1, 4: 1, 5: 3}
    for item, levels in found.items():
        by_month = defaultdict(list)
        for i, rating, ts in rows:
            if i == item:
                by_month[_day(ts).replace(day=1)].append(rating)
        cut = [[m for day, m in sorted(by_month.items()) if r["first_month"] <= day <= r["last_month"]] for r in levels]
        lowest, price = _lowest_cost([m for _, m in sorted(by_month.items())])
        assert _cost(cut, price) == pytest.approx(lowest, abs=1e-9)
        assert [r["level"] for r in levels] == list(range(1, len(levels) + 1))
        for r, months in zip(levels, cut):
            scores = [x for m in months for x in m]
            assert (r["n_ratings"], r["mean_rating"]) == (len(scores), pytest.approx(sum(scores) / len(scores)))


def test_without_ratings_there_are_no_levels(spark):
    assert mean_levels(spark.createDataFrame([], SCHEMA), "item_id").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cohorts_equal_a_plain_loop(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = [
        (r["user_id"], r["item_id"], r["rating"], _day(r["ts"]).year)
        for r in valid_ratings(read_ratings(spark, folder)).collect()
        if r["user_id"] != 0 and r["ts"] != 0
    ]
    began, of_film, cells = {}, defaultdict(list), defaultdict(list)
    for user, item, rating, year in rows:
        began[user] = min(year, began.get(user, year))
        of_film[item].append(rating)
    for user, item, rating, year in rows:
        cells[began[user], year].append((user, rating, rating - sum(of_film[item]) / len(of_film[item])))
    want = {
        cell: (list(began.values()).count(cell[0]), len({u for u, _, _ in some}), len(some),
               pytest.approx(sum(r for _, r, _ in some) / len(some)), pytest.approx(sum(d for _, _, d in some) / len(some), abs=1e-9))
        for cell, some in cells.items()
    }
    assert {tuple(r[:2]): tuple(r[2:]) for r in activity.rating_trend_by_cohort(spark, folder).collect()} == want
