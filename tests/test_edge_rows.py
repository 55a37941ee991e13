"""Edge rows of parsing, time handling, ranking, labels, histograms and smoothing."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import release_year, round_to_month, utc_year
from ratewise.operators import profile as P
from ratewise.sources.catalogue import catalogue_rejects, latest_catalogue, parse_movie_lines


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_no long, value string")


def test_catalogue_lines_keep_quotes_extra_separators_and_missing_fields(spark):
    # Made-up catalogue lines covering quoting, extra '::', short lines and bad ids.
    values = [
        '1::"Great" Show, The (1998)::Drama',
        "2::A::B (1999)::Drama",
        "3::Short",
        "x::T::G",
        " 4 ::Padded (2000)::Comedy\r",
        "",
        "movieId::title::genres",
        "99999999999999999999::Too Big (2001)::War",
    ]
    rows = {r["line_no"]: r for r in parse_movie_lines(_lines(spark, values)).collect()}
    assert (rows[1]["item_id"], rows[1]["title"], rows[1]["genres"]) == (1, '"Great" Show, The (1998)', "Drama")
    assert (rows[2]["title"], rows[2]["genres"]) == ("A", "B (1999)::Drama")
    assert (rows[3]["item_id"], rows[3]["title"], rows[3]["genres"]) == (3, "Short", "")
    assert rows[4]["item_id"] is None
    assert (rows[5]["item_id"], rows[5]["genres"]) == (4, "Comedy")
    assert rows[6]["item_id"] is None and rows[6]["title"] == ""
    assert rows[7]["item_id"] is None
    assert rows[8]["item_id"] is None


def test_later_listing_supersedes_and_rejects_name_the_first_reason(spark):
    values = ["5::Old (1990)::Drama", "5::Old (1990)::Drama|War", "6::No Year::Drama", "7::Bare (1991)", ""]
    lines = _lines(spark, values)
    cat = {r["item_id"]: r for r in latest_catalogue(parse_movie_lines(lines)).collect()}
    assert cat[5]["genres"] == "Drama|War"
    reasons = {r["line_no"]: r["reason"] for r in catalogue_rejects(lines).collect()}
    assert reasons == {1: "superseded", 3: "no_year", 4: "no_genres", 5: "bad_id"}


def test_release_year_takes_the_first_four_digit_group(spark):
    df = spark.createDataFrame([("2001: A (1968) (1999)",), ("Untitled",), ("Stone (95)",), (None,)], "t string")
    assert [r[0] for r in df.select(release_year("t")).collect()] == [1968, None, None, None]


@pytest.mark.parametrize(
    "when,expected",
    [
        ("2001-01-16 11:59:59", "2001-01-01"),
        ("2001-01-16 12:00:00", "2001-02-01"),
        ("2001-02-15 00:00:00", "2001-03-01"),
        ("2000-02-15 11:59:59", "2000-02-01"),
        ("2001-12-20 00:00:00", "2002-01-01"),
        ("2001-03-01 00:00:00", "2001-03-01"),
        ("1970-01-01 00:00:00", "1970-01-01"),
    ],
)
def test_round_to_nearest_month_start(spark, when, expected):
    ts = int(dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(ts,)], "ts long")
    got = df.select(F.unix_seconds(round_to_month("ts"))).first()[0]
    want = int(dt.datetime.fromisoformat(expected).replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == want


def test_year_of_rating_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(0,), (946684799,)], "ts long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in df.select(utc_year("ts")).collect()] == [1970, 1999]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_with_ties_keeps_every_tied_value(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k string, n long")
    got = sorted((r["k"], r["position"]) for r in P.top_with_ties(counts, "k", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_frequency_order_puts_null_last_on_ties(spark):
    counts = spark.createDataFrame([("b", 2), (None, 2), ("a", 2), ("z", 9)], "k string, n long")
    got = [(r["k"], r["position"]) for r in P.frequency_order(counts, "k").orderBy("position").collect()]
    assert got == [("z", 1), ("a", 2), ("b", 3), (None, 4)]


def test_null_genres_give_one_null_label_and_empty_string_a_label(spark):
    df = spark.createDataFrame([(None,), ("",), ("A|B",), ("A",)], "genres string")
    got = {r["genre"]: r["n"] for r in P.label_counts(df).collect()}
    assert got == {None: 1, "": 1, "A": 2, "B": 1}


def test_pattern_counts_are_case_sensitive_and_all_present(spark):
    df = spark.createDataFrame([("Drama|Comedy",), ("drama",), (None,)], "genres string")
    got = {r["pattern"]: r["n"] for r in P.pattern_counts(df, "genres", ["Drama", "Comedy", "War"]).collect()}
    assert got == {"Drama": 1, "Comedy": 1, "War": 0}


def test_count_equal_reports_zero_for_absent_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (4.0,)], "rating double")
    got = {r["rating"]: r["n"] for r in P.count_equal(df, "rating", [0.0, 3.0]).collect()}
    assert got == {0.0: 0, 3.0: 2}


def test_log_histogram_with_equal_counts_has_one_bin(spark):
    counts = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "k long, n long")
    rows = P.log_histogram(counts).collect()
    assert len(rows) == 1
    assert (rows[0]["bin"], rows[0]["count"]) == (0, 3)
    assert rows[0]["lower"] == rows[0]["upper"] == pytest.approx(math.log10(7))


def test_log_histogram_counts_every_key_once_including_empty_bins(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1, 1, 2, 10, 1000])], "k long, n long")
    rows = sorted(P.log_histogram(counts).collect(), key=lambda r: r["bin"])
    assert sum(r["count"] for r in rows) == 5
    assert [r["bin"] for r in rows] == list(range(rows[0]["bin"], rows[-1]["bin"] + 1))
    assert any(r["count"] == 0 for r in rows)


def test_loess_reproduces_a_parabola(spark):
    pts = spark.createDataFrame([(float(x), 2.0 * x * x - 3.0 * x + 1.0) for x in range(7)], "x double, y double")
    rows = P.loess_curve(pts, "x", "y").collect()
    assert len(rows) == 80
    for r in rows:
        assert r["fitted"] == pytest.approx(2 * r["x"] ** 2 - 3 * r["x"] + 1, abs=1e-6)


def test_loess_is_null_when_too_few_points_carry_weight(spark):
    pts = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "x double, y double")
    assert all(r["fitted"] is None for r in P.loess_curve(pts, "x", "y").collect())
