"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Time handling is written on epoch seconds and dates, so results do not depend
on the session time zone: every time in this library is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

SECONDS_PER_DAY = 86400


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: Column | str) -> Column:
    """True when the rating is one of the half-star values 0.5 … 5.0 (false for null)."""
    r = col_(rating)
    return F.coalesce(r.isin(RATING_SCALE), F.lit(False))


def digits_to_long(text: Column | str) -> Column:
    """A base-10 integer when the text is only ASCII digits and fits a long, else null."""
    t = col_(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def release_year(title: Column | str) -> Column:
    """The four digits of the first '(' + four ASCII digits + ')' in a title, as an int.

    '2001: A (1968) (1999)' gives 1968; a title with no such group, or a null title,
    gives null.
    """
    year = F.regexp_extract(col_(title), r"\(([0-9]{4})\)", 1)
    return F.when(year != "", year.try_cast("int"))


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col_(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def utc_year(epoch_seconds: Column | str) -> Column:
    """The UTC calendar year of epoch seconds."""
    return F.year(utc_date(epoch_seconds))


def round_to_month(epoch_seconds: Column | str) -> Column:
    """Epoch seconds rounded to the nearest UTC month start, the midpoint rounding up.

    With lo the start of the month and hi the start of the next, the result is hi when
    hi - t <= t - lo, else lo.
    """
    t = col_(epoch_seconds)
    lo_day = F.trunc(utc_date(t), "MM")
    lo = F.unix_date(lo_day).cast("bigint") * SECONDS_PER_DAY
    hi = F.unix_date(F.add_months(lo_day, 1)).cast("bigint") * SECONDS_PER_DAY
    return F.timestamp_seconds(F.when(hi - t <= t - lo, hi).otherwise(lo))


def split_labels(genres: Column | str) -> Column:
    """The labels of a pipe-separated genres string; '' gives [''] and null gives null."""
    return F.split(col_(genres), r"\|", -1)


def hash_order_key(seed: int | str, *cols: str) -> Column:
    """md5 hex of 'seed:c1:c2:…' with the values written in decimal.

    Hash order is a reproducible stand-in for a seeded shuffle: it does not depend on how
    the data is partitioned.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def hex_prefix_value(hex_col: Column, digits: int) -> Column:
    """The first ``digits`` hex digits (at most 15) of a hex string as a non-negative long."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("bigint")


def shortest_number(x: Column | str) -> Column:
    """A double written in its shortest form: 2.5 stays 2.5, 6.0 becomes 6, 4.9 stays 4.9."""
    s = col_(x).cast("string")
    return F.regexp_replace(s, r"\.0$", "")
