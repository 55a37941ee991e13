"""Reference SQL (DuckDB dialect) for the exploratory jobs over the training rows."""

from ratewise.plans.load_sql import FEATURES_CTE, SPLIT_CTE

_TRAIN = "WITH" + SPLIT_CTE + "\n"
_TRAIN_F = "WITH" + FEATURES_CTE + "\n"

COLUMN_PROFILE_SQL = _TRAIN + r"""
SELECT * FROM (VALUES
  (1, 'user_id', 'bigint', (SELECT CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM train)),
  (2, 'item_id', 'bigint', (SELECT CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT) FROM train)),
  (3, 'rating', 'double', (SELECT CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) FROM train)),
  (4, 'ts', 'bigint', (SELECT CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) FROM train)),
  (5, 'title', 'string', (SELECT CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM train)),
  (6, 'genres', 'string', (SELECT CAST(count(*) FILTER (WHERE genres IS NULL) AS BIGINT) FROM train))
) t(position, "column", data_type, n_null)"""

PREVIEW_ROWS_SQL = _TRAIN + r"""
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id, ts, rating) AS INTEGER) AS position,
       user_id, item_id, rating, ts, title, genres
FROM train ORDER BY user_id, item_id, ts, rating LIMIT 6"""

DISTINCT_COUNTS_SQL = _TRAIN + r"""
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items,
       CAST(count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_titles
FROM train"""

RATING_DISTRIBUTION_SQL = _TRAIN + r"""
SELECT rating, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INTEGER) AS position
FROM train GROUP BY rating"""

TOP_RATINGS_SQL = _TRAIN + r"""
SELECT * FROM (
  SELECT rating, CAST(count(*) AS BIGINT) AS n,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS position
  FROM train GROUP BY rating) WHERE position <= 5"""

COUNT_RATING_EQUALS_SQL = _TRAIN + r"""
SELECT v.rating, CAST(count(t.rating) AS BIGINT) AS n
FROM (VALUES (0.0::DOUBLE), (3.0::DOUBLE)) v(rating) LEFT JOIN train t ON t.rating = v.rating
GROUP BY v.rating"""

GENRE_PATTERN_COUNTS_SQL = _TRAIN + r"""
SELECT p.pattern, CAST(count(t.genres) AS BIGINT) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) p(pattern)
LEFT JOIN train t ON contains(t.genres, p.pattern)
GROUP BY p.pattern"""

TOP_TITLES_SQL = _TRAIN + r"""
SELECT * FROM (
  SELECT title, CAST(count(*) AS BIGINT) AS n,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS position
  FROM train GROUP BY title) WHERE position <= 10"""

ITEM_ACTIVITY_COUNTS_SQL = _TRAIN + "SELECT item_id, CAST(count(*) AS BIGINT) AS n FROM train GROUP BY item_id"
USER_ACTIVITY_COUNTS_SQL = _TRAIN + "SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM train GROUP BY user_id"


def _histogram_sql(key: str) -> str:
    return _TRAIN + f"""
, counts AS (SELECT log10(count(*)) AS x FROM train GROUP BY {key}),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 19.0 AS w, count(*) AS total FROM counts),
bins AS (SELECT CASE WHEN r.w > 0 THEN CAST(ceil(c.x / r.w - 0.5) AS INTEGER) ELSE 0 END AS bin FROM counts c, r),
edges AS (SELECT CAST(b AS INTEGER) AS bin FROM r,
          range(CASE WHEN r.w > 0 THEN CAST(ceil(r.lo / r.w - 0.5) AS BIGINT) ELSE 0 END,
                CASE WHEN r.w > 0 THEN CAST(ceil(r.hi / r.w - 0.5) AS BIGINT) ELSE 0 END + 1) t(b))
SELECT e.bin,
       CASE WHEN r.w > 0 THEN (e.bin - 0.5) * r.w ELSE r.lo END AS lower,
       CASE WHEN r.w > 0 THEN (e.bin + 0.5) * r.w ELSE r.lo END AS upper,
       CAST((SELECT count(*) FROM bins b WHERE b.bin = e.bin) AS BIGINT) AS count
FROM edges e, r"""


ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("item_id")
USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id")

HEAVY_USER_ROWS_SQL = _TRAIN + r"""
SELECT user_id, item_id, rating, ts, title, genres FROM train
WHERE user_id IN (SELECT user_id FROM train GROUP BY user_id HAVING count(*) >= 500)"""

HEAVY_USER_GENRE_COUNTS_SQL = _TRAIN + r"""
, heavy AS (SELECT * FROM train
            WHERE user_id IN (SELECT user_id FROM train GROUP BY user_id HAVING count(*) >= 500)),
labels AS (SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre FROM heavy)
SELECT genre, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST) AS INTEGER) AS position
FROM labels GROUP BY genre"""

GENRE_FREQUENCY_ORDER_SQL = _TRAIN + r"""
, labels AS (SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre FROM train)
SELECT genre, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST) AS INTEGER) AS position
FROM labels GROUP BY genre"""

MEAN_RATING_BY_RATING_YEAR_SQL = _TRAIN + r"""
SELECT CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating
FROM train GROUP BY 1"""

COUNT_BY_RELEASE_YEAR_SQL = _TRAIN_F + r"""
SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM train_f
WHERE release_year >= 1960 GROUP BY release_year"""

MEAN_BY_RELEASE_YEAR_SQL = _TRAIN_F + r"""
SELECT release_year, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM train_f
WHERE release_year >= 1960 GROUP BY release_year"""

GENRE_STRING_COUNTS_SQL = _TRAIN + r"""
SELECT genres, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM train GROUP BY genres"""
