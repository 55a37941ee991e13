"""Reference SQL (DuckDB dialect) for the load and split jobs.

Each constant is a plain, row-at-a-time statement of what a job returns, over views named
``ratings``, ``movie_lines`` and ``rating_lines``. The tests run them in DuckDB and compare
with the Spark jobs, which compute the same results with partial aggregation and without
global sorts.
"""

# Catalogue lines split at the first two '::' (one trailing carriage return dropped).
PARSED_MOVIE_LINES_CTE = r"""
parsed_raw AS (
  SELECT line_no, value,
         regexp_replace(value, '\r$', '') AS v
  FROM movie_lines
),
parsed_pos AS (
  SELECT line_no, value, v, instr(v, '::') AS p1 FROM parsed_raw
),
parsed_rest AS (
  SELECT line_no, value, v, p1,
         CASE WHEN p1 = 0 THEN v ELSE substr(v, 1, p1 - 1) END AS id_txt,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(v, p1 + 2) END AS r1
  FROM parsed_pos
),
parsed AS (
  SELECT line_no, value,
         CASE WHEN regexp_full_match(trim(id_txt), '[0-9]+')
              THEN TRY_CAST(trim(id_txt) AS BIGINT) END AS item_id,
         CASE WHEN r1 IS NULL THEN ''
              WHEN instr(r1, '::') = 0 THEN r1
              ELSE substr(r1, 1, instr(r1, '::') - 1) END AS title,
         CASE WHEN r1 IS NULL OR instr(r1, '::') = 0 THEN ''
              ELSE substr(r1, instr(r1, '::') + 2) END AS genres
  FROM parsed_rest
),
catalogue AS (
  SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
  FROM parsed WHERE item_id IS NOT NULL GROUP BY item_id
)"""

# Valid ratings, enriched, with the raw stratified holdout and the repaired split.
SPLIT_CTE = (
    PARSED_MOVIE_LINES_CTE
    + r""",
valid AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
enriched AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, c.title, c.genres
  FROM valid v LEFT JOIN catalogue c ON v.item_id = c.item_id
),
bp AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS q
  FROM valid
),
strata AS (
  SELECT e.*,
         CAST(len(list_filter(list_slice(bp.q, 2, len(bp.q) - 1), lambda b: b < e.rating)) AS INTEGER) AS stratum
  FROM enriched e, bp
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5('1:' || user_id || ':' || item_id || ':' || ts),
                                     user_id, item_id, ts, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n_stratum
  FROM strata
),
flagged AS (
  SELECT *, rn <= ceil(0.1::DOUBLE * n_stratum) AS in_sample FROM ranked
),
seen_users AS (SELECT DISTINCT user_id FROM flagged WHERE NOT in_sample),
seen_items AS (SELECT DISTINCT item_id FROM flagged WHERE NOT in_sample),
split AS (
  SELECT f.user_id, f.item_id, f.rating, f.ts, f.title, f.genres, f.stratum, f.in_sample,
         su.user_id IS NULL AS user_unseen, si.item_id IS NULL AS item_unseen,
         CASE WHEN f.in_sample AND su.user_id IS NOT NULL AND si.item_id IS NOT NULL
              THEN 'holdout' ELSE 'train' END AS split
  FROM flagged f
  LEFT JOIN seen_users su ON f.user_id = su.user_id
  LEFT JOIN seen_items si ON f.item_id = si.item_id
),
train AS (SELECT user_id, item_id, rating, ts, title, genres FROM split WHERE split = 'train'),
holdout AS (SELECT user_id, item_id, rating, ts, title, genres FROM split WHERE split = 'holdout')"""
)

# Split rows plus release year and the rating time rounded to the nearest month.
FEATURES_CTE = (
    SPLIT_CTE
    + r""",
features AS (
  SELECT user_id, item_id, rating, ts, title, genres, split,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
         CASE WHEN epoch(date_trunc('month', epoch_ms(ts * 1000)) + INTERVAL 1 MONTH) - ts
                   <= ts - epoch(date_trunc('month', epoch_ms(ts * 1000)))
              THEN CAST(epoch(date_trunc('month', epoch_ms(ts * 1000)) + INTERVAL 1 MONTH) AS BIGINT)
              ELSE CAST(epoch(date_trunc('month', epoch_ms(ts * 1000))) AS BIGINT) END AS rated_month_s
  FROM split
),
train_f AS (SELECT * FROM features WHERE split = 'train'),
holdout_f AS (SELECT * FROM features WHERE split = 'holdout')"""
)

PARSE_MOVIE_LINES_SQL = (
    "WITH" + PARSED_MOVIE_LINES_CTE + "\nSELECT line_no, item_id, title, genres FROM parsed"
)

BUILD_TRAIN_HOLDOUT_SQL = (
    "WITH"
    + SPLIT_CTE
    + "\nSELECT user_id, item_id, rating, ts, title, genres, split FROM split"
)

STRATIFIED_HOLDOUT_SQL = (
    "WITH"
    + SPLIT_CTE
    + "\nSELECT user_id, item_id, rating, ts, title, genres, stratum FROM flagged WHERE in_sample"
)

RETURNED_TO_TRAIN_SQL = (
    "WITH"
    + SPLIT_CTE
    + r"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN user_unseen AND item_unseen THEN 'both'
            WHEN user_unseen THEN 'user' ELSE 'item' END AS reason
FROM split WHERE in_sample AND (user_unseen OR item_unseen)"""
)

SPLIT_SHAPES_SQL = (
    "WITH"
    + SPLIT_CTE
    + r"""
SELECT s.split, CAST(count(x.split) AS BIGINT) AS n_rows, 6 AS n_columns
FROM (VALUES ('train'), ('holdout')) s(split) LEFT JOIN split x ON x.split = s.split
GROUP BY s.split"""
)

PREPARE_MODEL_FEATURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + r"""
SELECT user_id, item_id, rating, ts, title, genres, split, release_year,
       epoch_ms(rated_month_s * 1000) AS rated_month FROM features"""
)

ENRICH_RATINGS_SQL = (
    "WITH" + SPLIT_CTE + "\nSELECT user_id, item_id, rating, ts, title, genres FROM enriched"
)

RATING_QUARANTINE_SQL = r"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'off_scale' END AS reason
FROM ratings
WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"""

CATALOGUE_REJECTS_SQL = (
    "WITH"
    + PARSED_MOVIE_LINES_CTE
    + r""",
last_line AS (SELECT item_id, max(line_no) AS last_line_no FROM parsed WHERE item_id IS NOT NULL GROUP BY item_id),
flagged AS (
  SELECT p.line_no, p.value,
         CASE WHEN p.item_id IS NULL THEN 'bad_id'
              WHEN p.line_no < l.last_line_no THEN 'superseded'
              WHEN p.genres = '' THEN 'no_genres'
              WHEN NOT regexp_matches(p.title, '\([0-9]{4}\)') THEN 'no_year' END AS reason
  FROM parsed p LEFT JOIN last_line l ON p.item_id = l.item_id
)
SELECT line_no, value, reason FROM flagged WHERE reason IS NOT NULL"""
)

RELEASE_YEARS_SQL = (
    "WITH"
    + PARSED_MOVIE_LINES_CTE
    + r"""
SELECT item_id, title,
       TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year
FROM catalogue"""
)

ITEM_GENRE_LABELS_SQL = (
    "WITH"
    + PARSED_MOVIE_LINES_CTE
    + r"""
SELECT item_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM catalogue"""
)

ORPHAN_RATING_ITEMS_SQL = (
    "WITH"
    + SPLIT_CTE
    + r"""
SELECT item_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM valid WHERE item_id NOT IN (SELECT item_id FROM catalogue)
GROUP BY item_id"""
)

CONFLICTING_RATINGS_SQL = r"""
SELECT user_id, item_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT rating) AS BIGINT) AS n_distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY user_id, item_id HAVING count(*) >= 2"""
