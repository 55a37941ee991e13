"""Reference SQL (DuckDB dialect) for the delivered-file jobs."""

# Delivered lines trimmed, split at '::' and checked field by field.
CHECKED_LINES_CTE = r"""
trimmed AS (
  SELECT file_name, line_no, timezone('UTC', received_at) AS received_at, value,
         regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t
  FROM rating_lines
),
fields AS (
  SELECT *, string_split(t, '::') AS f FROM trimmed
),
checked AS (
  SELECT *,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS s
  FROM fields
),
reasons AS (
  SELECT *,
    CASE WHEN t = '' THEN 'blank'
         WHEN len(f) <> 4 THEN 'field_count'
         WHEN u IS NULL OR i IS NULL THEN 'bad_id'
         WHEN r IS NULL OR r NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
         WHEN s IS NULL OR s > epoch(received_at) THEN 'bad_ts' END AS reason
  FROM checked
),
ingested AS (
  SELECT u AS user_id, i AS item_id, r AS rating, s AS ts, min(received_at) AS first_received_at
  FROM reasons WHERE reason IS NULL GROUP BY ALL
)"""

PARSE_RATING_LINES_SQL = "WITH" + CHECKED_LINES_CTE + r"""
SELECT file_name, line_no, received_at,
       CASE WHEN reason IS NULL THEN u END AS user_id,
       CASE WHEN reason IS NULL THEN i END AS item_id,
       CASE WHEN reason IS NULL THEN r END AS rating,
       CASE WHEN reason IS NULL THEN s END AS ts,
       reason IS NULL AS valid
FROM reasons"""

RATING_LINE_REJECTS_SQL = "WITH" + CHECKED_LINES_CTE + r"""
SELECT file_name, line_no, received_at, value, reason FROM reasons WHERE reason IS NOT NULL"""

INGEST_RATING_LINES_SQL = "WITH" + CHECKED_LINES_CTE + "\nSELECT * FROM ingested"

MERGE_LATEST_RATINGS_SQL = "WITH" + CHECKED_LINES_CTE + r""",
cands AS (
  SELECT user_id, item_id, rating, ts, 0 AS src FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL SELECT user_id, item_id, rating, ts, 1 AS src FROM ingested
)
SELECT user_id, item_id,
       arg_max(rating, (ts, src, rating)) AS rating,
       max(ts) AS ts,
       CASE WHEN arg_max(src, (ts, src, rating)) = 1 THEN 'delivered' ELSE 'history' END AS source
FROM cands GROUP BY user_id, item_id"""
