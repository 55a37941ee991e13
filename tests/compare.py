"""Helpers for comparing Spark results with DuckDB results."""

import math

import duckdb


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["ratings", "movie_lines", "rating_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _key(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _key(a) == _key(b)


def assert_same_rows(spark_rows, sql_rows):
    """Same multiset of rows, doubles compared to 1e-9, order ignored."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: repr(tuple(_key(x) for x in r)))
    b = sorted((tuple(r) for r in sql_rows), key=lambda r: repr(tuple(_key(x) for x in r)))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)
