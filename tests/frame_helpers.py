"""Comparing rows and reading table folders with DuckDB, shared by the test modules."""

import math

import duckdb

TABLES = ("units", "accounts", "revenue_txns", "daily_revenue", "plan_forecasts", "scenario_requests",
          "daily_revenue_updates")


def duck_views(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if hasattr(v, "as_tuple"):
        return round(float(v), 2)
    return v


def sorted_rows(rows, places=6):
    out = [tuple(norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_frames_close(a_rows, b_rows, rel=1e-9, abs_tol=1e-6):
    assert len(a_rows) == len(b_rows)
    for ra, rb in zip(sorted_rows(a_rows, 12), sorted_rows(b_rows, 12)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
