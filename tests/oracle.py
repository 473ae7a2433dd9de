"""Running the reports' SQL statements with DuckDB over the same Parquet tables and comparing frames.

Floating-point results are compared with a relative tolerance: both engines
sum in their own order (DuckDB's parallel order even varies between runs),
so the last bits may differ.
"""

import math

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def run_sql(data_dir: str, sql: str, tables=("products", "stored_predictions", "submissions", "part")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(v):
    """Sort key: exact for non-floats, floats to 6 significant digits."""
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}")) if math.isfinite(v) else ("f", v)
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    return (type(v).__name__, repr(v))


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def same_rows(got, want) -> bool:
    got, want = normalised(got), normalised(want)
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def assert_same(spark_df, data_dir, sql):
    cols, want = run_sql(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want)
    assert same_rows(got, want)
