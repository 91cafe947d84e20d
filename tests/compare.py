"""Comparing a Spark result with a DuckDB statement over the same tables."""

import glob
import json
import math
import os

import duckdb


def duck_connect(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir, sql):
    con = duck_connect(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in (_norm(v) for v in row))


def canonical_json(text):
    """JSON text with keys sorted, so documents compare as parsed JSON."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)


def with_json(rows, positions):
    return [tuple(canonical_json(v) if i in positions else v for i, v in enumerate(r))
            for r in rows]


def same_rows(got, want):
    """True when two row lists hold the same multiset, floats compared loosely."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(r) for r in got), key=_key)
    w = sorted((tuple(r) for r in want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def assert_matches_sql(df, tables_dir, sql, allow_empty=False, json_cols=()):
    cols, want = duck_rows(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    positions = {cols.index(c) for c in json_cols}
    got, want = with_json(got, positions), with_json(want, positions)
    ok, why = same_rows(got, want)
    assert ok, why
    if not allow_empty:
        assert got, "empty result"
