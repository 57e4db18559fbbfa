"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return "∅"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, Decimal):
        return f"{float(v):.9g}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    return str(v)


def _key(row, floats):
    return tuple(("%.4g" % float(v)) if i in floats and v is not None else _norm(v) for i, v in enumerate(row))


def _order(row, floats):
    """Rows with equal keys are told apart by their full numbers, so they pair alike in any order of arrival."""
    return _key(row, floats), tuple(-math.inf if row[i] is None else float(row[i]) for i in sorted(floats))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def compare(df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between a DataFrame and the SQL result as multisets of rows.

    Column names must match in order; columns in ``ignore`` (free surrogate values) are
    left out. Floating-point values match within a relative 1e-9, as sums may add up in
    a different order.
    """
    cols, rows = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return [f"columns differ: spark {df.columns} vs sql {cols}"]
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    want = [tuple(r[i] for i in keep) for r in rows]
    floats = {j for j in range(len(keep)) if any(isinstance(r[j], float) for r in got + want)}
    got.sort(key=lambda r: _order(r, floats))
    want.sort(key=lambda r: _order(r, floats))
    if len(got) != len(want):
        g = Counter(_key(r, floats) for r in got)
        w = Counter(_key(r, floats) for r in want)
        return [
            f"row counts differ: spark {len(got)} vs sql {len(want)}; "
            f"only in spark {list((g - w).elements())[:5]}; only in sql {list((w - g).elements())[:5]}"
        ]
    bad = []
    for a, b in zip(got, want):
        same = all(_close(x, y) if j in floats else _norm(x) == _norm(y) for j, (x, y) in enumerate(zip(a, b)))
        if not same:
            bad.append((a, b))
    if bad:
        return [f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"]
    return []
