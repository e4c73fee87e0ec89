"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as
multisets of rows with a small relative tolerance on floating values."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("campaigns", "offers", "app_users", "recharges", "app_events", "consultations",
          "cohort_train", "cohort_score")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is not None and not isinstance(v, (int, bool, str, float, dt.date)) and hasattr(v, "__float__"):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (2, str(v)) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def differences(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> list[str]:
    cols, duck = duck_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return [f"columns differ: {spark_df.columns} vs {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    out = [] if len(got) == len(want) else [f"row counts differ: {len(got)} vs {len(want)}"]
    for g, w in zip(got, want):
        if not all(_same(x, y, tol) for x, y in zip(g, w)):
            out.append(f"{g} != {w}")
            if len(out) > 5:
                break
    return out
