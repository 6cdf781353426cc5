"""Row-set comparison of a Spark result with a DuckDB result.

Rows are grouped by their non-float columns; within a group, rows are
sorted by their float columns and compared with a relative tolerance, NaN
equal to NaN and null equal to null.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ["readings", "delivered_readings", "run_requests", "channel_limits", "column_dictionary"]


def duckdb_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    a, b = float(a), float(b)
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def mismatches(ref: pd.DataFrame, got: pd.DataFrame, limit: int = 5) -> list[str]:
    cols = list(ref.columns)
    ref, got = ref.copy(), got.copy()
    for c in cols:
        kinds = {ref[c].dtype.kind, got[c].dtype.kind}
        if "f" in kinds and kinds != {"f"}:
            # a nullable integer column arrives as float on one side
            ref[c] = ref[c].astype(object).where(ref[c].notna(), None)
            got[c] = got[c].astype(object).where(got[c].notna(), None)
            ref[c] = ref[c].map(lambda v: None if v is None else int(v))
            got[c] = got[c].map(lambda v: None if v is None else int(v))
    floats = [c for c in cols if ref[c].dtype.kind == "f" or got[c].dtype.kind == "f"]
    keys = [c for c in cols if c not in floats]

    def groups(df):
        out = {}
        for r in df.to_dict("records"):
            r = {c: _norm(r[c]) for c in cols}
            out.setdefault(tuple(str(r[c]) for c in keys), []).append(r)
        return out

    def order(r):
        return tuple(-1e308 if r[c] is None else (1e308 if math.isnan(r[c]) else r[c]) for c in floats)

    rg, gg = groups(ref), groups(got)
    problems = []
    for k in set(rg) | set(gg):
        a, b = rg.get(k, []), gg.get(k, [])
        if len(a) != len(b):
            problems.append(f"{k}: {len(a)} expected rows, {len(b)} found")
            continue
        for x, y in zip(sorted(a, key=order), sorted(b, key=order)):
            bad = [c for c in floats if not _close(x[c], y[c])]
            if bad:
                problems.append(f"{k}: {bad[0]} expected {x[bad[0]]}, found {y[bad[0]]}")
                break
        if len(problems) >= limit:
            break
    return problems
