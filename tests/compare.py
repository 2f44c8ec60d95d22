"""Result comparison for tests: Spark DataFrame against a pandas frame."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ("services", "breach_models", "call_samples", "load_runs", "score_requests", "inference_log",
          "telemetry_stream")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rel=1e-6, abs_=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    g = rows(got, cols)
    e = rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def kf(r):
        return _key(tuple(r[i] for i in idx))

    g.sort(key=kf)
    e.sort(key=kf)
    bad = []
    for rg, re_ in zip(g, e):
        for c, x, y in zip(cols, rg, re_):
            if not same(x, y, rel, abs_):
                bad.append((c, x, y, rg))
                break
        if len(bad) >= 5:
            break
    assert not bad, "mismatches:\n" + "\n".join(map(str, bad))
