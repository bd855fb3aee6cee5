"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "price_ticks",
    "tick_messages",
    "history_lines",
    "market_payloads",
    "exchange_payloads",
    "market_symbols",
    "post_listings",
    "sentiment_lexicon",
    "trade_orders",
)


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _iso(v) -> str:
    t = pd.Timestamp(v)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.isoformat()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = [None if pd.isna(v) else pd.Timestamp(v).isoformat() for v in s]
        elif s.dtype == object and len(s) and any(hasattr(v, "year") for v in s.dropna()[:5]):
            out[c] = [None if v is None or (isinstance(v, float) and math.isnan(v)) else _iso(v) for v in s]
        else:
            out[c] = s
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats compared with tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]

    def sort_key(df):
        cols = keys + floats
        tmp = df[cols].copy()
        for c in floats:
            tmp[c] = pd.to_numeric(tmp[c], errors="coerce").round(6)
        for c in cols:
            tmp[c] = tmp[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and math.isnan(v)) else (0, str(v)))
        return tmp.sort_values(cols, kind="mergesort").index

    a = a.loc[sort_key(a)].reset_index(drop=True)
    e = e.loc[sort_key(e)].reset_index(drop=True)
    for c in keys:
        av = [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in a[c]]
        ev = [None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in e[c]]
        av = [str(v) if v is not None else None for v in av]
        ev = [str(v) if v is not None else None for v in ev]
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if x != y]
        assert not bad, f"column {c}: first mismatch at row {bad[0]}: {av[bad[0]]!r} != {ev[bad[0]]!r}"
    for c in floats:
        av = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype="float64")
        ev = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype="float64")
        ok = np.isclose(av, ev, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, first {av[~ok][:3]} vs {ev[~ok][:3]}"
