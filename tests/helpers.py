"""Comparison helpers: a Spark result against a SQL statement of it run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["quotes", "candles", "payloads", "instruments", "lot_ledger", "trade_orders", "fills", "positions",
          "accounts", "forecast_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s.dtype):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-6,
                 abs_tol: float = 1e-7) -> None:
    """Assert two result sets are equal as sets of rows keyed by ``keys``."""
    got, want = _normalise(got), _normalise(want)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = got[want.columns].sort_values(keys, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in want.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w.dtype) or pd.api.types.is_float_dtype(g.dtype):
            g = pd.to_numeric(g, errors="coerce").astype(float).to_numpy()
            w = pd.to_numeric(w, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(g) & np.isnan(w)
            close = np.isclose(g, w, rtol=rel, atol=abs_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} differ, first rows:\n" + str(
                pd.DataFrame({"got": g[bad[:5]], "want": w[bad[:5]]}).join(want.loc[bad[:5], keys].reset_index(drop=True)))
        else:
            gs = g.astype(object).where(g.notna(), None)
            ws = w.astype(object).where(w.notna(), None)
            diff = [i for i, (a, b) in enumerate(zip(gs, ws)) if not (a == b or (a is None and b is None))]
            assert not diff, f"column {c}: {len(diff)} differ, e.g. got {gs[diff[0]]!r} want {ws[diff[0]]!r} " \
                             f"at {want.loc[diff[0], keys].to_dict()}"


def check_query(spark, fn, sql: str, keys: list[str], tables_dir: str, **kw) -> int:
    got = fn(spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(sql).df()
    frames_equal(got, want, keys, **kw)
    return len(want)
