"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pump_readings", "failure_labels", "run_scores", "run_inputs", "prior_submission")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    return s


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same(sdf, expected: pd.DataFrame, keys, rtol: float = 1e-9, atol: float = 1e-9,
                columns=None) -> None:
    got = to_pandas(sdf) if not isinstance(sdf, pd.DataFrame) else sdf
    cols = list(columns or got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    keys = list(keys)
    got = got.sort_values(keys, kind="stable").reset_index(drop=True)
    expected = expected.sort_values(keys, kind="stable").reset_index(drop=True)
    if keys:
        assert not got.duplicated(keys).any(), "duplicate keys in result"
    for c in cols:
        a, b = _norm(got[c]), _norm(expected[c])
        if pd.api.types.is_float_dtype(b) or pd.api.types.is_float_dtype(a):
            av = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            bv = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} got {av[~ok][:5]} expected {bv[~ok][:5]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: null mismatch at {np.flatnonzero(an != bn)[:5]}"
            av = a[~an].astype(object).map(lambda x: x.item() if hasattr(x, "item") else x).tolist()
            bv = b[~bn].astype(object).map(lambda x: x.item() if hasattr(x, "item") else x).tolist()
            assert av == bv, f"column {c}: values differ, e.g. {[(x, y) for x, y in zip(av, bv) if x != y][:5]}"
