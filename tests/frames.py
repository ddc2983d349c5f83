"""Helpers that compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import decimal
from importlib import resources

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "wb_order", "wb_order_position", "ozon_order", "ozon_order_position",
    "ozon_order_return", "marking_feed", "position_feed", "order_types",
]

_NULL = "\x00<null>"


def reference_sql(name: str) -> str:
    return resources.files("tallyhouse.plans").joinpath(f"{name}.sql").read_text()


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(s: pd.Series) -> tuple[pd.Series, bool]:
    """Canonical comparable values; returns (values, is_float)."""
    if pd.api.types.is_float_dtype(s):
        return s.astype("float64"), True
    if pd.api.types.is_datetime64_any_dtype(s):
        return pd.Series([None if pd.isna(v) else pd.Timestamp(v).value for v in s], index=s.index, dtype=object), False
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object), False
    if pd.api.types.is_integer_dtype(s):
        return pd.Series([None if pd.isna(v) else int(v) for v in s], index=s.index, dtype=object), False
    out = []
    for v in s:
        if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
            out.append(None)
        elif isinstance(v, decimal.Decimal):
            out.append(int(v))
        elif isinstance(v, (pd.Timestamp, np.datetime64)):
            out.append(pd.Timestamp(v).value)
        elif hasattr(v, "isoformat") and not isinstance(v, str):
            out.append(pd.Timestamp(v).value)
        elif isinstance(v, (np.integer, int)) and not isinstance(v, bool):
            out.append(int(v))
        else:
            out.append(v)
    ser = pd.Series(out, index=s.index, dtype=object)
    if all(isinstance(v, float) or v is None for v in out) and any(v is not None for v in out):
        return ser.astype("float64"), True
    return ser, False


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e, floats = {}, {}, set()
    for c in actual.columns:
        a[c], fa = _canon(actual[c])
        e[c], fe = _canon(expected[c])
        if fa or fe:
            floats.add(c)
            a[c] = pd.to_numeric(a[c], errors="coerce").astype("float64")
            e[c] = pd.to_numeric(e[c], errors="coerce").astype("float64")
    a, e = pd.DataFrame(a), pd.DataFrame(e)
    exact = [c for c in actual.columns if c not in floats]

    def _key(df: pd.DataFrame) -> pd.DataFrame:
        k = pd.DataFrame(index=df.index)
        for c in exact:
            k[c] = [(0, "") if v is None else (1, str(type(v).__name__), v) for v in df[c]]
        for c in floats:
            k[c] = df[c].round(3).fillna(-1e300)
        return k

    def _sorted(df: pd.DataFrame) -> pd.DataFrame:
        k = _key(df)
        order = sorted(range(len(df)), key=lambda i: tuple(k.iloc[i]))
        return df.iloc[order].reset_index(drop=True)

    a, e = _sorted(a), _sorted(e)
    for c in exact:
        av, ev = list(a[c]), list(e[c])
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if x != y]
        assert not bad, f"column {c} differs at {len(bad)} rows, first: {av[bad[0]]!r} vs {ev[bad[0]]!r}"
    for c in floats:
        np.testing.assert_allclose(a[c].to_numpy(), e[c].to_numpy(), rtol=rtol, atol=1e-6, equal_nan=True, err_msg=c)


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
