"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are matched after sorting on every column, with doubles rounded for the sort only;
doubles are then compared with a relative and absolute tolerance, everything else exactly.
"""

from __future__ import annotations

import datetime
import math

import pandas as pd

DOUBLE_KINDS = "f"


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp) and v is pd.NaT:
        return None
    return v


def missing(v) -> bool:
    return v is None or v is pd.NaT


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object or str(out[c].dtype) in ("boolean", "Int64", "Int32", "string"):
            out[c] = out[c].astype(object).map(_scalar)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _sort(df: pd.DataFrame, doubles: list[str]) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if c in doubles:
            keys[c] = s.astype(float).round(6).fillna(-1e300)
        else:
            keys[c] = s.astype(str)
    order = keys.sort_values(list(keys.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), f"row count {len(spark_pdf)} != {len(duck_pdf)}"
    a, b = _norm(spark_pdf), _norm(duck_pdf)
    doubles = [c for c in a.columns if a[c].dtype.kind == DOUBLE_KINDS or b[c].dtype.kind == DOUBLE_KINDS]
    a, b = _sort(a, doubles), _sort(b, doubles)
    for c in a.columns:
        if c in doubles:
            x, y = a[c].astype(float), b[c].astype(float)
            both_null = x.isna() & y.isna()
            close = (x - y).abs() <= (abs_tol + rel * y.abs())
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad], b[bad]], axis=1).head(10)}"
        else:
            xa = a[c].astype(object).map(_scalar)
            xb = b[c].astype(object).map(_scalar)
            bad = [i for i, (u, v) in enumerate(zip(xa, xb)) if not (u == v or (missing(u) and missing(v)))]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[(xa[i], xb[i]) for i in bad[:5]]}"
