"""Compare a Spark result with a DuckDB result as bags of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["responses", "cell_features", "cell_types", "drug_features", "run_scores", "run_times", "predictions",
          "trial_scores", "trial_params", "epoch_logs"]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return a == b
        return abs(float(a) - float(b)) <= max(abs_, rel * max(abs(float(a)), abs(float(b))))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    sub = pdf[columns]
    return [tuple(_norm(v) for v in r) for r in sub.itertuples(index=False, name=None)]


def frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9,
                 columns: list[str] | None = None) -> tuple[bool, str]:
    """Whether two frames hold the same bag of rows (floats within tolerance); a message if not."""
    cols = columns or list(want.columns)
    if list(got.columns) != list(want.columns) and columns is None:
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(rows_of(got, cols), key=_sort_key)
    w = sorted(rows_of(want, cols), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return True, ""
