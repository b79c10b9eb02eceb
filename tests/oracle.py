"""Compare a Spark job's result with its reference SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ratings", "titles", "rating_lines", "rating_archives"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is not type(b):
            da = a.date() if hasattr(a, "date") and callable(a.date) else a
            db = b.date() if hasattr(b, "date") and callable(b.date) else b
            return da == db
        return a == b
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else f"{float(v):030.10f}")
                 for v in row)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None,
            tol: float = 1e-9) -> list[str]:
    """Differences between the two results, as messages; empty when equal."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    out = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _same(x, y, tol):
                out.append(f"{c}: {x!r} vs {y!r} in {ra} / {rb}")
                break
        if len(out) >= 5:
            break
    return out
