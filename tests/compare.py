"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ["trips", "model_versions", "tree_nodes", "fare_batch_predictions", "trip_deliveries"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    return v


def normalised(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Equal columns and equal multisets of rows (floats to ``digits`` significant digits)."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    if list(got_cols) != list(want_cols):
        return False, f"columns differ: {got_cols} vs {want_cols}"
    got = normalised([tuple(r) for r in spark_df.collect()], digits)
    want = normalised(rel.fetchall(), digits)
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[0]}"
    return True, f"{len(got)} rows equal"
