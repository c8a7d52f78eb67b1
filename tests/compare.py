"""Compare a Spark DataFrame with a DuckDB query result as unordered row sets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["reviews", "holdout", "review_lines", "train_lines", "target_lines", "businesses", "minhash_family"]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, rows_of(res.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} duckdb {dcols}"
    if srows == drows:
        return None
    s, d = set(srows), set(drows)
    only_s = sorted(s - d, key=repr)[:limit]
    only_d = sorted(d - s, key=repr)[:limit]
    return f"rows differ: spark {len(srows)} duckdb {len(drows)}; only spark {only_s}; only duckdb {only_d}"
