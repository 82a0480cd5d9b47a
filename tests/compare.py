"""Compare a Spark result with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("cities", "city_feed", "landed_rows", "facts", "fetch_attempts", "archive_lines",
          "runs", "second_source")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    # Timestamps compare as UTC wall-clock values on both sides.
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_date(v):
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date()
    return v


def rows_of(records, columns: list[str], places: int,
            date_columns: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(_as_date(v) if c in date_columns else v, places)
                         for c, v in zip(columns, rec)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, folder: str, sql: str, places: int = 6) -> tuple[bool, str]:
    """Rows of ``spark_df`` equal the oracle's rows (same columns by name)."""
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck(folder, sql)
    if cols != want_cols:
        return False, f"columns differ: {cols} vs {want_cols}"
    a, b = rows_of(got, cols, places, dates), rows_of(want, cols, places, dates)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    extra, missing = sorted(sa - sb, key=str)[:3], sorted(sb - sa, key=str)[:3]
    return False, (f"{len(a)} vs {len(b)} rows; only in spark {len(sa - sb)}: {extra}; "
                   f"only in oracle {len(sb - sa)}: {missing}")
