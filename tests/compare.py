"""Compare a Spark result with DuckDB SQL, run over the same Parquet tables, that states it."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDED = (
    "price_bars", "price_files", "symbol_master", "quote_payloads", "fetch_attempts",
    "failure_ledgers", "failure_history", "rule_docs", "questions", "model_answers",
)


def data_dir(scale: str) -> str:
    """Folder of one test scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool) and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_results(spark_df, source_dir: str, sql: str) -> str | None:
    """None when the two results hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}"
