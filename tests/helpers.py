"""Comparison helpers: order-insensitive row multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ("submission_messages", "student_messages", "teacher_messages", "attempt_status",
                "tests", "questions", "test_sessions", "answer_details")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(seq, drop_idx=()) -> list[tuple]:
    out = [tuple(norm(x) for i, x in enumerate(r) if i not in drop_idx) for r in seq]
    return sorted(out, key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def spark_rows(df, drop_cols=()):
    cols = [c for c in df.columns if c not in drop_cols]
    return rows(df.select(*cols).collect())
