"""Helpers to compare Spark results with DuckDB reference SQL or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("meter_snapshots", "meter_readings", "meters", "sent_messages", "holidays")


def canon(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def canon_rows(rows):
    out = [tuple(canon(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, expected_cols, expected_rows, label=""):
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected_cols), f"{label}: columns {got_cols} != {expected_cols}"
    got = canon_rows(spark_df.collect())
    exp = canon_rows(expected_rows)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = sorted(gs - es, key=repr)[:5]
        only_exp = sorted(es - gs, key=repr)[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(exp)} expected\n only in result: {only_got}\n only expected: {only_exp}"
        )
