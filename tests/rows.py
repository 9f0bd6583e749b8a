"""Comparing result rows as multisets, independent of order and container types."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str, names) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in names:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    con.close()
    return cols, rows


TABLES = ("job_boards", "raw_pages", "parsed_postings", "job", "company", "city", "technology",
          "job_technology")
