"""Comparison of Spark results with independent DuckDB statements, as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

from goldmart.sources.extracts import SOURCE_TABLES


def duck_rows(source_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` in DuckDB over views named like the source tables of ``source_dir``."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def differences(spark_rows, duck_rows_, limit: int = 5) -> str:
    """Empty text when both are equal as multisets, else a short description of the differences."""
    a, b = normalised(spark_rows), normalised(duck_rows_)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only spark: {list(only_a.elements())[:limit]}; only duckdb: {list(only_b.elements())[:limit]}"
    )
