"""Comparison helpers: run DuckDB SQL over the same Parquet tables and
compare its rows with a Spark result as multisets."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("uv_readings", "uv_deliveries", "weir_stage", "bypass_flow", "daily_values", "sites",
          "parameter_codes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def bag_difference(expected, got, show: int = 5) -> str:
    """Empty when both row lists hold the same rows; else a short report.

    Rows are compared as multisets; floats that differ only in the last
    digits (sums taken in another order) still match.
    """
    e, g = as_bag(expected), as_bag(got)
    missing, extra = e - g, g - e
    if not missing and not extra:
        return ""
    left = sorted(missing.elements(), key=_sort_key)
    right = sorted(extra.elements(), key=_sort_key)
    if len(left) == len(right) and all(
            len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
            for a, b in zip(left, right)):
        return ""
    lines = [f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected"]
    lines += [f"  missing {r}" for r in list(missing)[:show]]
    lines += [f"  unexpected {r}" for r in list(extra)[:show]]
    return "\n".join(lines)
