"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ["raw_bookings", "booking_feed", "raw_properties", "property_extracts",
              "raw_guests", "raw_channels", "channel_fee_rates", "closed_bookings"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """``None`` when both sides hold the same rows (as multisets), else a description."""
    left = rows_of(spark_df.collect())
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    right = rows_of(rel.fetchall())
    problems = []
    if names != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns {spark_df.columns} vs {names}")
    if left != right:
        only_l = list((left - right).elements())[:limit]
        only_r = list((right - left).elements())[:limit]
        problems.append(f"{sum(left.values())} vs {sum(right.values())} rows; "
                        f"only spark {only_l}; only sql {only_r}")
    return "; ".join(problems) or None
