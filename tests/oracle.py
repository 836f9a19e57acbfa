"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["shop_reviews", "market_reviews", "api_reviews", "feed_responses", "news_articles", "social_posts",
          "listing_reviews", "vector_docs", "questions", "taxonomy", "outbox_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r))
    return out


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql, limit: int = 5):
    """Empty string when the two results hold the same rows (as multisets)."""
    a, b = Counter(spark_rows(spark_df)), Counter(duck_rows(con, sql))
    if a == b:
        return ""
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark: {sorted(only_a, key=str)[:limit]}; "
            f"only sql: {sorted(only_b, key=str)[:limit]}")
