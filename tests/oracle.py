"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

Timestamps are compared as epoch microseconds, zoneless timestamps and dates
as ISO text, and doubles to 12 significant digits, so that neither the
session time zone nor the order of a floating-point sum matters.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, FloatType, TimestampNTZType, TimestampType

TABLES = ("nft_trades", "nft_collection_meta", "eth_usd_daily_raw", "lineitem", "orders", "part")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (TimestampNTZType, DateType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    exprs = []
    for name, dtype in zip(rel.columns, rel.types):
        t = str(dtype).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t.startswith("TIMESTAMP") or t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType, ArrayType))]
