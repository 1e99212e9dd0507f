"""Exact column profiles of whole tables, to compare one build with another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, NumericType, StringType, TimestampNTZType, TimestampType


def _as_number(column: Column, dtype: DataType) -> Column:
    """Numbers as they are, timestamps as epoch seconds, dates as days since 1970,
    booleans as 0 and 1, text as its number of characters."""
    if isinstance(dtype, (NumericType, BooleanType)):
        return column.cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(column) / F.lit(1_000_000.0)
    if isinstance(dtype, TimestampNTZType):
        day = F.to_date(column)
        return F.unix_date(day) * F.lit(86400.0) + F.hour(column) * 3600 + F.minute(column) * 60 + F.extract(F.lit("SECOND"), column).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(dtype, StringType):
        return F.length(column).cast("double")
    raise TypeError(f"a column of type {dtype.simpleString()} has no profile")


def _identity(column: Column, dtype: DataType) -> tuple[Column, Column]:
    """Two numbers that differ when values do.

    The 64-bit hash of a value of up to 64 bits is different for each.  Longer values
    take the first 128 bits of their SHA-256 digest.
    """
    if isinstance(dtype, TimestampNTZType) or isinstance(dtype, DecimalType) and dtype.precision > 18:
        column, dtype = column.cast("string"), StringType()
    if not isinstance(dtype, StringType):
        return F.xxhash64(column), F.lit(0).cast("bigint")
    digest = F.sha2(column.cast("binary"), 256)
    part = lambda start: F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")
    return part(1), part(17)


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``n_rows``, ``n_null``, ``n_distinct``, and
    ``low``, ``high`` and ``total`` of its values taken as numbers.

    Every task sums up its rows, and only the distinct values are shuffled, each as two
    numbers.  NaN is one value, greater than all others.
    """
    fields = list(enumerate(table.schema.fields))
    column = lambda f: F.col(f"`{f.name}`")
    values = F.array(
        *[
            F.struct(F.lit(i).alias("i"), column(f).isNotNull().alias("known"), *[h.alias(n) for n, h in zip(("a", "b"), _identity(column(f), f.dataType))])
            for i, f in fields
        ]
    )
    distinct = table.select(F.inline(values)).where("known").select("i", "a", "b").distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct"))
    sums = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in fields:
        number = _as_number(column(f), f.dataType)
        sums += [F.count(column(f)).alias(f"known{i}"), F.min(number).alias(f"low{i}"), F.max(number).alias(f"high{i}"), F.sum(number).alias(f"total{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"), F.lit(f.name).alias("column_name"), F.col("n_rows"), (F.col("n_rows") - F.col(f"known{i}")).alias("n_null"),
                *[F.col(f"{name}{i}").alias(name) for name in ("low", "high", "total")],
            )
            for i, f in fields
        ]
    )
    profile = table.agg(*sums).select(F.inline(rows)).join(distinct, "i", "left")
    return profile.select("column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"), "low", "high", "total")


def build_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, with its ``table_name`` first."""
    profiles = [column_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
