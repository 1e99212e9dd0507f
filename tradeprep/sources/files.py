"""Readers for the three raw inputs: trade Parquet parts, the metadata
Parquet file and the daily quote CSV.

All readers return lazy DataFrames; the executors read the files where they
lie, on any Hadoop-compatible filesystem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

GZIP_MAGIC = b"\x1f\x8b"
PARQUET_MAGIC = b"PAR1"

#: File names of trade parts.
PARTS = "*.parquet"


#: Header names of the epoch seconds and the quote, as exports write them.
QUOTE_HEADERS = (("unix_time", "usd_value"), ("UnixTimeStamp", "Value"))


def quote_columns(quotes: DataFrame) -> tuple[str, str]:
    """Names of the epoch and quote columns of a raw quote table; the first
    known pair when it has neither, so that the input check names it."""
    return next((pair for pair in QUOTE_HEADERS if set(pair) <= set(quotes.columns)), QUOTE_HEADERS[0])


def file_inventory(spark: SparkSession, path: str, name_filter: str = "*") -> DataFrame:
    """``(path, length, modified)`` of every file under ``path``: a file, a folder
    searched at any depth, or a wildcard for either.

    Spark lists the files, on the executors when there are many folders, and does not
    open them.  ``name_filter`` is a wildcard for the file name.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name_filter).load(path)
    return listed.select("path", "length", F.unix_micros("modificationTime").alias("modified"))


def inventory_digest(files: DataFrame) -> str:
    """A short text that changes when a file is added, replaced or removed."""
    # A sum does not depend on the order of the files.
    found = files.select(F.xxhash64("path", "length", "modified").alias("h")).agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1] or 0}"


def _first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """First ``n`` bytes of one file, read through Spark's Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input path does not exist: {path}")
    if fs.getFileStatus(hpath).isDirectory():
        return PARQUET_MAGIC
    stream = fs.open(hpath)
    try:
        out = bytearray()
        for _ in range(n):
            b = stream.read()
            if b < 0:
                break
            out.append(b)
        return bytes(out)
    finally:
        stream.close()


def read_parquet_file(spark: SparkSession, path: str) -> DataFrame:
    """Load one Parquet file (or folder of parts) with its own schema.

    A file that is gzip-compressed as a whole is not Parquet, even when it is
    named ``.parquet.gz``; it is rejected with a clear error instead of a
    confusing footer failure.  Parquet with internal gzip pages reads fine.
    """
    head = _first_bytes(spark, path, 4)
    if head[:2] == GZIP_MAGIC:
        raise ValueError(
            f"{path} is a gzip file wrapped around Parquet; decompress it first "
            "(Parquet with its own internal gzip compression is read directly)"
        )
    return spark.read.parquet(path)


def read_parquet_tree(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load every ``*.parquet`` part under ``path``, at any folder depth.

    ``path`` may be a file, a folder or a wildcard for either.  Other files beside the
    parts are ignored.  A missing path is an error.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", PARTS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_quote_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    time_column: str | None = None,
    value_column: str | None = None,
) -> DataFrame:
    """Load the quote CSV with one header row and inferred types.

    Inference may pick a 32-bit integer for the epoch column and an integer
    for a file of whole-number quotes, so an integral epoch is widened to
    ``bigint`` and a numeric quote becomes ``double``.  A quote column
    inferred as text is left as text, so that a malformed quote fails later,
    where it is used.  Header names are kept exactly as written.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    known = quote_columns(df)
    time_column, value_column = time_column or known[0], value_column or known[1]
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name == time_column and isinstance(f.dataType, IntegralType):
            col = col.cast("bigint")
        elif f.name == value_column and isinstance(f.dataType, NumericType):
            col = col.cast("double")
        out.append(col.alias(f.name))
    return df.select(*out)


def preview_head(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows; repeatable when ``order_by`` is given.

    ``orderBy(...).limit(n)`` plans a top-k per partition, so only ``n`` rows
    per task travel to the final step.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
