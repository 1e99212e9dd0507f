"""Catalog tables: create the database, replace a table, read it back.

Tables are Parquet folders at ``<database location>/<table>``, registered in
the catalog.  Every write replaces the whole folder through Spark's overwrite,
so a table stays usable from a new session even when the catalog forgets it
(as an in-memory catalog does): reading a table the catalog lacks registers it
again from its folder.

A table can carry a stamp, a small marker file written inside its folder
after the data is committed.  Spark's overwrite clears the folder, stamp
included, before writing, so an interrupted write never leaves a stamp
behind.

Names are checked as plain identifiers and quoted, so a parameter cannot
splice text into a statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeprep.config import check_identifier

STAMP_FILE = "_tradeprep_stamp"

#: Compression of stored tables; long hashes take about half the space of the default.
CODEC = "zstd"


def qualified(database: str, table: str) -> str:
    return f"`{check_identifier(database)}`.`{check_identifier(table)}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{check_identifier(database)}`")


def table_location(spark: SparkSession, database: str, table: str) -> str:
    ensure_database(spark, database)
    root = spark.catalog.getDatabase(check_identifier(database)).locationUri.rstrip("/")
    return f"{root}/{check_identifier(table)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _has_data(spark: SparkSession, location: str) -> bool:
    """Whether the folder holds any data file or partition folder."""
    jvm = spark.sparkContext._jvm
    fs, path = _fs(spark, location)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "[!_.]*"))
    return found is not None and len(found) > 0


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    if spark.catalog.tableExists(f"{check_identifier(database)}.{check_identifier(table)}"):
        return True
    return _has_data(spark, table_location(spark, database, table))


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    name = f"{check_identifier(database)}.{check_identifier(table)}"
    if not spark.catalog.tableExists(name):
        location = table_location(spark, database, table)
        if _has_data(spark, location):
            spark.catalog.createTable(name, path=location, source="parquet")
            if _is_partitioned(spark, location):
                spark.catalog.recoverPartitions(name)
    return spark.table(qualified(database, table))


def _is_partitioned(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    fs, path = _fs(spark, location)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "*=*"))
    return found is not None and len(found) > 0


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    stamp: str | None = None,
) -> None:
    """Write ``df`` as ``database.table``, replacing any earlier content.

    ``partition_by`` lays the files out by those columns so that filters on
    them prune whole folders; ``sort_within`` clusters rows inside each file.
    ``stamp`` is written into the table folder once the data is committed.
    """
    spark = df.sparkSession
    location = table_location(spark, database, table)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.format("parquet").mode("overwrite").option("compression", CODEC).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(database, table))
    if stamp is not None:
        write_stamp(spark, database, table, stamp)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as file listings show it."""
    fs, found = _fs(spark, path)
    return fs.makeQualified(found).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _fs(spark, path)
    return fs.exists(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace one small file on any file system that Spark knows."""
    fs, target = _fs(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of one small file, or None if there is none."""
    fs, source = _fs(spark, path)
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_stamp(spark: SparkSession, database: str, table: str, stamp: str) -> None:
    write_text(spark, f"{table_location(spark, database, table)}/{STAMP_FILE}", stamp)


def read_stamp(spark: SparkSession, database: str, table: str) -> str | None:
    """The stamp of a table whose write completed, or None."""
    return read_text(spark, f"{table_location(spark, database, table)}/{STAMP_FILE}")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Remove a table from the catalog; its folder stays until it is replaced."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
