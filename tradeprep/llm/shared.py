"""Tables in the folder that all executors share, and joins by document."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder beside the warehouse if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.  The files stay until the owner of the folder removes
    them, because lazy results may still read them.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_key(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with ``decisions`` on ``doc_id`` (null equals null) and
    ``text_key``, the hash of the text; further columns of ``decisions`` stay."""
    decisions = decisions.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = docs["doc_id"].eqNullSafe(decisions["_doc_id"]) & (F.xxhash64(docs["text"]) == decisions["_text_key"])
    return docs.join(decisions, same, how).drop("_doc_id", "_text_key")


#: Rows of 64 bits in the filter of ``split_texts``, whose size depends on nothing else.
FILTER_ROWS = 1 << 19


def split_texts(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` whose texts are surely not in ``listed`` (``text_key``), and the others.

    Joins with ``listed`` then need to shuffle the texts of the second part only.  Its
    share of other texts grows when ``listed`` holds many millions of keys.
    """
    row = lambda key: F.pmod(F.shiftright(key, 6), F.lit(FILTER_ROWS))
    place = lambda key: key.bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place(F.col("text_key")))
    bits = F.broadcast(listed.groupBy(row(F.col("text_key")).alias("row")).agg(F.bit_or(one).alias("bits")))
    key = F.xxhash64(docs["text"])
    joined = docs.join(bits, row(key) == bits["row"], "left")
    found = F.coalesce(F.call_function("shiftright", bits["bits"], place(key)).bitwiseAND(1) == 1, F.lit(False))
    columns = [docs[f"`{c}`"] for c in docs.columns]
    return joined.where(~found).select(*columns), joined.where(found).select(*columns)


def drop_texts(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` and ``text_key`` are in ``listed``."""
    clear, others = split_texts(docs, listed)
    return clear.unionByName(with_text_key(others, listed, "left_anti"))
