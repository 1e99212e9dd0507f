"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id") -> Column:
    """The document's fold, 0 to 4; fold 0 is held out from all fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and the columns ``others`` of at most ``rows`` labels outside the
    held-out fold, chosen by hash.  Null labels are left out."""
    usable = labels.where((fold() != 0) & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text", *others).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", *others)
