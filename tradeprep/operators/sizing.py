"""Materialise small per-key tables and broadcast them only behind a size check.

Per-collection tables (cutoffs, active collections) grow with the number of
collections, so they are never broadcast blindly.  ``materialize`` writes a
table to the session's checkpoint folder, which cuts its lineage and makes it
cheap to count and to read twice; ``broadcast_if_small`` then broadcasts it
only when its counted rows fit under a limit, and otherwise leaves the join to
a shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint_ready(df: DataFrame) -> bool:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() is not None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    Uses a reliable checkpoint in ``spark.checkpoint.dir``, which survives the
    loss of executors.  Without a checkpoint folder the rows are persisted to
    memory and disk instead, and recomputed from lineage if lost.
    """
    if _checkpoint_ready(df):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``df`` should be materialised or cheap to recount; the count is the proof
    of its size.  Larger tables are returned unchanged for a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
