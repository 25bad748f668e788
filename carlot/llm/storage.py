"""Intermediate results that survive a lost executor, and joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.session import checkpoint_root

MAX_BROADCAST_ROWS = 100_000


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there.

    Cuts the lineage, keeps the partitions and the order of rows within them,
    and leaves removal to the cluster's checkpoint clean-up setting.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has few.

    Otherwise a join shuffles both sides, and Spark splits keys that hold a
    large share of the rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
