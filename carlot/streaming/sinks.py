"""Micro-batch sinks that are idempotent: replaying a batch rewrites exactly what it wrote before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.sources.tables import TableStore

#: Micro-batches after which a log is summarized.
SUMMARIZE_EVERY = 50


def write_batch_partition(df: DataFrame, store: TableStore, table: str, batch_id: int) -> None:
    """Write a micro-batch's rows under its own ``batch_id`` partition, replacing that partition only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(store.path(table))
    )


def log_newest(df: DataFrame, store: TableStore, table: str, batch_id: int, newest: Callable[[DataFrame], DataFrame],
               summarize_every: int = SUMMARIZE_EVERY) -> None:
    """Add a micro-batch to a log of which only the ``newest`` row per key counts.

    From time to time the newest rows of the whole log are written to a folder
    of their own, so that readers can leave out the batches before. The log
    itself stays as it is, so a stop at any point loses nothing.
    """
    write_batch_partition(newest(df), store, table, batch_id)
    summary = _summary(table, batch_id)
    if (batch_id + 1) % summarize_every == 0 and not store.exists(f"{summary}/_SUCCESS"):
        logged = read_log(store, table)
        if logged is not None:
            store.write(newest(logged), summary)


def read_log(store: TableStore, table: str, before: int | None = None) -> DataFrame | None:
    """The last complete summary of a log, and the batches after it; None if nothing is logged yet.

    With ``before``, only micro-batches with a smaller number count, so a batch
    that is repeated doesn't see what it wrote the first time.
    """
    # Batches without rows leave a folder without partitions.
    if not any(name.startswith("batch_id=") for name in store.folders(table)):
        return None
    log = store.read(table)
    complete = [int(name) for name in store.folders(f"{table}_summaries") if store.exists(f"{_summary(table, int(name))}/_SUCCESS")]
    if before is not None:
        log = log.where(F.col("batch_id") < before)
        complete = [number for number in complete if number < before]
    if not complete:
        return log.drop("batch_id")
    later = log.where(F.col("batch_id") > max(complete)).drop("batch_id")
    return store.read(_summary(table, max(complete))).unionByName(later)


def _summary(table: str, batch_id: int) -> str:
    return f"{table}_summaries/{batch_id}"
