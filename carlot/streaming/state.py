"""Stream operators that remember what earlier micro-batches brought.

The result does not depend on the order in which the rows of a micro-batch reach
a task. Across micro-batches the feed is assumed to arrive in ``msg_id`` order,
as a message bus delivers each partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.operators.running import running
from carlot.sources.tables import TableStore


# Ship this module's functions with the operators that use them, so Python
# workers run them without the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_in_each_batch(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Of each Arrow batch, only the row with the smallest ``order_col`` of every key."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.select([*keys, order_col]).to_pandas().sort_values(order_col, kind="stable").drop_duplicates(keys)
            yield batch.take(pa.array(firsts.index, pa.int64()))

    return df.mapInArrow(reduce, df.schema)


def _first_in_each_task(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Of each task's rows, only the row with the smallest ``order_col`` of every key."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat([b.select([*keys, order_col]).to_pandas() for b in held], keys=range(len(held)), names=["batch", "row"])
        firsts = rows.sort_values(order_col, kind="stable").drop_duplicates(keys).index.to_frame(index=False)
        for number, places in firsts.groupby("batch")["row"]:
            yield held[number].take(pa.array(places, pa.int64()))

    return df.mapInArrow(reduce, df.schema)


def first_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """Emit, once per key for ever, the row with the smallest ``order_col`` among the key's first rows.

    Each micro-batch is brought down to one row per key, and Spark's streaming
    deduplication remembers the keys. Rows are reduced before they are shuffled
    too, so a key that fills a micro-batch reaches its task as a few rows.
    """
    dealt = _first_in_each_batch(df, keys, order_col).repartition(*keys)
    return _first_in_each_task(dealt, keys, order_col).dropDuplicates(keys).select(*columns)


def newest_dates(df: DataFrame, key: str = "unique_id", date_col: str = "date") -> DataFrame:
    """The latest date of every key that has one."""
    return df.where(F.col(date_col).isNotNull()).groupBy(key).agg(F.max(date_col).alias(date_col))


def late_versions(arrived: DataFrame, known: DataFrame | None, store: TableStore, key: str = "unique_id",
                  order_col: str = "msg_id", date_col: str = "date") -> DataFrame:
    """Rows of a micro-batch whose date is earlier than the latest date already received for their key.

    ``newest_before`` is the latest non-null date among the key's earlier rows:
    those with a smaller ``order_col``, and the dates ``known`` from earlier
    micro-batches.
    """
    rows = arrived.withColumn("_arrived", F.lit(1))
    if known is not None:
        before = newest_dates(known.join(arrived.select(key).distinct(), key, "left_semi"), key, date_col)
        rows = rows.unionByName(before.withColumn("_arrived", F.lit(0)), allowMissingColumns=True)
    compared = running(rows, store, [key], ["_arrived", order_col], newest={"newest_before": date_col})
    return compared.where((F.col("_arrived") == 1) & (F.col(date_col) < F.col("newest_before"))).drop("_arrived")
