"""Whether the feed arrived whole: the unbroken runs of offsets in each of its partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.operators.running import running
from carlot.plans.batch import store_for
from carlot.sources.tables import TableStore, read_table


def offset_runs(messages: DataFrame, store: TableStore, ranges: int | None = None) -> DataFrame:
    """One row per partition and run of offsets without a gap, with the number ``missing_before`` it.

    A feed has few partitions, so their messages are spread over tasks by offset.
    Only the first message of each run meets the others of its partition. An
    offset stored twice counts once; what came before a partition's first offset
    is unknown.
    """
    key = "feed_partition"
    rows = messages.where(F.col(key).isNotNull() & F.col("feed_offset").isNotNull()).select(
        key, "feed_offset", "received_at", F.struct("feed_offset", "received_at").alias("place"))
    carried = running(rows, store, [key], ["feed_offset", "received_at"], newest={"before": "place"}, ranges=ranges)
    first = carried.where("before IS NULL OR feed_offset > before.feed_offset + 1")
    ends = rows.groupBy(key).agg(F.max("place").alias("end"))
    following = Window.partitionBy(key).orderBy("feed_offset")
    last = F.coalesce(F.lead("before").over(following), "end")
    return first.join(F.broadcast(ends), key).withColumn("last", last).select(
        key, F.col("feed_offset").alias("first_offset"), F.col("last.feed_offset").alias("last_offset"),
        (F.col("last.feed_offset") - F.col("feed_offset") + 1).alias("messages"),
        (F.col("feed_offset") - F.col("before.feed_offset") - 1).alias("missing_before"),
        F.col("received_at").alias("first_received_at"), F.col("last.received_at").alias("last_received_at"))


def feed_offset_runs(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """What has arrived of each feed partition; more than one row for a partition means lost messages."""
    return offset_runs(read_table(spark, source_dir, "ad_messages"), store_for(spark, source_dir, output_root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``ad_messages``).

FEED_OFFSET_RUNS_SQL = """
SELECT feed_partition, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset, count(*) AS messages,
  min(feed_offset) - lag(max(feed_offset)) OVER (PARTITION BY feed_partition ORDER BY min(feed_offset)) - 1 AS missing_before,
  arg_min(received_at, feed_offset) AS first_received_at, arg_max(received_at, feed_offset) AS last_received_at
FROM (
  SELECT *, feed_offset - row_number() OVER (PARTITION BY feed_partition ORDER BY feed_offset) AS run FROM ad_messages
) GROUP BY feed_partition, run
"""
