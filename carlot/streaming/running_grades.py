"""Grade arriving ads against the feed's own averages at that very moment.

The averages are over the newest version of every ad so far, so each message may
add its ad to a peer group and take the ad's previous version out of the same or
another one. Within a micro-batch these changes are put in message order and
added up by running sums, which spread a peer group with many messages over
tasks. Between micro-batches the totals of every group and the newest version of
every ad are kept in logs, so grades don't depend on how the feed is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import scoring, versions
from carlot.operators.running import running
from carlot.sources import feed
from carlot.sources.tables import TableStore
from carlot.streaming.sinks import log_newest, read_log, write_batch_partition

AVERAGES = [f"avg_{m}" for m in base_ops.METRICS]
GRADED = "stream/running_grades"
VERSIONS, TOTALS = f"{GRADED}_versions", f"{GRADED}_totals"
SUMS = ["ads", *[f"{kind}_{m}" for m in base_ops.METRICS for kind in ("sum", "n")]]


def _change(version: str, sign: int) -> list[Column]:
    """What adding (1), removing (-1) or merely showing (0) a version does to the sums of its group."""
    changes = [F.lit(sign).cast("long").alias("by_ads")]
    for metric in base_ops.METRICS:
        value = F.nullif(F.col(f"{version}.{metric}"), F.lit(0))
        kind = "double" if metric == "price" else "long"
        changes.append((F.coalesce(value, F.lit(0)).cast(kind) * sign).alias(f"by_sum_{metric}"))
        changes.append((value.isNotNull().cast("long") * sign).alias(f"by_n_{metric}"))
    return changes


def _newest_totals(totals: DataFrame) -> DataFrame:
    best = totals.groupBy(*schema.PEER_KEYS).agg(F.max(F.struct("as_of", *SUMS)).alias("best"))
    return best.select(*schema.PEER_KEYS, "best.*")


def _group_changes(arrived: DataFrame, store: TableStore, batch_id: int) -> DataFrame:
    """Per message a row ``own`` for its ad's group, and one for the group that the ad's previous version leaves."""
    order = versions.version_order_columns(arrived)
    rows = arrived.select(schema.ID, F.lit(1).alias("arrived"), "msg_id", "received_at", F.struct(*order).alias("version"))
    known = read_log(store, VERSIONS, before=batch_id)
    if known is not None:
        stored = versions.dedup_latest(known.join(arrived.select(schema.ID).distinct(), schema.ID, "left_semi"))
        rows = rows.unionByName(stored.select(
            schema.ID, F.lit(0).alias("arrived"), F.lit(None).cast("long").alias("msg_id"),
            F.lit(None).cast("timestamp").alias("received_at"), F.struct(*order).alias("version")))
    compared = running(rows, store, [schema.ID], ["arrived", "msg_id"], newest={"before": "version"}).where("arrived = 1")
    wins = F.col("before").isNull() | (F.col("version") > F.col("before"))

    def event(version: str, own: int, sign: int) -> Column:
        return F.struct(*[F.col(f"{version}.{k}").alias(k) for k in schema.PEER_KEYS], F.lit(own).alias("own"), *_change(version, sign))

    events = F.when(wins & F.col("before").isNotNull(), F.array(event("before", 0, -1), event("version", 1, 1))).when(
        wins, F.array(event("version", 1, 1))).otherwise(F.array(event("version", 1, 0)))
    return compared.select(schema.ID, "arrived", "msg_id", "received_at", "version", F.inline(events))


def grade_batch(arrived: DataFrame, store: TableStore, batch_id: int) -> None:
    """Write the grades of one micro-batch, then the totals and versions that the next one starts from."""
    changes = store.stage(_group_changes(arrived, store, batch_id), "running_changes")
    grouped = changes.where("make IS NOT NULL AND model IS NOT NULL")
    totals = read_log(store, TOTALS, before=batch_id)
    if totals is not None:
        start = _newest_totals(totals).join(grouped.select(*schema.PEER_KEYS).distinct(), schema.PEER_KEYS, "left_semi")
        grouped = grouped.unionByName(start.select(
            F.lit(0).alias("arrived"), F.lit(0).alias("own"), *schema.PEER_KEYS, *[F.col(c).alias(f"by_{c}") for c in SUMS]),
            allowMissingColumns=True)
    summed = running(grouped, store, schema.PEER_KEYS, ["arrived", "msg_id", "own"], sums={c: f"by_{c}" for c in SUMS})
    averages = [base_ops.mean_from_sum(f"sum_{m}", f"n_{m}", m != "price").alias(f"avg_{m}") for m in base_ops.METRICS]
    without = changes.where("own = 1 AND (make IS NULL OR model IS NULL)").select(
        schema.ID, "msg_id", "received_at", "version",
        *[F.lit(None).cast("double" if c == "avg_price" else "long").alias(c) for c in AVERAGES])
    graded = summed.where("arrived = 1 AND own = 1").select(schema.ID, "msg_id", "received_at", "version", *averages).unionByName(without)
    flat = graded.select("msg_id", "received_at", schema.ID, "version.*", *AVERAGES)
    deal = scoring.deal_column(schema.GUARDED).alias("deal")
    write_batch_partition(flat.select("msg_id", "received_at", *schema.PUBLIC_COLUMNS, *AVERAGES, deal), store, GRADED, batch_id)
    after = grouped.groupBy(*schema.PEER_KEYS).agg(*[F.sum(f"by_{c}").alias(c) for c in SUMS])
    log_newest(after.withColumn("as_of", F.lit(batch_id).cast("long")), store, TOTALS, batch_id, _newest_totals)
    log_newest(arrived.drop("msg_id", "received_at"), store, VERSIONS, batch_id, versions.dedup_latest)


def run_grade_on_running_baseline(messages: DataFrame, store: TableStore, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Grade every accepted message against the averages of all messages up to it, itself included.

    The free-text columns are left out: they only break ties between versions
    equal in every other column.
    """
    accepted = feed.accepted_versions(feed.typed_messages(messages), keep=["msg_id", "received_at"]).drop(*schema.TEXT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        grade_batch(store.stage(batch, "running_arrived"), store, batch_id)

    writer = accepted.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(write).start()


def read_running_grades(store: TableStore) -> DataFrame:
    return store.read(GRADED).drop("batch_id")
