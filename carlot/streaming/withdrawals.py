"""Withdraw a deal alert once its ad has been silent for seven days.

Time is the feed's own: a message's time is the latest arrival up to it, so a
silence ends by what the feed shows, not by when a job happens to run. That needs
the order of all messages, which a stateful operator working key by key doesn't
see. So each micro-batch puts its messages in order, and what later ones need is
kept in logs: the latest time, and the last message of every ad with an alert.
Times are microseconds, so seven days are the same length in every time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import scoring
from carlot.operators.running import running
from carlot.sources import feed
from carlot.sources.tables import TableStore
from carlot.streaming.jobs import ALERT_LABELS
from carlot.streaming.sinks import log_newest, read_log, write_batch_partition

SILENCE = 7 * 24 * 3600 * 1_000_000
OUTBOX = "stream/withdrawals"
CLOCK, WATCHED = f"{OUTBOX}_clock", f"{OUTBOX}_watched"
ALERT = [schema.ID, "deal"]
LAST = "struct<msg_id: bigint, at: bigint>"


def _latest(times: DataFrame) -> DataFrame:
    return times.agg(F.max("at").alias("at"))


def _newest_state(watched: DataFrame) -> DataFrame:
    best = watched.groupBy(*ALERT).agg(F.max(F.struct("as_of", "first_msg_id", "last", "withdrawn")).alias("best"))
    return best.select(*ALERT, "best.*")


def _timed(arrived: DataFrame, store: TableStore, batch_id: int) -> DataFrame:
    """The messages with their time ``at``, going on from the latest time of earlier batches."""
    clock = read_log(store, CLOCK, before=batch_id)
    start = _latest(clock).first().at if clock is not None else None
    rows = arrived.withColumns({"feed": F.lit(0), "received": F.unix_micros("received_at")})
    placed = running(rows, store, ["feed"], ["msg_id"], newest={"before": "received"})
    return placed.withColumn("at", F.greatest("received", "before", F.lit(start).cast("long"))).drop("feed", "received", "before")


def _silences(messages: DataFrame, store: TableStore, now: int) -> DataFrame:
    """The last message before each silence of seven days or more, also of those still running."""
    rows = messages.withColumn("last", F.struct("msg_id", "at"))
    ended = running(rows, store, [schema.ID], ["msg_id"], newest={"previous": "last"}).where(F.col("at") - F.col("previous.at") >= SILENCE)
    running_still = rows.groupBy(schema.ID).agg(F.max("last").alias("silent")).where(F.lit(now) - F.col("silent.at") >= SILENCE)
    return ended.select(schema.ID, F.col("previous").alias("silent")).unionByName(running_still)


def withdraw_batch(arrived: DataFrame, baseline: DataFrame, store: TableStore, batch_id: int) -> None:
    """Write the withdrawals that one micro-batch brings about, then what the next one starts from.

    A batch that is repeated after a failure starts from the same logs and
    replaces what it wrote before.
    """
    timed = store.stage(_timed(arrived, store, batch_id), "withdrawals_timed")
    now = _latest(timed).first().at
    if now is None:
        return
    accepted = timed.where(F.col(schema.ID).isNotNull())
    graded = base_ops.attach_baseline(accepted, baseline).withColumn("deal", scoring.deal_column(schema.GUARDED))
    watched = graded.where(F.col("deal").isin(*ALERT_LABELS)).groupBy(*ALERT).agg(F.min("msg_id").alias("first_msg_id")).withColumn(
        "last", F.lit(None).cast(LAST))
    known = read_log(store, WATCHED, before=batch_id)
    if known is not None:
        state = store.stage(_newest_state(known), "withdrawals_known")
        still_open = state.where("NOT withdrawn").select(*watched.columns)
        watched = watched.join(state, ALERT, "left_anti").unionByName(still_open)
    watched = store.stage(watched, "withdrawals_watched")
    # All open alerts of an ad know the same last message.
    messages = store.stage(
        accepted.select(schema.ID, "msg_id", "at").join(watched.select(schema.ID).distinct(), schema.ID, "left_semi")
        .unionByName(watched.where("last IS NOT NULL").select(schema.ID, "last.msg_id", "last.at").distinct()), "withdrawals_messages")
    silent = watched.join(_silences(messages, store, now), schema.ID).where("silent.msg_id >= first_msg_id").groupBy(*ALERT).agg(
        F.min("silent").alias("silent"))
    newest = messages.groupBy(schema.ID).agg(F.max(F.struct("msg_id", "at")).alias("newest"))
    after = store.stage(watched.join(newest, schema.ID).join(silent, ALERT, "left"), "withdrawals_after")
    withdrawn = after.where("silent IS NOT NULL").select(
        *ALERT, "first_msg_id", F.col("silent.msg_id").alias("last_msg_id"), F.timestamp_micros(F.col("silent.at") + SILENCE).alias("withdrawn_at"))
    write_batch_partition(withdrawn, store, OUTBOX, batch_id)
    changed = after.where("silent IS NOT NULL OR last IS NULL OR newest.msg_id > last.msg_id").select(
        *ALERT, F.lit(batch_id).cast("long").alias("as_of"), "first_msg_id", F.col("newest").alias("last"), F.col("silent").isNotNull().alias("withdrawn"))
    log_newest(changed, store, WATCHED, batch_id, _newest_state)
    log_newest(timed, store, CLOCK, batch_id, _latest)


def run_withdrawals(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a withdrawal to the outbox, once per alert, when its ad has been silent for seven days.

    Refused messages only move the time on; they carry no ad id here.
    """
    needed = [schema.ID, *schema.PEER_KEYS, *base_ops.METRICS]
    typed = feed.typed_messages(messages).select(
        "msg_id", "received_at", *[F.when(F.col("reason").isNull(), F.col(f"_{c}")).alias(c) for c in needed])

    def write(batch: DataFrame, batch_id: int) -> None:
        withdraw_batch(store.stage(batch, "withdrawals_arrived"), baseline, store, batch_id)

    writer = typed.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(write).start()


def read_withdrawals(store: TableStore) -> DataFrame:
    columns = "unique_id string, deal string, first_msg_id bigint, last_msg_id bigint, withdrawn_at timestamp"
    return store.spark.read.schema(columns + ", batch_id bigint").parquet(store.path(OUTBOX)).drop("batch_id")
