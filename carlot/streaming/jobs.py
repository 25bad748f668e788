"""Streaming jobs over the ad feed: ingest, deduplicate, grade, serve, publish, alert, aggregate.

Each ``*_stream`` function turns a message stream into the job's result
stream; each ``run_*`` function starts it with a checkpoint and an idempotent
sink and returns the ``StreamingQuery``. ``read_*`` functions read what a job
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import scoring, versions
from carlot.sources import feed
from carlot.sources.tables import TableStore
from carlot.streaming import state
from carlot.streaming.sinks import log_newest, read_log, write_batch_partition

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

GRADED_COLUMNS = ["msg_id", "received_at", *schema.PUBLIC_COLUMNS, "deal"]
ALERT_LABELS = ("Good", "Interesting")


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None, foreach=None, sink_path: str | None = None,
           fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format(fmt).outputMode("append").start(sink_path)


# ---------------------------------------------------------------------------
# Typed ingest


def ingest_stream(messages: DataFrame) -> DataFrame:
    """Messages with typed, cleaned ad columns and a refusal ``reason`` (stateless)."""
    return feed.typed_messages(messages)


def run_ingest(messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append accepted messages to the raw versions table and refused ones to the quarantine table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_partition(feed.accepted_versions(batch), store, "stream/raw_versions", batch_id)
        write_batch_partition(feed.rejected_messages(batch), store, "stream/quarantine", batch_id)
        batch.unpersist()

    return _start(ingest_stream(messages), checkpoint, trigger, foreach=write)


def read_ingested(store: TableStore) -> DataFrame:
    return store.read("stream/raw_versions").drop("batch_id")


# ---------------------------------------------------------------------------
# Redeliveries


def dedup_redeliveries_stream(messages: DataFrame) -> DataFrame:
    """The first delivery of every distinct (key, payload) message; later copies never pass.

    Messages are keyed by their key and the SHA-256 of the payload, so the
    state holds a few dozen bytes per distinct message, not the payload.
    """
    keyed = messages.withColumn("_payload_sha", F.sha2(F.col("payload"), 256))
    return state.first_per_key(keyed, ["msg_key", "_payload_sha"], "msg_id", MESSAGE_SCHEMA.fieldNames())


def run_dedup_redeliveries(messages: DataFrame, store: TableStore, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return _start(dedup_redeliveries_stream(messages), checkpoint, trigger,
                  sink_path=store.path("stream/unique_messages"))


def read_unique_messages(store: TableStore) -> DataFrame:
    return store.spark.read.schema(MESSAGE_SCHEMA).parquet(store.path("stream/unique_messages"))


# ---------------------------------------------------------------------------
# Grading on arrival


def grade_stream(messages: DataFrame, baseline: DataFrame, rules: schema.GradingRules = schema.GUARDED) -> DataFrame:
    """Accepted messages graded against a stored baseline (a stream-static join).

    The baseline is fixed for the life of the query; arriving ads do not move it.
    """
    accepted = feed.accepted_versions(feed.typed_messages(messages), keep=["msg_id", "received_at"])
    attached = base_ops.attach_baseline(accepted, baseline)
    return attached.select("msg_id", "received_at", *schema.PUBLIC_COLUMNS,
                           scoring.deal_column(rules).alias("deal"))


def run_grade_on_arrival(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(grade_stream(messages, baseline), checkpoint, trigger, sink_path=store.path("stream/graded"))


def read_graded(store: TableStore, template: DataFrame) -> DataFrame:
    return store.spark.read.schema(template.schema).parquet(store.path("stream/graded"))


# ---------------------------------------------------------------------------
# Publishing


def publish_stream(graded: DataFrame) -> DataFrame:
    """One keyed JSON message per graded ad: key is the ad id, value its insight without null members."""
    value = F.to_json(F.struct(*schema.INSIGHT_COLUMNS))
    return graded.select("msg_id", F.col(schema.ID).alias("key"), value.alias("value"))


def run_publish(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Write outbound messages as JSON Lines files (a topic connector would take the same frame)."""
    return _start(publish_stream(grade_stream(messages, baseline)), checkpoint, trigger,
                  sink_path=store.path("stream/outbound"), fmt="json")


def read_published(store: TableStore) -> DataFrame:
    return store.spark.read.schema("msg_id bigint, key string, value string").json(store.path("stream/outbound"))


# ---------------------------------------------------------------------------
# Alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("deal", T.StringType()),
    T.StructField("first_msg_id", T.LongType()),
    T.StructField("alert_at", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


def alerts_stream(graded: DataFrame, labels: tuple[str, ...] = ALERT_LABELS) -> DataFrame:
    """The first graded message of every (ad, label) pair among the alert labels, once for ever."""
    candidates = graded.where(F.col("deal").isin(*labels)).select(
        schema.ID, "deal", F.col("msg_id").alias("first_msg_id"), F.col("received_at").alias("alert_at"),
        "price", "date",
    )
    return state.first_per_key(candidates, [schema.ID, "deal"], "first_msg_id", ALERT_SCHEMA.fieldNames())


def run_alerts(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    return _start(alerts_stream(grade_stream(messages, baseline)), checkpoint, trigger,
                  sink_path=store.path("stream/alert_outbox"))


def read_alerts(store: TableStore) -> DataFrame:
    return store.spark.read.schema(ALERT_SCHEMA).parquet(store.path("stream/alert_outbox"))


# ---------------------------------------------------------------------------
# Newest insight per ad: serving table and label counts


def newest_insights(graded: DataFrame) -> DataFrame:
    """The newest graded insight per ad: latest date, a null date losing, ties to the larger msg_id."""
    order = ["date", "msg_id"]
    rest = [c for c in graded.columns if c not in (schema.ID, *order)]
    best = graded.groupBy(schema.ID).agg(F.max(F.struct(*order, *rest)).alias("best"))
    return best.select(*[F.col(c) if c == schema.ID else F.col(f"best.{c}") for c in graded.columns])


def _run_insight_log(messages: DataFrame, baseline: DataFrame, store: TableStore, table: str, columns: list[str],
                     checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        log_newest(batch.select(*columns), store, table, batch_id, newest_insights)

    return _start(grade_stream(messages, baseline), checkpoint, trigger, foreach=write)


def run_latest_insights(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Log each micro-batch's newest insight per ad; reading the log gives the newest of all."""
    return _run_insight_log(messages, baseline, store, "stream/insight_log", GRADED_COLUMNS, checkpoint, trigger)


def read_latest_insights(store: TableStore) -> DataFrame:
    return newest_insights(read_log(store, "stream/insight_log").select(*GRADED_COLUMNS))


def run_label_counts(messages: DataFrame, baseline: DataFrame, store: TableStore, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Log the label of each micro-batch's newest insight per ad, from which the live counts follow."""
    return _run_insight_log(messages, baseline, store, "stream/label_log", [schema.ID, "date", "msg_id", "deal"], checkpoint, trigger)


def read_label_counts(store: TableStore) -> DataFrame:
    labels = store.spark.createDataFrame([(label,) for label in schema.LABELS], "deal string")
    log = read_log(store, "stream/label_log")
    if log is None:
        return labels.select("deal", F.lit(0).cast("bigint").alias("ads"))
    newest = newest_insights(log)
    totals = newest.groupBy("deal").agg(F.count("*").alias("ads"))
    return labels.join(F.broadcast(totals), "deal", "left").select("deal", F.coalesce("ads", F.lit(0)).cast("bigint").alias("ads"))


# ---------------------------------------------------------------------------
# Running baseline over the newest feed version of each ad


def run_running_baseline(messages: DataFrame, store: TableStore, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Log each micro-batch's newest version per ad, from which the running averages follow.

    The free-text columns are left out: they only break ties between versions
    equal in every other column.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        log_newest(batch, store, "stream/version_log", batch_id, versions.dedup_latest)

    accepted = feed.accepted_versions(feed.typed_messages(messages)).drop("msg_id", *schema.TEXT_COLUMNS)
    return _start(accepted, checkpoint, trigger, foreach=write)


def read_running_baseline(store: TableStore) -> DataFrame:
    newest = versions.dedup_latest(read_log(store, "stream/version_log"))
    return base_ops.peer_baseline(newest).select(*schema.PEER_KEYS, "ads", "avg_mileage", "avg_price", "avg_year")


# ---------------------------------------------------------------------------
# Late versions


LATE_MESSAGES, NEWEST_DATES = "stream/late_messages", "stream/late_messages_newest_dates"


def run_late_versions(messages: DataFrame, store: TableStore, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write accepted messages whose ad date is older than a date already received for the same ad.

    The newest date per ad of each micro-batch is logged for the batches after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = store.stage(batch, "late_arrived")
        known = read_log(store, NEWEST_DATES, before=batch_id)
        write_batch_partition(state.late_versions(arrived, known, store), store, LATE_MESSAGES, batch_id)
        log_newest(arrived.select(schema.ID, "date"), store, NEWEST_DATES, batch_id, state.newest_dates)

    accepted = feed.accepted_versions(feed.typed_messages(messages), keep=["msg_id", "received_at"])
    return _start(accepted.select("msg_id", schema.ID, "received_at", "date"), checkpoint, trigger, foreach=write)


def read_late_versions(store: TableStore) -> DataFrame:
    return store.spark.read.schema(
        "msg_id bigint, unique_id string, received_at timestamp, date date, newest_before date, batch_id bigint"
    ).parquet(store.path(LATE_MESSAGES)).drop("batch_id")
