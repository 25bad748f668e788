"""Folding feed versions into the deduplicated ads, once or day by day.

What a run has finished is stored under a key that stands for its input: the
files of the dump, and which messages each day of the feed has. A later run with
more days starts from the last day whose input is unchanged and reads only the
messages after it. Every run writes to folders of its own that count once they
are complete, so runs at the same time, or one that stops half-way, do no harm.
"""

from __future__ import annotations

import datetime
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import versions
from carlot.plans.batch import (
    GRADED_ADS_GUARDED_SQL, LATEST_ADS_SQL, LEAN_COLUMNS, grade_latest, latest_ads, store_for,
)
from carlot.plans.feed import ACCEPTED_VERSIONS_SQL
from carlot.sources import feed
from carlot.sources.tables import TableStore, files_digest, read_table, spread

RECEIVED_DAY = "date_from_unix_date(CAST(floor(unix_micros(received_at) / 86400000000) AS INT))"


def feed_days(spark: SparkSession, source_dir: str) -> tuple[str, list[tuple[datetime.date, str]]]:
    """A key for the dump, and every UTC day that has messages with a key for the dump and the feed up to it.

    Messages never change once they have an id, so only ids and arrival times are read.
    """
    start = files_digest(spark, f"{source_dir.rstrip('/')}/car_ads.parquet")[:32]
    messages = read_table(spark, source_dir, "ad_messages").select("msg_id", F.expr(RECEIVED_DAY).alias("day"))
    contents = messages.groupBy("day").agg(F.count("*"), F.sum(F.xxhash64("msg_id").cast("decimal(38,0)")))
    key, days = start, []
    for day, rows, digest in sorted(map(tuple, contents.collect())):
        key = hashlib.sha256(f"{key}:{day}:{rows}:{digest}".encode()).hexdigest()[:32]
        days.append((day, key))
    return start, days


def _arrived(spark: SparkSession, source_dir: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Accepted ad versions of the messages received from ``first`` to the end of ``last``."""
    moment = "timestamp_seconds({} * 86400L)"
    days = [(d - datetime.date(1970, 1, 1)).days for d in (first, last)]
    received = F.col("received_at")
    messages = read_table(spark, source_dir, "ad_messages").where(
        (received >= F.expr(moment.format(days[0]))) & (received < F.expr(moment.format(days[1] + 1))))
    return feed.accepted_versions(feed.typed_messages(spread(messages)), keep=[])


def upsert_latest_ads(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The newest version of every ad across the dump and every accepted feed version.

    The deduplicated dump is stored once and never rewritten. Beside it stand the
    newest feed versions that are new or newer than the dump's; a run adds those
    of the days after the last one stored.
    """
    store = store_for(spark, source_dir, output_root)
    start, days = feed_days(spark, source_dir)
    dump = store.write_once(f"ads_current/dump/{start}", lambda: latest_ads(spark, source_dir)[0])
    if not days:
        return dump
    known = [i for i, (_, key) in enumerate(days) if store.finished(f"ads_current/changes/{key}")]
    changes = spark.read.parquet(store.finished(f"ads_current/changes/{days[known[-1]][1]}")) if known else None
    if not known or known[-1] + 1 < len(days):
        following = days[known[-1] + 1 if known else 0][0]

        def merged(before: DataFrame | None = changes) -> DataFrame:
            arrived = _changes(dump, _arrived(spark, source_dir, following, days[-1][0]))
            return arrived if before is None else versions.dedup_latest(before.unionByName(arrived))

        changes = store.write_once(f"ads_current/changes/{days[-1][1]}", merged)
    return dump.join(changes.select(schema.ID), schema.ID, "left_anti").select(*schema.AD_COLUMNS).unionByName(
        changes.select(*schema.AD_COLUMNS))


def _changes(dump: DataFrame, arrived: DataFrame) -> DataFrame:
    """The newest arrived version of every ad that is new or newer than the dump's."""
    order = versions.version_order_columns(dump)
    stored = dump.select(schema.ID, F.struct(*order).alias("_stored"))
    newest = versions.dedup_latest(arrived).join(stored, schema.ID, "left")
    return newest.where(F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))).select(*schema.AD_COLUMNS)


def versions_by_day(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every version that is an ad's newest at the end of some day, with the days on which it is.

    ``before`` has the ads as they stood before the first day, ``arrived`` the
    versions received since, with their ``day``. A version counts from the day
    ``since`` (null: from before the first) until the day ``until``, on which a
    newer one replaces it (null: never). All days are merged in one shuffle.
    """
    order = versions.version_order_columns(before)
    rows = before.withColumn("day", F.lit(None).cast("date")).unionByName(arrived).select(
        schema.ID, "day", F.struct(*order).alias("version"))
    by_day = Window.partitionBy(schema.ID).orderBy("day")
    earlier = F.max("version").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    newer = rows.withColumn("earlier", earlier).where("earlier IS NULL OR version > earlier")
    return newer.select(schema.ID, "version.*", F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"))


def _grade_days(spark: SparkSession, source_dir: str, store: TableStore) -> list[str]:
    """Grade all ads after every day of the feed; returns the names of the days' tables.

    The insights hold every column that decides which version is newest, texts
    aside, so the messages of the days that follow are merged into those of the
    last day stored. Without any day, the ads of the dump are graded.
    """
    start, days = feed_days(spark, source_dir)

    def graded(ads: DataFrame, day: datetime.date | None, stored: bool) -> DataFrame:
        insights = grade_latest(ads, schema.GUARDED, store, "daily", stored)
        return insights.withColumn("received_day", F.lit(day).cast("date"))

    if not days:
        store.write_once(f"daily/{start}", lambda: graded(latest_ads(spark, source_dir, LEAN_COLUMNS)[0], None, stored=False))
        return [f"daily/{start}"]
    done = [store.finished(f"daily/{key}") for _, key in days]
    if None in done:
        first = done.index(None)
        before = spark.read.parquet(done[first - 1]) if first else latest_ads(spark, source_dir, LEAN_COLUMNS)[0]
        arrived = [_newest_of_day(spark, source_dir, store, day) for day, _ in days[first:]]
        merged = store.stage(
            versions_by_day(before.select(*LEAN_COLUMNS), functools.reduce(DataFrame.unionByName, arrived)), "daily_versions")
        for day, key in days[first:]:
            current = merged.where((F.col("since").isNull() | (F.col("since") <= F.lit(day)))
                                   & (F.col("until").isNull() | (F.col("until") > F.lit(day)))).select(*LEAN_COLUMNS)
            store.write_once(f"daily/{key}", lambda: graded(current, day, stored=True))
    return [f"daily/{key}" for _, key in days]


def _newest_of_day(spark: SparkSession, source_dir: str, store: TableStore, day: datetime.date) -> DataFrame:
    """The newest version of every ad among a day's messages, with the ``day``."""
    newest = versions.dedup_latest(_arrived(spark, source_dir, day, day).select(*LEAN_COLUMNS))
    return store.stage(newest.withColumn("day", F.lit(day)), "daily_arrived")


def incremental_daily_grading(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Fold the feed into the ads one UTC day at a time, regrading everything after each day.

    Days whose insights are stored are not graded again, unless the dump or the
    feed up to them has changed. Returns the insights after the last day.
    """
    store = store_for(spark, source_dir, output_root)
    return spark.read.parquet(store.finished(_grade_days(spark, source_dir, store)[-1])).drop("received_day")


def label_spells(history: DataFrame) -> DataFrame:
    """Per ad and unbroken series of runs with one label: the label, its first and last run, and how many.

    ``history`` has ``unique_id``, ``deal`` and ``received_day`` of every ad in every run since its first.
    """
    by_run = Window.partitionBy(schema.ID).orderBy("received_day")
    all_runs = by_run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = history.select(
        schema.ID, "deal", "received_day", F.row_number().over(by_run).alias("run"), F.lag("deal").over(by_run).alias("deal_before"),
        F.lag("received_day").over(by_run).alias("day_before"), F.max("received_day").over(all_runs).alias("last_day"),
        F.count("*").over(all_runs).alias("all_runs"))
    # Only the first run of each spell goes on; the spell ends just before the next one's.
    starts = placed.where((F.col("run") == 1) | ~F.col("deal").eqNullSafe(F.col("deal_before")))
    return starts.select(
        schema.ID, "deal", F.col("received_day").alias("first_run"),
        F.coalesce(F.lead("day_before").over(by_run), "last_day").alias("last_run"),
        (F.coalesce(F.lead("run").over(by_run), F.col("all_runs") + 1) - F.col("run")).alias("runs"))


def grade_history(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """How long each ad kept its labels over the daily gradings, which are brought up to date first."""
    store = store_for(spark, source_dir, output_root)
    history = spark.read.parquet(*[store.finished(day) for day in _grade_days(spark, source_dir, store)])
    return label_spells(history.where("received_day IS NOT NULL").select(schema.ID, "deal", "received_day"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views ``car_ads`` and ``ad_messages``).

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS)

UPSERTED_ADS_SQL = f"""
SELECT {", ".join(schema.AD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY date DESC NULLS LAST, {_ORDER}) AS rn
  FROM (
    SELECT {", ".join(schema.AD_COLUMNS)} FROM ({LATEST_ADS_SQL})
    UNION ALL
    SELECT {", ".join(schema.AD_COLUMNS)} FROM ({ACCEPTED_VERSIONS_SQL})
  )
) WHERE rn = 1
"""

INCREMENTAL_INSIGHTS_SQL = GRADED_ADS_GUARDED_SQL.replace(LATEST_ADS_SQL, UPSERTED_ADS_SQL)
