"""Folding a growing feed into the ads; the feed is cut from stored messages for the test."""

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from carlot import schema
from carlot.plans import incremental
from carlot.sources.tables import TableStore
from tests.compare import spark_rows


def _copy(spark, source, target, messages):
    spark.read.parquet(f"{source}/car_ads.parquet").limit(300).coalesce(1).write.mode("overwrite").parquet(f"{target}/car_ads.parquet")
    messages.coalesce(1).write.mode("overwrite").parquet(f"{target}/ad_messages.parquet")


def test_a_day_that_grows_is_graded_again(spark, data_dir, scratch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    everything = spark.read.parquet(f"{source}/ad_messages.parquet").where("received_at < '2024-03-03'")
    _copy(spark, source, target, everything.where("msg_id % 2 = 0"))
    incremental.incremental_daily_grading(spark, target, f"{scratch}/out").count()
    spark.catalog.clearCache()
    _copy(spark, source, target, everything)
    spark.catalog.refreshByPath(target)
    graded = incremental.incremental_daily_grading(spark, target, f"{scratch}/out")
    latest = incremental.upsert_latest_ads(spark, target, f"{scratch}/out")
    columns = list(schema.PUBLIC_COLUMNS)
    assert sorted(spark_rows(graded, columns), key=repr) == sorted(spark_rows(latest, columns), key=repr)


def test_an_empty_feed_leaves_the_dump(spark, data_dir, scratch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    _copy(spark, source, target, spark.read.parquet(f"{source}/ad_messages.parquet").limit(0))
    latest = incremental.upsert_latest_ads(spark, target, f"{scratch}/out")
    assert latest.count() == incremental.incremental_daily_grading(spark, target, f"{scratch}/out").count() > 0


def test_spells_end_when_the_label_changes_and_may_come_back(spark):
    runs = {"a": "GGBG", "b": "BB"}
    first = {"a": 1, "b": 3}
    history = spark.createDataFrame(
        [(ad, deal, datetime.date(2024, 3, first[ad] + i)) for ad, deals in runs.items() for i, deal in enumerate(deals)],
        "unique_id string, deal string, received_day date")
    spells = {(r.unique_id, r.deal, r.first_run.day, r.last_run.day, r.runs) for r in incremental.label_spells(history).collect()}
    assert spells == {("a", "G", 1, 2, 2), ("a", "B", 3, 3, 1), ("a", "G", 4, 4, 1), ("b", "B", 3, 4, 2)}


def test_history_counts_every_day_with_messages_and_ends_with_the_current_labels(spark, data_dir, scratch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    messages = spark.read.parquet(f"{source}/ad_messages.parquet").where("received_at < '2024-03-03'")
    # A made-up day on which nothing but an unreadable message arrives.
    refused = messages.limit(1).withColumn("payload", F.lit("not json")).withColumn(
        "received_at", F.lit("2024-03-05 10:00:00").cast(messages.schema["received_at"].dataType))
    days = messages.select(F.to_date("received_at")).distinct().count() + 1
    _copy(spark, source, target, messages.unionByName(refused))
    history = incremental.grade_history(spark, target, f"{scratch}/out")
    graded = incremental.incremental_daily_grading(spark, target, f"{scratch}/out")
    last = history.where("last_run = date '2024-03-05'")
    assert sorted(map(tuple, last.select("unique_id", "deal").collect())) == sorted(
        map(tuple, graded.select("unique_id", "deal").collect()))
    assert history.groupBy("unique_id").agg(F.sum("runs").alias("runs")).agg(F.max("runs")).first()[0] == days


def test_jobs_at_the_same_time_leave_each_other_alone(spark, data_dir, scratch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    _copy(spark, source, target, spark.read.parquet(f"{source}/ad_messages.parquet").where("received_at < '2024-03-04'"))
    jobs = [incremental.incremental_daily_grading, incremental.grade_history, incremental.upsert_latest_ads] * 2

    def rows(job, out):
        return sorted(spark_rows(job(spark, target, f"{scratch}/{out}")), key=repr)

    with ThreadPoolExecutor(len(jobs)) as pool:
        together = list(pool.map(lambda job: rows(job, "together"), jobs))
    assert together == [rows(job, "alone") for job in jobs]


def test_a_new_day_reads_only_its_own_messages(spark, data_dir, scratch, monkeypatch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    everything = spark.read.parquet(f"{source}/ad_messages.parquet")
    read, arrived = [], incremental._arrived
    monkeypatch.setattr(incremental, "_arrived", lambda s, d, first, last: read.append((first.day, last.day)) or arrived(s, d, first, last))
    _copy(spark, source, target, everything.where("received_at < '2024-03-03'"))
    for job in (incremental.incremental_daily_grading, incremental.upsert_latest_ads):
        job(spark, target, f"{scratch}/out")
    assert read == [(1, 1), (2, 2), (1, 2)]
    read.clear()
    # Only the feed grows, so the dump's files stay as they are.
    everything.where("received_at < '2024-03-04'").coalesce(1).write.mode("overwrite").parquet(f"{target}/ad_messages.parquet")
    spark.catalog.refreshByPath(target)
    graded = incremental.incremental_daily_grading(spark, target, f"{scratch}/out")
    latest = incremental.upsert_latest_ads(spark, target, f"{scratch}/out")
    assert read == [(3, 3), (3, 3)]
    columns = list(schema.PUBLIC_COLUMNS)
    assert sorted(spark_rows(graded, columns), key=repr) == sorted(spark_rows(latest, columns), key=repr)


def test_merging_the_same_feed_again_changes_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    once = sorted(spark_rows(incremental.upsert_latest_ads(spark, source, scratch)), key=repr)
    assert sorted(spark_rows(incremental.upsert_latest_ads(spark, source, scratch)), key=repr) == once


def test_each_version_counts_until_a_newer_one_arrives(spark):
    rows = {"a": [(None, 5), (1, 4), (2, 7), (3, 7), (4, 9)], "b": [(3, None), (4, 2)], "c": [(None, 1)]}
    versions = [(ad, value, day and datetime.date(2024, 3, day)) for ad, found in rows.items() for day, value in found]
    seen = spark.createDataFrame(versions, "unique_id string, mileage int, day date")
    merged = incremental.versions_by_day(seen.where("day IS NULL").drop("day"), seen.where("day IS NOT NULL"))
    found = {(r.unique_id, r.mileage, r.since and r.since.day, r.until and r.until.day) for r in merged.collect()}
    assert found == {("a", 5, None, 2), ("a", 7, 2, 4), ("a", 9, 4, None), ("b", None, 3, 4), ("b", 2, 4, None), ("c", 1, None, None)}


def test_all_ads_are_merged_once_not_every_day(spark, data_dir, scratch, monkeypatch):
    source, target = f"{data_dir}/sf0.001", f"{scratch}/in"
    _copy(spark, source, target, spark.read.parquet(f"{source}/ad_messages.parquet").where("received_at < '2024-03-04'"))
    ads, staged, stage = spark.read.parquet(f"{target}/car_ads.parquet").select("unique_id").distinct().count(), [], TableStore.stage

    def counted(store, df, label):
        written = stage(store, df, label)
        staged.append(written.count() if schema.ID in df.columns else 0)
        return written

    monkeypatch.setattr(TableStore, "stage", counted)
    incremental.incremental_daily_grading(spark, target, f"{scratch}/out")
    assert len([rows for rows in staged if rows >= ads]) == 1


def test_spells_are_found_without_grouping_every_run_again(spark):
    history = spark.range(3).selectExpr("'a' AS unique_id", "'Good' AS deal", "date_add(date '2024-03-01', int(id)) AS received_day")
    spells = incremental.label_spells(history)
    assert "Aggregate" not in spells._jdf.queryExecution().executedPlan().toString()
    assert [(r.first_run.day, r.last_run.day, r.runs) for r in spells.collect()] == [(1, 3, 3)]
