"""What jobs store beside the rows they return: rows set aside, audits, exports and table layout."""

import datetime

import pytest

from carlot import schema
from carlot.operators import versions
from carlot.plans import batch, dump, exports, feed, tables

DAY = datetime.date(2024, 1, 2)


@pytest.fixture()
def ads(spark, scratch):
    """A made-up dump: one ad in two versions, one ad alone, and two rows without an id."""
    rows = [("a", DAY, 9000.0), ("a", datetime.date(2023, 1, 1), 9500.0), ("b", DAY, 100.0), (None, DAY, 1.0), (" ", DAY, 2.0)]
    full = [tuple({"unique_id": i, "date": d, "price": p}.get(c) for c in schema.AD_COLUMNS) for i, d, p in rows]
    spark.createDataFrame(full, schema.AD_SCHEMA).write.parquet(f"{scratch}/in/car_ads.parquet")
    return f"{scratch}/in"


def test_rows_without_an_id_are_set_aside(spark, ads, scratch):
    assert dump.require_ad_id(spark, ads, f"{scratch}/out").count() == 3
    store = batch.store_for(spark, ads, f"{scratch}/out")
    batch.dedup_latest_ads(spark, ads, f"{scratch}/out")
    assert sorted(r["price"] for r in store.read("ads_refused").collect()) == [1.0, 2.0]


def test_refused_messages_are_set_aside_with_their_reason(spark, scratch):
    # Made-up messages.
    payloads = ['{"uniqueId":"a","price":5}', "oops", '{"price":5}', '{"uniqueId":"b","year":"old"}']
    rows = [(i, 0, i, datetime.datetime(2024, 1, 1), "k", p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "msg_id long, feed_partition int, feed_offset long, received_at timestamp, msg_key string, "
                          "payload string").write.parquet(f"{scratch}/in/ad_messages.parquet")
    loaded = feed.load_ads_typed(spark, f"{scratch}/in", f"{scratch}/out")
    refused = batch.store_for(spark, f"{scratch}/in", f"{scratch}/out").read("feed_quarantine")
    assert [r["unique_id"] for r in loaded.collect()] == ["a"]
    assert {(r["payload"], r["reason"]) for r in refused.collect()} == set(
        zip(payloads[1:], ["malformed", "missing_id", "bad_value"]))


def test_export_lines_that_do_not_fit_are_set_aside(spark, scratch):
    good, short, bad = "c,x,,m,1,o,2.5,r,a,2001,4,f,t,m,red,Good", "a,b", "c,x,,m,many,o,2.5,r,a,2001,4,f,t,m,red,Good"
    spark.createDataFrame(list(enumerate([good, short, bad])), "line_id long, line string").write.parquet(
        f"{scratch}/in/export_lines.parquet")
    store = batch.store_for(spark, f"{scratch}/in", f"{scratch}/out")
    assert exports.read_export_csv(spark, f"{scratch}/in", f"{scratch}/out").count() == 2
    assert [tuple(r) for r in store.read("export_bad_lines").collect()] == [(1, short, 2)]
    assert [r["line_id"] for r in exports.export_csv_to_json(spark, f"{scratch}/in", f"{scratch}/out").collect()] == [0]
    assert {(r["line"], r["reason"]) for r in store.read("export_quarantine").collect()} == {
        (short, "field_count"), (bad, "bad_number")}


def test_nightly_rerun_replaces_its_outputs(spark, ads, scratch):
    store = batch.store_for(spark, ads, f"{scratch}/out")
    for _ in range(2):
        assert tables.nightly_grading_run(spark, ads, f"{scratch}/out").count() == 2
        assert spark.read.text(store.path("nightly/exports/insights_csv")).count() == 2
        assert {r["stage"]: r["rows"] for r in store.read("nightly/duplicate_audit").collect()} == {"raw": 3, "dedup": 2}


def test_nightly_run_stops_when_an_id_is_left_twice(spark, ads, scratch, monkeypatch):
    monkeypatch.setattr(versions, "dedup_latest", lambda df: df)
    with pytest.raises(tables.AuditFailed):
        tables.nightly_grading_run(spark, ads, f"{scratch}/out")
    assert not batch.store_for(spark, ads, f"{scratch}/out").exists("nightly/insights")


def test_clustered_table_is_bucketed_sorted_and_measured(spark, ads, scratch):
    tables.write_clustered_ads(spark, ads, f"{scratch}/out", buckets=3)
    name = tables._table_name(batch.store_for(spark, ads, f"{scratch}/out"), "ads_clustered")
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    assert about["Num Buckets"] == "3" and about["Bucket Columns"] == "[`unique_id`]"
    assert about["Sort Columns"] == "[`unique_id`, `date`]" and "2 rows" in about["Statistics"]
