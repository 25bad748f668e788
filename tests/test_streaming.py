"""Streaming jobs over a small invented feed, delivered as several files, with a restart.

All messages are made up for the test: two redeliveries, a late version, a
version that moves an ad to another peer group, and a broken payload.
"""

import datetime
import json

import pytest

from carlot.sources.tables import TableStore
from carlot.streaming import jobs

T0 = datetime.datetime(2024, 3, 1, 8, 0, 0)


def msg(i, payload, key=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (i, i % 3, i, T0 + datetime.timedelta(minutes=i), key, text)


def ad(uid, date, make="Seat", model="Leon", mileage=100000, price=9000.0, year=2015):
    return {"uniqueId": uid, "date": date, "make": make, "model": model, "mileage": mileage,
            "price": price, "year": year, "country": "es"}


FILES = [
    [msg(1, ad("a", "2024-03-01"), "a"), msg(2, ad("b", "2024-03-02", mileage=10000, price=1000.0, year=2023), "b")],
    [msg(3, ad("a", "2024-03-05", make="Opel", model="Astra"), "a"), msg(4, ad("b", "2024-03-02", mileage=10000, price=1000.0, year=2023), "b"),
     msg(5, '{"uniqueId":"c","make":', "c")],
    [msg(6, ad("a", "2024-03-02"), "a"), msg(7, ad("c", None, mileage=0, price=0.0), "c"),
     msg(8, ad("a", "2024-03-01"), "a")],
]


@pytest.fixture()
def setup(spark, scratch):
    landing = f"{scratch}/landing"
    for rows in FILES:
        spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    store = TableStore(spark, f"{scratch}/out", "feedtest")
    baseline = spark.createDataFrame(
        [("Seat", "Leon", 160000, 8000.0, 2014)],
        "make string, model string, avg_mileage bigint, avg_price double, avg_year bigint",
    )

    def stream():
        return spark.readStream.schema(jobs.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)

    return store, stream, baseline, f"{scratch}/checkpoints"


def drain(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_ingest_and_restart(setup):
    store, stream, _, ck = setup
    q = drain(jobs.run_ingest(stream(), store, f"{ck}/ingest", {"availableNow": True}))
    assert q.lastProgress is not None
    first = sorted(r["msg_id"] for r in jobs.read_ingested(store).collect())
    assert first == [1, 2, 3, 4, 6, 7, 8]
    assert [r["reason"] for r in store.read("stream/quarantine").collect()] == ["malformed"]
    drain(jobs.run_ingest(stream(), store, f"{ck}/ingest", {"availableNow": True}))
    assert sorted(r["msg_id"] for r in jobs.read_ingested(store).collect()) == first


def test_redeliveries_keep_first(setup):
    store, stream, _, ck = setup
    drain(jobs.run_dedup_redeliveries(stream(), store, f"{ck}/dedup", {"availableNow": True}))
    got = sorted(r["msg_id"] for r in jobs.read_unique_messages(store).collect())
    assert got == [1, 2, 3, 5, 6, 7]


def test_a_key_that_fills_a_batch_passes_once(spark, scratch):
    rows = [(7000 - i, 0, None, None, None, "" if i % 100 else f"other {i}") for i in range(7000)] + [(9000, None, None, T0, "k", None)] * 2
    spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).repartition(3).write.parquet(f"{scratch}/in")
    store = TableStore(spark, f"{scratch}/out", "hot")
    stream = spark.readStream.schema(jobs.MESSAGE_SCHEMA).parquet(f"{scratch}/in")
    drain(jobs.run_dedup_redeliveries(stream, store, f"{scratch}/checkpoint", {"availableNow": True}))
    found = [tuple(r) for r in jobs.read_unique_messages(store).collect()]
    assert len(found) == 72
    assert {r[0] for r in found if r[5] == ""} == {1} and (9000, None, None, T0, "k", None) in found


def test_late_versions(setup):
    store, stream, _, ck = setup
    drain(jobs.run_late_versions(stream(), store, f"{ck}/late", {"availableNow": True}))
    got = sorted((r["msg_id"], r["newest_before"]) for r in jobs.read_late_versions(store).collect())
    assert got == [(6, datetime.date(2024, 3, 5)), (8, datetime.date(2024, 3, 5))]


def test_redeliveries_are_remembered_without_a_python_call_per_key(setup):
    store, stream, _, ck = setup
    query = drain(jobs.run_dedup_redeliveries(stream(), store, f"{ck}/dedup", {"availableNow": True}))
    assert [op.operatorName for op in query.lastProgress.stateOperators] == ["dedupe"]


def test_late_versions_within_and_across_batches_without_state_per_ad(spark, scratch):
    # Made-up messages: every ad comes once more with an older date, half of them in a later micro-batch.
    ads = [(n, i) for n in range(2) for i in range(3000)]
    rows = [msg(n * 3000 + i, ad(f"ad {i // 2 if n == 0 else i}", f"2024-03-{20 - n - i % 2 * (1 - n)}"), "k") for n, i in ads]
    for part in (rows[:3000], rows[3000:]):
        spark.createDataFrame(part, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    store = TableStore(spark, f"{scratch}/out", "many")
    stream = spark.readStream.schema(jobs.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    query = drain(jobs.run_late_versions(stream, store, f"{scratch}/late", {"availableNow": True}))
    assert not query.lastProgress.stateOperators
    late = {r.msg_id: r.newest_before for r in jobs.read_late_versions(store).collect()}
    expected = {*range(1, 3000, 2), *range(3000, 4500)}
    assert set(late) == expected and set(late.values()) == {datetime.date(2024, 3, 20)}


def test_latest_insights_and_label_counts(setup):
    store, stream, baseline, ck = setup
    drain(jobs.run_latest_insights(stream(), baseline, store, f"{ck}/latest", {"availableNow": True}))
    latest = {r["unique_id"]: (r["msg_id"], r["deal"]) for r in jobs.read_latest_insights(store).collect()}
    # b: mileage, price and year all beat the Seat Leon baseline; a's newest is the Opel version.
    assert latest == {"a": (3, "Bad"), "b": (4, "Good"), "c": (7, "Bad")}
    drain(jobs.run_label_counts(stream(), baseline, store, f"{ck}/counts", {"availableNow": True}))
    counts = {r["deal"]: r["ads"] for r in jobs.read_label_counts(store).collect()}
    assert counts == {"Bad": 2, "Average": 0, "Interesting": 0, "Good": 1}


def test_running_baseline_moves_ads_between_groups(setup):
    store, stream, _, ck = setup
    drain(jobs.run_running_baseline(stream(), store, f"{ck}/base", {"availableNow": True}))
    got = {(r["make"], r["model"]): (r["ads"], r["avg_mileage"], r["avg_price"]) for r in jobs.read_running_baseline(store).collect()}
    assert got == {("Seat", "Leon"): (2, 10000, 1000.0), ("Opel", "Astra"): (1, 100000, 9000.0)}


def test_alerts_once_per_ad_and_label(setup):
    store, stream, baseline, ck = setup
    drain(jobs.run_alerts(stream(), baseline, store, f"{ck}/alerts", {"availableNow": True}))
    got = [(r["unique_id"], r["deal"], r["first_msg_id"]) for r in jobs.read_alerts(store).collect()]
    assert got == [("b", "Good", 2)]


def test_publish_values_parse_back(setup, spark):
    store, stream, baseline, ck = setup
    drain(jobs.run_publish(stream(), baseline, store, f"{ck}/publish", {"availableNow": True}))
    rows = {r["msg_id"]: (r["key"], json.loads(r["value"])) for r in jobs.read_published(store).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 7, 8]
    key, value = rows[7]
    assert key == "c" and "date" not in value and value["mileage"] == 0 and value["deal"] == "Bad"
    assert rows[2][1]["date"] == "2024-03-02"
