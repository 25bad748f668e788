"""Feed payloads: binding, kinds, cleaning and refusal reasons.

Every payload here is invented for the test, including the broken ones.
"""

import datetime

import pytest

from carlot.sources import feed

BASE = '"uniqueId":"id1","make":"Seat","model":"Leon"'

CASES = [
    # payload, reason, column checks on the typed row
    ('{' + BASE + ',"mileage":1000,"price":9450.5,"year":2012,"date":"2024-03-01"}', None,
     {"mileage": 1000, "price": 9450.5, "year": 2012, "date": datetime.date(2024, 3, 1)}),
    ('{' + BASE + ',"mileage":"","city":"  ","price":12}', None, {"mileage": None, "city": None, "price": 12.0}),
    ('{' + BASE + ',"sellerType":"pro","Make":"X"}', None, {"make": "Seat"}),
    ('{' + BASE + ',"price":"12.000 €"}', "bad_value", {}),
    ('{' + BASE + ',"mileage":1.5}', "bad_value", {}),
    ('{' + BASE + ',"mileage":3000000000}', "bad_value", {}),
    ('{' + BASE + ',"date":"2024-02-30"}', "bad_value", {}),
    ('{' + BASE + ',"date":"01/03/2024"}', "bad_value", {}),
    ('{' + BASE + ',"city":5}', "bad_value", {}),
    ('{' + BASE + ',"date":null,"color":null}', None, {"date": None, "color": None}),
    ('{"make":"Seat"}', "missing_id", {}),
    ('{"uniqueId":" \\t","price":"x"}', "missing_id", {}),
    ('{"uniqueId":null}', "missing_id", {}),
    ('{"uniqueId":7}', "bad_value", {}),
    ('{}', "missing_id", {}),
    ('[]', "malformed", {}),
    ('null', "malformed", {}),
    ('""', "malformed", {}),
    ('{"uniqueId":"x","make":"Se', "malformed", {}),
    ('<html><body>502</body></html>', "malformed", {}),
]


@pytest.fixture(scope="module")
def typed(spark):
    rows = [(i, datetime.datetime(2024, 3, 1), None, p) for i, (p, _, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, msg_key string, payload string")
    return {r["msg_id"]: r for r in feed.typed_messages(messages).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reasons_and_values(typed, i):
    _, reason, checks = CASES[i]
    row = typed[i]
    assert row["reason"] == reason
    for col, value in checks.items():
        assert row[f"_{col}"] == value


def test_parse_keeps_text_as_written(spark):
    payload = '{"uniqueId":"  ","city":"","mileage":"12","model":"' + "M" * 40 + '"}'
    messages = spark.createDataFrame([(1, payload)], "msg_id bigint, payload string")
    row = feed.parse_messages(messages).first()
    assert row["unique_id"] == "  " and row["city"] == "" and row["mileage"] is None
    assert row["model"] == "M" * 40


def test_member_kinds(spark):
    payloads = ['{"a":1,"b":1,"c":"x","d":null,"e":true,"f":{"g":1},"h":[1]}',
                '{"a":2,"b":2.5,"c":3,"d":null,"e":false,"f":{},"h":[]}', '[1]', 'oops']
    messages = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = {r["field"]: (r["data_type"], r["payloads"]) for r in feed.member_kinds(messages).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 2), "c": ("string", 2), "d": ("string", 2),
                   "e": ("boolean", 2), "f": ("struct", 2), "h": ("array", 2)}


def test_load_json_ads_from_gzipped_files(spark, scratch):
    # Invented ad lines, one of them broken, written as gzipped JSON Lines.
    lines = ['{"uniqueId":"x1","make":"Seat","mileage":10,"date":"2014-10-17","contentChunk":"texto"}',
             '{"uniqueId":"x2","price":"gratis"}', 'not json']
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.option(
        "compression", "gzip").text(f"{scratch}/ads_json")
    ads, refused = feed.load_json_ads(spark, f"{scratch}/ads_json")
    row = ads.first()
    assert ads.count() == 1 and row["unique_id"] == "x1" and row["content_chunk"] == "texto"
    assert row["date"] == datetime.date(2014, 10, 17)
    assert sorted(r["reason"] for r in refused.collect()) == ["bad_value", "malformed"]
    inferred = feed.read_json_inferred(feed.read_json_lines(spark, f"{scratch}/ads_json"))
    assert "contentChunk" not in inferred.columns and "uniqueId" in inferred.columns


def test_inferred_load_keeps_names_that_differ_in_case(spark):
    # Made-up payloads, one of them no object.
    lines = ['{"make":"Seat","Make":1,"extra":{"a":[1]}}', '{"make":"Opel","contentChunk":"t"}', "[1]"]
    got = feed.read_json_inferred(spark.createDataFrame([(p,) for p in lines], "payload string"))
    assert got.columns == ["Make", "extra", "make_2", "_corrupt_record"]
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (1, '{"a":[1]}', "Seat", None), (None, None, "Opel", None), (None, None, None, "[1]")]


def test_exactly_one_json_object_is_accepted(spark):
    # Made-up payloads around one valid ad.
    good = '{"uniqueId":"a"}'
    cases = {good: "a", f" {good} ": "a", '{"uniqueId":"b","uniqueId":"a"}': "a", f"{good} trailing": None,
             f"{good}{good}": None, f"{good},{good}": None, f"{good}}}": None, f"[{good}]": None, "": None,
             '{},"uniqueId":"a"': None, f"{good}]": None}
    messages = spark.createDataFrame(list(enumerate(cases)), "msg_id bigint, payload string")
    rows = feed.typed_messages(messages).select("payload", "_unique_id", "reason").collect()
    assert {r["payload"]: r["_unique_id"] if r["reason"] is None else None for r in rows} == cases
    assert all(r["reason"] in (None, "malformed") for r in rows)
