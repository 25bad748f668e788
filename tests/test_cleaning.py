"""Load-time cleaning: blanks, byte widths, id checks and null markers (rows are made up)."""

from pyspark.sql import functions as F

from carlot.functions import text
from carlot.operators import clean


def test_blank_to_null_covers_ascii_whitespace_only(spark):
    values = ["", " ", "\t", "\n", "\r", "\x0b", "\x0c", " \t\n", " a ", " ", "x\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in clean.blank_to_null(df).collect()]
    assert got == [None] * 8 + [" a ", " ", "x\n"]
    twice = clean.blank_to_null(clean.blank_to_null(df))
    assert [r[0] for r in twice.collect()] == got


def test_truncation_keeps_whole_characters(spark):
    df = spark.createDataFrame([("Sedán",), ("abcd",), ("ab😀cd",), (None,), ("ééé",)], "s string")
    cut = df.select(text.truncate_utf8(F.col("s"), 4).alias("s"))
    assert [r[0] for r in cut.collect()] == ["Sed", "abcd", "ab", None, "éé"]


def test_truncate_to_width_is_idempotent(spark):
    long_make = "Ñ" * 40  # 80 bytes, width 30
    df = spark.createDataFrame([(long_make, "x" * 250)], "make string, title_chunk string")
    once = clean.truncate_to_width(df)
    twice = clean.truncate_to_width(once)
    row = once.first()
    assert row["make"] == "Ñ" * 15 and len(row["title_chunk"]) == 200
    assert once.collect() == twice.collect()


def test_split_by_id_keeps_every_row_once(spark):
    ids = ["a", None, "", "  ", "\t", " b", "!"]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "unique_id string, n int")
    kept, refused = clean.split_by_id(df)
    assert sorted(r["n"] for r in kept.collect()) == [0, 5, 6]
    assert sorted(r["n"] for r in refused.collect()) == [1, 2, 3, 4]


def test_clean_ads_sets_aside_rows_without_id(spark):
    df = spark.createDataFrame([("a", " "), (" ", "x"), (None, "y")], "unique_id string, city string")
    ok, refused = clean.clean_ads(df)
    assert [(r["unique_id"], r["city"]) for r in ok.collect()] == [("a", None)]
    assert sorted(r["city"] for r in refused.collect()) == ["x", "y"]


def test_scrub_marker_reaches_nested_values(spark):
    # Made-up nested records holding the marker at several depths.
    df = spark.createDataFrame(
        [("N/A", ("N/A", ("N/A",)), {"k": "N/A", "j": "v"}, ["N/A", "w"], 1)],
        "s string, st struct<a: string, b: struct<c: string>>, m map<string,string>, arr array<string>, n int",
    )
    row = clean.scrub_marker(df, "N/A").first()
    assert row["s"] is None and row["st"]["a"] is None and row["st"]["b"]["c"] is None
    assert row["m"] == {"k": None, "j": "v"} and row["arr"] == [None, "w"] and row["n"] == 1


def test_rename_fields_uses_feed_names(spark):
    df = spark.createDataFrame([("i", "c", 1)], "unique_id string, car_type string, doors int")
    assert clean.rename_fields(df).columns == ["uniqueId", "carType", "doors"]
