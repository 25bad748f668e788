"""The backslash-escaped CSV dialect: splitting, typing and exact round trips (rows are made up)."""

import datetime

import random

import pytest
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.exports import INSIGHT_SCHEMA
from carlot.sources import export_csv


def test_split_honours_escapes(spark):
    lines = spark.createDataFrame(
        [(1, r"a\,b,c\\,d\"e"), (2, ""), (3, r"x,,y"), (4, "é,\\'q")], "line_id bigint, line string"
    )
    got = {r["line_id"]: r["f"] for r in lines.select("line_id", export_csv.split_fields(F.col("line")).alias("f")).collect()}
    assert got == {1: ["a,b", "c\\", 'd"e'], 2: [""], 3: ["x", "", "y"], 4: ["é", "'q"]}


def test_numbers(spark):
    df = spark.createDataFrame([(" 7000",), ("12.500",), ("n/d",), ("-3",), ("",), ("99999999999",)], "t string")
    ints = [r[0] for r in df.select(export_csv.int_or_null(F.col("t"))).collect()]
    dbls = [r[0] for r in df.select(export_csv.double_or_null(F.col("t"))).collect()]
    assert ints == [7000, None, None, -3, None, None]
    assert dbls == [7000.0, 12.5, None, -3.0, None, 99999999999.0]


def test_insights_round_trip_exactly(spark):
    tricky = [
        ("Prere, Prequeri", "es", datetime.date(2023, 2, 18), "Mar\\ca", 65694, 'Barrio "X"', 2365.5,
         "L'Mí\r\npre", "id+/=1", 2016, None, None, "4x4", "Manual", "Gris", "Good"),
        (None, None, None, None, None, None, 123456789012.25, None, "id2", None, 0, "diésel", None, None, None, "Bad"),
        ("c", "es", datetime.date(2024, 1, 1), "m", -1, "m", 1e-7, "r", "id3", 0, 5, "f", "t", "tr", "co", "Average"),
    ]
    df = spark.createDataFrame(tricky, INSIGHT_SCHEMA)
    lines = export_csv.to_lines(df).withColumn("line_id", F.monotonically_increasing_id())
    back = export_csv.typed_records(export_csv.parse_lines(lines))
    assert back.where(F.col("reason").isNotNull()).count() == 0
    got = sorted(back.select(*schema.INSIGHT_COLUMNS).withColumn("date", F.to_date("date")).collect(), key=repr)
    assert got == sorted(df.collect(), key=repr)


def test_plain_decimal_reads_back_to_same_double(spark):
    values = [0.5, 4989.0, 17364.0, 3e7, 12345678.5, 1e-7, 123456789012.25, -500.0, 9.999999999999999e22,
              1.2345678901234567e-7, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    text = [r[0] for r in df.select(export_csv.plain_decimal(F.col("p"))).collect()]
    assert all("E" not in t for t in text[:7])
    assert [float(t) for t in text] == values


def test_csv_dialects_round_trip(spark, scratch):
    # Made-up rows with separators, quotes, a backslash, an accent, an empty string and a null.
    rows = [('a,b', 'say "hi"', "back\\slash"), ("é", "", None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    names = ["x", "y", "z"]
    export_csv.write_csv(df, f"{scratch}/bs", "backslash")
    back = export_csv.read_csv(spark, f"{scratch}/bs", names, "backslash")
    assert sorted(back.collect(), key=repr) == sorted(
        [("a,b", 'say "hi"', "back\\slash"), ("é", "", "")], key=repr)
    export_csv.write_csv(df, f"{scratch}/q", "quoted")
    back = export_csv.read_csv(spark, f"{scratch}/q", names, "quoted")
    # Spark's CSV reader turns the quoted empty string back into null.
    assert sorted(back.collect(), key=repr) == sorted([rows[0], ("é", None, None)], key=repr)


def test_write_json_keeps_or_drops_nulls(spark, scratch):
    df = spark.createDataFrame([("a", None)], "k string, v string")
    export_csv.write_json(df, f"{scratch}/with", keep_nulls=True)
    export_csv.write_json(df, f"{scratch}/without", keep_nulls=False)
    assert spark.read.text(f"{scratch}/with").first()[0] == '{"k":"a","v":null}'
    assert spark.read.text(f"{scratch}/without").first()[0] == '{"k":"a"}'


def test_long_fields_and_a_trailing_backslash_split_whole(spark):
    # Made-up fields: one far longer than any real one, one cut off after a backslash.
    long = "x" * 200_000
    lines = spark.createDataFrame([(1, f"a,{long},b"), (2, "a,b\\")], "line_id bigint, line string")
    got = {r["line_id"]: r["f"] for r in lines.select("line_id", export_csv.split_fields(F.col("line")).alias("f")).collect()}
    assert got == {1: ["a", long, "b"], 2: ["a", "b\\"]}


def test_extreme_prices_read_back_without_exponent(spark):
    values = [1e-40, 1.2345678901234566e-25, 1e300, -1.7976931348623157e308, 5e-324, 1.5e7, 123456789.125, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    text = df.select(export_csv.plain_decimal(F.col("p")).alias("t"))
    assert not any("E" in r["t"] for r in text.collect())
    assert [r[0] for r in text.select(export_csv.double_or_null(F.col("t"))).collect()] == values


def test_lines_of_another_width_are_reported(spark, scratch):
    spark.createDataFrame([("a,b",), ("a,b,c",)], "line string").write.text(f"{scratch}/lines")
    fitting = export_csv.read_csv(spark, f"{scratch}/lines", ["x", "y"], skip_misfits=True)
    assert [tuple(r) for r in fitting.collect()] == [("a", "b")]
    with pytest.raises(Exception, match="expected 2 fields, found 3: a,b,c"):
        export_csv.read_csv(spark, f"{scratch}/lines", ["x", "y"]).collect()
    assert [tuple(r) for r in export_csv.misfit_lines(spark, f"{scratch}/lines", ["x", "y"]).collect()] == [("a,b,c", 3)]


@pytest.mark.parametrize("compressed", [True, False])
def test_values_with_line_breaks_come_back_from_files_of_many_parts(spark, scratch, compressed):
    draw = random.Random(2)
    pieces = ["a", "\n", "\r", "\r\n", "\\", ",", "'", '"', " ", "\t", "é", "\u2028", "\x85"]
    rows = [("".join(draw.choices(pieces, k=draw.randrange(9))), str(i), "".join(draw.choices(pieces, k=draw.randrange(9)))) for i in range(3000)]
    df = spark.createDataFrame(rows, "x string, i string, y string").repartition(2)
    if compressed:
        export_csv.write_csv(df, f"{scratch}/csv", single_file=False)
    else:
        export_csv.to_lines(df, df.columns).write.text(f"{scratch}/csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        back = export_csv.read_csv(spark, f"{scratch}/csv", ["x", "i", "y"])
        assert compressed or back.rdd.getNumPartitions() > 50
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
