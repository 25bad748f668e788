"""Grading rules on a hand-built table of edge cases (all rows are made up for the test)."""

import datetime

import pytest
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import baseline, scoring, versions

D = datetime.date

# unique_id, date, make, model, mileage, price, year, guarded, plain, no fallbacks
# ("-" marks a version that deduplication removes).
EDGE_CASES = [
    ("a1", D(2015, 1, 20), "Alfa", "One", 60000, 3000.0, 2014, "Good", "Good", "Good"),
    ("a1", D(2015, 1, 5), "Alfa", "One", 60000, 3000.0, 2014, "-", "-", "-"),
    ("a2", D(2015, 1, 10), "Alfa", "One", 183345, 11400.0, 2004, "Bad", "Bad", "Bad"),
    ("a3", D(2015, 1, 10), "Alfa", "One", 0, 0.0, 0, "Bad", "Interesting", "Bad"),
    ("a4", D(2015, 1, 10), "Alfa", "One", None, None, None, "Bad", "Bad", "Bad"),
    ("b1", D(2015, 1, 10), "Beta", "Two", 50000, 6000.0, 2013, "Bad", "Bad", "Bad"),
    ("b2", D(2015, 1, 10), "Beta", "Two", 150000, 14000.0, 2007, "Bad", "Bad", "Bad"),
    ("c1", D(2015, 1, 10), "Gamma", "Three", 50000, 5000.0, 2010, "Bad", "Average", "Bad"),
    ("c2", D(2015, 1, 10), "Gamma", "Three", 150001, 5000.0, 2010, "Bad", "Bad", "Bad"),
    ("d1", D(2015, 1, 10), "Delta", "Four", 10000, 150000.0, 2012, "Bad", "Bad", "Bad"),
    ("d2", D(2015, 1, 10), "Delta", "Four", 10000, 0.0, 2012, "Average", "Average", "Bad"),
    ("e1", D(2015, 1, 10), "Eta", "Five", 10000, 1000.0, 0, "Interesting", "Bad", "Interesting"),
    ("e2", D(2015, 1, 10), "Eta", "Five", 200000, 20000.0, 0, "Bad", "Bad", "Bad"),
    ("f1", D(2015, 1, 10), None, "Six", 10000, 1000.0, 2014, "Bad", "Bad", "Bad"),
    ("f2", D(2015, 1, 10), None, "Six", 200000, 20000.0, 2000, "Bad", "Bad", "Bad"),
    ("g1", None, "Zeta", "Seven", 30000, 9999.0, 2010, "-", "-", "-"),
    ("g1", D(2015, 1, 2), "Zeta", "Seven", 30000, 9000.0, 2010, "Bad", "Bad", "Bad"),
    ("h1", D(2015, 1, 10), "Iota", "Eight", 80000, 8000.0, 2014, "Average", "Average", "Average"),
    ("h2", D(2015, 1, 10), "Iota", "Eight", 80000, 8000.0, 2007, "Bad", "Bad", "Bad"),
    ("i1", D(2015, 1, 10), "alfa", "One", 1, 1.0, 2015, "Bad", "Bad", "Bad"),
]


@pytest.fixture(scope="module")
def ads(spark):
    rows = []
    for uid, date, make, model, mileage, price, year, *_ in EDGE_CASES:
        row = {c: None for c in schema.AD_COLUMNS}
        row.update(unique_id=uid, date=date, make=make, model=model, mileage=mileage, price=price,
                   year=year, country="es")
        rows.append(tuple(row[c] for c in schema.AD_COLUMNS))
    return spark.createDataFrame(rows, schema.AD_SCHEMA)


def grade(latest, rules):
    base = baseline.baseline_for(latest, rules)
    return baseline.attach_baseline(latest, base).select(
        schema.ID, scoring.deal_column(rules).alias("deal")
    )


@pytest.mark.parametrize("rules,column", [(schema.GUARDED, 7), (schema.PLAIN, 8), (schema.NO_FALLBACKS, 9)])
def test_edge_case_labels(ads, rules, column):
    latest = versions.dedup_latest(ads)
    got = {r[schema.ID]: r["deal"] for r in grade(latest, rules).collect()}
    expected = {row[0]: row[column] for row in EDGE_CASES if row[column] != "-"}
    assert got == expected


def test_group_averages_ignore_zeros_and_nulls(ads):
    latest = versions.dedup_latest(ads)
    base = baseline.peer_baseline(latest, integer_metrics=())
    alfa = base.where((F.col("make") == "Alfa") & (F.col("model") == "One")).first()
    assert alfa["avg_mileage"] == 121672.5
    assert alfa["avg_price"] == 7200.0
    assert alfa["ads"] == 4


def test_integer_average_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [("m", "x", 100000, 1.0, 2000), ("m", "x", 100001, 1.0, 2001),
         ("n", "y", -7, 1.0, -3), ("n", "y", -8, 1.0, -4)],
        "make string, model string, mileage int, price double, year int",
    )
    rows = {r["make"]: r for r in baseline.peer_baseline(df).collect()}
    assert rows["m"]["avg_mileage"] == 100000 and rows["m"]["avg_year"] == 2000
    assert rows["n"]["avg_mileage"] == -7 and rows["n"]["avg_year"] == -3


def test_label_outside_range_is_null(spark):
    df = spark.createDataFrame([(0,), (3,), (4,), (-1,)], "p int")
    labels = [r[0] for r in df.select(scoring.label_for(F.col("p"))).collect()]
    assert labels == ["Bad", "Good", None, None]


def test_complete_baseline_equals_merged_metric_averages(ads):
    """The one-pass complete baseline equals per-metric averages merged on all three."""
    latest = versions.dedup_latest(ads)
    one_pass = baseline.baseline_for(latest, schema.PLAIN)
    merged = baseline.merge_baselines(baseline.metric_average(latest))
    cols = ["make", "model", "avg_mileage", "avg_price", "avg_year"]
    key = repr
    assert sorted(one_pass.select(*cols).collect(), key=key) == sorted(merged.select(*cols).collect(), key=key)


def test_salted_join_equals_broadcast_join(ads):
    latest = versions.dedup_latest(ads)
    base = baseline.baseline_for(latest, schema.GUARDED)
    broadcast = baseline.attach_baseline(latest, base)
    salted = baseline.attach_baseline(latest, base, max_broadcast_rows=0, salt_buckets=5)
    assert sorted(broadcast.collect(), key=repr) == sorted(salted.collect(), key=repr)


def test_absurd_values_count_in_the_baseline(spark):
    # Prices made up to be far too large and far too small.
    df = spark.createDataFrame([("m", "x", 10, 1e35, 2000), ("m", "x", 20, 3e35, 2002), ("m", "tiny", 1, 1e-7, 1),
                                ("m", "tiny", 1, 3e-7, 1)],
                               "make string, model string, mileage int, price double, year int")
    large, tiny = sorted(baseline.peer_baseline(df).collect(), key=lambda r: -r["avg_price"])
    assert large["avg_price"] == 2e35 and large["avg_mileage"] == 15 and large["avg_year"] == 2001
    assert abs(tiny["avg_price"] - 2e-7) < 1e-20
    averages = {(r["model"], r["metric"]): (r["average"], r["rows"]) for r in baseline.metric_average(df).collect()}
    assert averages["x", "price"] == (2e35, 2)
