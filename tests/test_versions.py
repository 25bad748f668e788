"""Newest-version selection, ranking and audits (rows are made up)."""

import datetime

from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import versions
from carlot.plans.dump import RANKED_VERSIONS_SQL
from carlot.sources.tables import TableStore, read_ads
from tests.compare import diff_rows, duck_connection, duck_rows, spark_rows

D = datetime.date


def ads(spark, rows):
    full = []
    for r in rows:
        row = dict.fromkeys(schema.AD_COLUMNS)
        row.update(r)
        full.append(tuple(row[c] for c in schema.AD_COLUMNS))
    return spark.createDataFrame(full, schema.AD_SCHEMA)


def test_newest_version_rule(spark):
    df = ads(spark, [
        {"unique_id": "a", "date": D(2024, 1, 1), "city": "X"},
        {"unique_id": "a", "date": D(2024, 1, 2), "city": "A"},
        {"unique_id": "b", "date": None, "city": "Z"},
        {"unique_id": "b", "date": D(2020, 1, 1), "city": "A"},
        {"unique_id": "c", "date": D(2024, 1, 1), "city": None},
        {"unique_id": "c", "date": D(2024, 1, 1), "city": "B"},
        {"unique_id": "d", "date": D(2024, 1, 1), "city": "B", "title_chunk": "t1"},
        {"unique_id": "d", "date": D(2024, 1, 1), "city": "B", "title_chunk": "t2"},
        {"unique_id": None, "date": D(2024, 1, 1), "city": "Q"},
    ])
    got = {r["unique_id"]: (r["date"], r["city"], r["title_chunk"]) for r in versions.dedup_latest(df).collect()}
    assert got == {
        "a": (D(2024, 1, 2), "A", None),
        "b": (D(2020, 1, 1), "A", None),
        "c": (D(2024, 1, 1), "B", None),
        "d": (D(2024, 1, 1), "B", "t2"),
    }


def test_dedup_is_idempotent_and_ignores_partitioning(spark, data_dir):
    raw = read_ads(spark, f"{data_dir}/odd")
    one = versions.dedup_latest(raw.repartition(1))
    many = versions.dedup_latest(raw.repartition(7, "city"))
    again = versions.dedup_latest(one)
    a, b, c = (sorted(d.collect(), key=repr) for d in (one, many, again))
    assert a == b == c


def test_rank_versions_numbers_newest_first_without_gaps(spark, scratch):
    df = ads(spark, [
        {"unique_id": "a", "date": D(2024, 1, 3)},
        {"unique_id": "a", "date": None},
        {"unique_id": "a", "date": D(2024, 1, 1)},
        {"unique_id": "a", "date": D(2024, 1, 1)},
        {"unique_id": "b", "date": D(2024, 1, 1)},
    ])
    ranked = versions.rank_versions(df, TableStore(spark, scratch)).orderBy("unique_id", "version_rank").collect()
    assert [(r["unique_id"], r["date"], r["version_rank"]) for r in ranked] == [
        ("a", D(2024, 1, 3), 1), ("a", D(2024, 1, 1), 2), ("a", D(2024, 1, 1), 3), ("a", None, 4),
        ("b", D(2024, 1, 1), 1),
    ]


def test_tie_audit_counts(spark):
    df = ads(spark, [
        {"unique_id": "a", "date": D(2024, 1, 3), "city": "X"},
        {"unique_id": "a", "date": D(2024, 1, 3), "city": "Y"},
        {"unique_id": "a", "date": None},
        {"unique_id": "b", "date": D(2024, 1, 3)},
        {"unique_id": "b", "date": D(2024, 1, 3)},
        {"unique_id": "c", "date": None},
    ])
    row = versions.version_tie_audit(df).first().asDict()
    assert row == {"ids": 3, "ids_with_versions": 2, "ids_tied_newest": 1, "ids_dated_and_undated": 1,
                   "ids_undated_only": 1, "repeated_rows": 1}


def test_approx_distinct_is_within_two_percent(spark, data_dir):
    raw = read_ads(spark, f"{data_dir}/sf0.1", [schema.ID])
    exact = raw.where(F.col(schema.ID).isNotNull()).select(schema.ID).distinct().count()
    est = versions.approx_distinct_ids(raw).first()["distinct_ids_estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_an_id_spread_over_ranges_is_ranked_without_gaps(spark, scratch):
    rows = [{"unique_id": "hot", "date": D(2024, 1, 1 + i % 28), "city": f"c{i % 5}", "mileage": i % 3}
            for i in range(400)]
    rows += [{"unique_id": f"id{i}", "date": D(2024, 2, 1 + i % 3)} for i in range(30)]
    rows += [{"unique_id": "hot", "date": None}] * 3
    ranked = versions.rank_versions(ads(spark, rows), TableStore(spark, scratch), ranges=8, window_rows=5)
    hot = ranked.where("unique_id = 'hot'").orderBy("version_rank").collect()
    assert [r["version_rank"] for r in hot] == list(range(1, 404))
    in_order = [(r["date"] or D(1, 1, 1), r["city"] or "", r["mileage"] or 0) for r in hot]
    assert in_order == sorted(in_order, reverse=True)
    assert {r["version_rank"] for r in ranked.where("unique_id <> 'hot'").collect()} == {1}


def test_ranks_of_dirty_data_match_sql(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    ranked = versions.rank_versions(read_ads(spark, source), TableStore(spark, scratch), ranges=8, window_rows=5)
    cols = ranked.columns
    extra, missing = diff_rows(spark_rows(ranked, cols), duck_rows(duck_connection(source), RANKED_VERSIONS_SQL, cols))
    assert not extra and not missing
