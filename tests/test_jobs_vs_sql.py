"""Every batch job on the smallest dataset against the SQL that states its result."""

import os

import pytest

from carlot.plans import arrivals, batch, deals, delivery, depreciation, dump, exports, feed, grading, incremental, market, serving, tables
from tests.compare import diff_rows, duck_connection, duck_rows, spark_rows

JOBS = [
    (dump.blank_to_null, dump.BLANK_TO_NULL_SQL),
    (dump.truncate_to_width, dump.TRUNCATED_TO_WIDTH_SQL),
    (dump.require_ad_id, dump.ADS_WITH_ID_SQL),
    (dump.scrub_marker, dump.SCRUBBED_EMPTY_MARKER_SQL),
    (dump.project_public, dump.PUBLIC_PROJECTION_SQL),
    (dump.rank_versions, dump.RANKED_VERSIONS_SQL),
    (dump.dedup_any, dump.DISTINCT_IDS_SQL),
    (dump.distinct_rows, dump.DISTINCT_ROWS_SQL),
    (dump.sample_rows_hashed, dump.HASHED_SAMPLE_SQL),
    (dump.version_tie_audit, dump.VERSION_TIE_AUDIT_SQL),
    (dump.version_history, dump.VERSION_HISTORY_SQL),
    (dump.make_spelling_variants, dump.MAKE_SPELLING_VARIANTS_SQL),
    (dump.price_drops, dump.PRICE_DROPS_SQL),
    (batch.dedup_latest_ads, batch.LATEST_ADS_SQL),
    (batch.grade_ads_guarded, batch.GRADED_ADS_GUARDED_SQL),
    (batch.grade_ads_plain, batch.GRADED_ADS_PLAIN_SQL),
    (batch.grade_ads_no_fallbacks, batch.GRADED_ADS_NO_FALLBACKS_SQL),
    (grading.peer_baseline, batch.PEER_BASELINE_SQL),
    (grading.peer_baseline_with_zeros, grading.PEER_BASELINE_WITH_ZEROS_SQL),
    (grading.metric_average, grading.METRIC_AVERAGE_SQL),
    (grading.merge_baselines, grading.MERGED_BASELINES_SQL),
    (grading.baseline_coverage, grading.BASELINE_COVERAGE_SQL),
    (grading.attach_baseline, batch.ATTACHED_BASELINE_SQL),
    (grading.score_ads_guarded, grading.GUARDED_SCORES_SQL),
    (grading.score_ads_plain, grading.PLAIN_SCORES_SQL),
    (grading.label_deal, grading.DEAL_LABELS_SQL),
    (grading.attach_scores, grading.ATTACHED_SCORES_SQL),
    (grading.impute_missing, grading.IMPUTED_VALUES_SQL),
    (grading.filter_nonzero, grading.PRICED_ADS_SQL),
    (grading.explain_deal, grading.DEAL_GAPS_SQL),
    (grading.fallback_sensitivity, grading.FALLBACK_SENSITIVE_ADS_SQL),
    (grading.mode_disagreement, grading.MODE_DISAGREEMENT_SQL),
    (grading.label_distribution, grading.LABEL_DISTRIBUTION_SQL),
    (grading.label_distribution_by_make, grading.LABEL_DISTRIBUTION_BY_MAKE_SQL),
    (tables.duplicate_audit, tables.DUPLICATE_AUDIT_SQL),
    (tables.preview_ads, tables.PREVIEW_SQL),
    (tables.rename_fields, tables.RENAMED_INSIGHTS_SQL),
    (tables.nightly_grading_run, batch.GRADED_ADS_GUARDED_SQL),
    (tables.write_clustered_ads, batch.LATEST_ADS_SQL),
    (incremental.upsert_latest_ads, incremental.UPSERTED_ADS_SQL),
    (incremental.incremental_daily_grading, incremental.INCREMENTAL_INSIGHTS_SQL),
    (feed.parse_ad_messages, feed.PARSED_MESSAGES_SQL),
    (feed.load_ads_typed, feed.ACCEPTED_VERSIONS_SQL),
    (feed.quarantine_bad_messages, feed.REJECTED_MESSAGES_SQL),
    (feed.load_rejects_summary, feed.LOAD_OUTCOMES_SQL),
    (feed.infer_feed_schema, feed.FEED_MEMBER_TYPES_SQL),
    (exports.backup_ads_csv, batch.LATEST_ADS_SQL),
    (exports.write_insights_json, batch.GRADED_ADS_GUARDED_SQL),
    (exports.sample_insights_json, exports.SAMPLED_PLAIN_INSIGHTS_SQL),
    (exports.read_export_csv, exports.EXPORT_FIELDS_SQL),
    (exports.coerce_export_types, exports.EXPORT_NUMBERS_SQL),
    (exports.export_csv_to_json, exports.EXPORT_RECORDS_SQL),
    (exports.label_transitions, exports.LABEL_TRANSITIONS_SQL),
    (deals.baseline_outliers, deals.BASELINE_OUTLIERS_SQL),
    (deals.top_deals_by_region, deals.TOP_DEALS_SQL),
    (deals.label_outcomes, deals.LABEL_OUTCOMES_SQL),
    (deals.deal_survival, deals.DEAL_SURVIVAL_SQL),
    (market.unbeaten_offers, market.UNBEATEN_OFFERS_SQL),
    (depreciation.depreciation_curves, depreciation.DEPRECIATION_CURVES_SQL),
    (delivery.feed_offset_runs, delivery.FEED_OFFSET_RUNS_SQL),
    (arrivals.version_on_arrival, arrivals.VERSIONS_ON_ARRIVAL_SQL),
    (serving.sync_serving_store, serving.SERVING_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql):
    source = os.path.join(data_dir, "sf0.001")
    df = job(spark, source)
    cols = df.columns
    actual = spark_rows(df, cols)
    expected = duck_rows(duck_connection(source), sql, cols)
    extra, missing = diff_rows(actual, expected)
    assert len(actual) == len(expected) and not extra and not missing, (extra, missing)


def test_export_csv_reads_back_to_the_insights(spark, data_dir):
    from pyspark.sql import functions as F

    from carlot import schema
    from carlot.sources import export_csv

    source = os.path.join(data_dir, "sf0.001")
    lines = exports.export_insights_csv(spark, source)
    store = batch.store_for(spark, source)
    files = spark.read.text(store.path("exports/insights_csv"))
    assert sorted(r[0] for r in files.collect()) == sorted(r[0] for r in lines.collect())
    assert len([f for f in os.listdir(store.path("exports/insights_csv")) if f.endswith(".gz")]) == 1
    back = export_csv.typed_records(
        export_csv.parse_lines(lines.withColumn("line_id", F.monotonically_increasing_id()))
    ).withColumn("date", F.to_date("date"))
    insights = batch.grade_ads_guarded(spark, source)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    assert sorted(back.select(*schema.INSIGHT_COLUMNS).collect(), key=repr) == sorted(insights.collect(), key=repr)


def test_table_append_adds_rows_each_run(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    first = tables.table_append(spark, source, scratch)
    second = tables.table_append(spark, source, scratch)
    stored = batch.store_for(spark, source, scratch).read("tables/insights_history")
    assert stored.count() == 2 * first.count() == 2 * second.count() > 0
    assert stored.select("run_id").distinct().count() == 2


def test_second_sync_finds_nothing_to_change(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    changes = serving.sync_serving_store(spark, source, scratch)
    served = batch.store_for(spark, source, scratch).read("serving/ads")
    insights = batch.grade_ads_guarded(spark, source, scratch)
    assert changes.count() > 0 and serving.changed_ads(served, insights).count() == 0
    assert sorted(served.select(*insights.columns).collect(), key=repr) == sorted(insights.collect(), key=repr)


def test_sample_rows_random_is_a_bernoulli_sample(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    n = spark.read.parquet(f"{source}/car_ads.parquet").count()
    k = dump.sample_rows_random(spark, source).count()
    assert abs(k - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5 + 2
