"""Stored-table jobs: appending insights, the clustered ads table, audits and the nightly run."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import clean, sampling, versions
from carlot.plans.batch import (
    CLEANED_ADS_SQL, LATEST_ADS_SQL, GRADED_ADS_GUARDED_SQL, LEAN_COLUMNS, graded_insights, grade_latest, latest_ads, store_for,
)
from carlot.plans.exports import write_csv_export
from carlot.sources.tables import TableStore, read_ads, stored_bytes

# Compressed size of the dump per bucket of the clustered table.
BUCKET_BYTES = 256 << 20


def _table_name(store: TableStore, name: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", f"carlot_{store.tag}_{name}").lower()


def append_to_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Create ``table`` at ``path`` if it does not exist (an existing one is kept), then append ``df``."""
    spark = df.sparkSession
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{path}'")
    df.write.mode("append").saveAsTable(table)
    return spark.table(table)


def table_append(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Append the production insights to the insights history, creating it when absent.

    Every run adds its rows under a ``run_id`` of its own, and returns them.
    """
    store = store_for(spark, source_dir, output_root)
    run_id = uuid.uuid4().hex
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "table_append")
    history = append_to_table(insights.withColumn("run_id", F.lit(run_id)),
                              _table_name(store, "insights_history"), store.path("tables/insights_history"))
    return history.where(F.col("run_id") == run_id).drop("run_id")


def write_clustered_ads(spark: SparkSession, source_dir: str, output_root: str | None = None,
                        buckets: int | None = None) -> DataFrame:
    """Store the deduplicated ads bucketed by id and sorted by id and date, with statistics.

    Later joins and windows on ``unique_id`` against this table need no shuffle.
    Rewriting replaces the table. Without ``buckets``, their number follows from
    the size of the dump.
    """
    store = store_for(spark, source_dir, output_root)
    latest, _ = latest_ads(spark, source_dir)
    if buckets is None:
        most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(most, 1 + stored_bytes(spark, f"{source_dir}/car_ads.parquet") // BUCKET_BYTES)
    name = _table_name(store, "ads_clustered")
    (
        latest.repartition(buckets, schema.ID)
        .write.mode("overwrite").format("parquet")
        .bucketBy(buckets, schema.ID).sortBy(schema.ID, schema.VERSION_DATE)
        .option("path", store.path("tables/ads_clustered"))
        .saveAsTable(name)
    )
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS unique_id, date, make, model")
    return spark.table(name)


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, ids and distinct ids of the cleaned dump and of its deduplicated ads."""
    ads = read_ads(spark, source_dir, LEAN_COLUMNS)
    cleaned, _ = clean.clean_ads(ads)
    return versions.duplicate_audit(cleaned, versions.dedup_latest(cleaned))


def preview_ads(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The 20 production insights with the smallest ids."""
    store = store_for(spark, source_dir, output_root)
    return sampling.preview(graded_insights(spark, source_dir, schema.GUARDED, store, "preview_ads"), 20)


def rename_fields(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Production insights with the feed's field names."""
    store = store_for(spark, source_dir, output_root)
    return clean.rename_fields(graded_insights(spark, source_dir, schema.GUARDED, store, "rename_fields"))


class AuditFailed(RuntimeError):
    """Deduplication left an id twice; grading must not run."""


def nightly_grading_run(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole batch: clean, deduplicate, audit, grade with the production rules, export.

    Every output is replaced on each run, so a rerun after a finished or an
    interrupted run leaves the same tables and files as a single run.
    """
    store = store_for(spark, source_dir, output_root)
    cleaned, refused = clean.clean_ads(read_ads(spark, source_dir))
    store.write(refused, "nightly/ads_refused")
    raw = store.write(cleaned, "nightly/ads_raw_clean")
    latest = store.write(versions.dedup_latest(raw), "nightly/ads_latest")
    audit = store.write(versions.duplicate_audit(raw.select(schema.ID), latest.select(schema.ID)),
                        "nightly/duplicate_audit")
    counts = {r["stage"]: r for r in audit.collect()}
    dedup, before = counts["dedup"], counts["raw"]
    if not (dedup["rows"] == dedup["ids"] == dedup["distinct_ids"] == before["distinct_ids"]):
        raise AuditFailed(f"deduplication left duplicates: {dedup.asDict()} from {before.asDict()}")
    insights = store.write(
        grade_latest(latest.select(*LEAN_COLUMNS), schema.GUARDED, store, "nightly", stored=True),
        "nightly/insights",
    )
    write_csv_export(insights, store.path("nightly/exports/insights_csv"))
    return insights


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

DUPLICATE_AUDIT_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows, count(unique_id) AS ids, count(DISTINCT unique_id) AS distinct_ids
FROM ({CLEANED_ADS_SQL}) WHERE unique_id IS NOT NULL
UNION ALL
SELECT 'dedup', count(*), count(unique_id), count(DISTINCT unique_id) FROM ({LATEST_ADS_SQL})
"""

PREVIEW_SQL = f"SELECT * FROM ({GRADED_ADS_GUARDED_SQL}) ORDER BY unique_id LIMIT 20"

RENAMED_INSIGHTS_SQL = f"""
SELECT city, country, date, make, mileage, model, price, region, unique_id AS uniqueId, year, doors,
       fuel, car_type AS carType, transmission, color, deal
FROM ({GRADED_ADS_GUARDED_SQL})
"""
