"""Bringing the store that serves users up to date by sending only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.batch import GRADED_ADS_GUARDED_SQL, graded_insights, store_for
from carlot.plans.exports import EXPORT_RECORDS_SQL, previous_export

_VALUES = [c for c in schema.INSIGHT_COLUMNS if c != schema.ID]


def exported_ads(records: DataFrame) -> DataFrame:
    """One record per ad of an export that may list it several times: the latest date (as text), then the last line."""
    order = [schema.VERSION_DATE, "line_id"]
    rest = [c for c in _VALUES if c not in order]
    newest = records.where(F.col(schema.ID).isNotNull()).groupBy(schema.ID).agg(F.max(F.struct(*order, *rest)).alias("newest"))
    return newest.select(schema.ID, "newest.*").select(*schema.INSIGHT_COLUMNS)


def changed_ads(served: DataFrame, insights: DataFrame) -> DataFrame:
    """What turns ``served`` into ``insights``: an ``action`` and the new values per ad; a deleted one has none."""
    old = served.select(schema.ID, F.struct(*served.columns).alias("old"))
    new = insights.select(schema.ID, F.struct(*insights.columns).alias("new"))
    differs = F.lit(False)
    for c in _VALUES:
        # Dates of an export are text.
        one, other = (F.col(f"{side}.{c}").cast("string") if c == schema.VERSION_DATE else F.col(f"{side}.{c}")
                      for side in ("old", "new"))
        differs = differs | ~one.eqNullSafe(other)
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(differs, "update")
    return old.join(new, schema.ID, "full").select(
        action.alias("action"), *[F.col(c) if c == schema.ID else F.col(f"new.{c}") for c in schema.INSIGHT_COLUMNS],
    ).where("action is not null")


def apply_changes(served: DataFrame, changes: DataFrame) -> DataFrame:
    """``served`` with the changes made."""
    untouched = served.join(changes.select(schema.ID), schema.ID, "left_anti").select(*schema.INSIGHT_COLUMNS)
    untouched = untouched.withColumn(schema.VERSION_DATE, F.to_date(schema.VERSION_DATE))
    return untouched.unionByName(changes.where("action <> 'delete'").drop("action"))


def sync_serving_store(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Fill the serving table from the previous export, find what today's insights change, and apply it."""
    store = store_for(spark, source_dir, output_root)
    served = store.stage(exported_ads(previous_export(spark, source_dir).where("reason is null")), "serving_before")
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "sync_serving_store")
    changes = store.stage(changed_ads(served, insights), "serving_changes")
    store.write(apply_changes(served, changes), "serving/ads")
    return changes


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views ``export_lines`` and ``car_ads``).

SERVING_CHANGES_SQL = f"""
SELECT CASE WHEN o.unique_id IS NULL THEN 'insert' WHEN n.unique_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  {", ".join(f"n.{c}" for c in _VALUES)}, coalesce(n.unique_id, o.unique_id) AS unique_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY date DESC NULLS LAST, line_id DESC) AS rn
  FROM ({EXPORT_RECORDS_SQL}) WHERE unique_id IS NOT NULL QUALIFY rn = 1
) o FULL JOIN ({GRADED_ADS_GUARDED_SQL}) n ON o.unique_id = n.unique_id
WHERE o.unique_id IS NULL OR n.unique_id IS NULL
  OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" if c != "date" else "o.date IS DISTINCT FROM CAST(n.date AS VARCHAR)" for c in _VALUES)}
"""
