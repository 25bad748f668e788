"""The production batch: clean the dump, keep the newest version of each ad, grade every ad.

Stages are written as tables and read back: the deduplicated ads feed both
the baseline and the grading, so they are computed once, and the baseline is
a stored table whose size is checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import clean, scoring, versions
from carlot.schema import GradingRules
from carlot.sources.tables import TableStore, read_ads


LEAN_COLUMNS = [c for c in schema.AD_COLUMNS if c not in schema.TEXT_COLUMNS]


def store_for(spark: SparkSession, source_dir: str, output_root: str | None = None) -> TableStore:
    return TableStore.for_source(spark, source_dir, output_root)


def latest_ads(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned dump reduced to the newest version per id, and the refused rows (lazy).

    With ``columns`` the dump is pruned at the scan. Leaving out the three text
    columns never changes which non-text values survive: they only break ties
    between versions equal in every other column.
    """
    ads = read_ads(spark, source_dir, columns)
    cleaned, refused = clean.clean_ads(ads)
    return versions.dedup_latest(cleaned), refused


def grade_latest(latest: DataFrame, rules: GradingRules, store: TableStore, label: str,
                 stored: bool = False) -> DataFrame:
    """Insights for deduplicated ads: baseline, attach, points and label, public columns.

    ``latest`` is materialized once because both the baseline and the grading
    read it (unless ``stored`` says it already is a stored table); the baseline
    is materialized so its size is known before the join.
    """
    if not stored:
        latest = store.stage(latest, f"{label}_latest")
    baseline = store.stage(base_ops.baseline_for(latest, rules), f"{label}_baseline")
    with_avgs = base_ops.attach_baseline(latest, baseline)
    return with_avgs.select(*schema.PUBLIC_COLUMNS, scoring.deal_column(rules).alias("deal"))


# ---------------------------------------------------------------------------
# Jobs


def dedup_latest_ads(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Clean the dump, set aside rows without an id, and store the newest version of every ad."""
    store = store_for(spark, source_dir, output_root)
    latest, refused = latest_ads(spark, source_dir)
    store.write(refused, "ads_refused")
    return store.write(latest, "ads_latest")


def graded_insights(spark: SparkSession, source_dir: str, rules: GradingRules, store: TableStore,
                    label: str) -> DataFrame:
    """Insights of every deduplicated ad, staged under ``label``.

    Each job passes its own label, so the rows one job returns never depend on
    a table another job rewrites.
    """
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return store.stage(grade_latest(latest, rules, store, label), f"{label}_insights")


def grade_ads(spark: SparkSession, source_dir: str, rules: GradingRules,
              output_root: str | None = None, table: str | None = None) -> DataFrame:
    """Grade every deduplicated ad with ``rules`` and store the insights table."""
    store = store_for(spark, source_dir, output_root)
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    insights = grade_latest(latest, rules, store, f"grade_{rules.name}")
    return store.write(insights, table or f"insights_{rules.name}")


def grade_ads_guarded(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Production grading: integer averages, fallbacks for missing values and averages."""
    return grade_ads(spark, source_dir, schema.GUARDED, output_root, "insights")


def grade_ads_plain(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """``plain`` grading: fractional averages, complete baselines, no substitutes."""
    return grade_ads(spark, source_dir, schema.PLAIN, output_root)


def grade_ads_no_fallbacks(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Production baseline, points only on real comparisons."""
    return grade_ads(spark, source_dir, schema.NO_FALLBACKS, output_root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``) stating what the jobs return.


def _clean_column_sql(name: str) -> str:
    if name not in schema.BYTE_WIDTHS:
        return name
    w = schema.BYTE_WIDTHS[name]
    blank = f"CASE WHEN regexp_matches({name}, '^[ \\t\\n\\r\\v\\f]*$') THEN NULL ELSE {name} END"
    cuts = ", ".join(f"try(decode(encode(v)[1:{w - k}]))" for k in range(4))
    return (f"(SELECT CASE WHEN strlen(v) <= {w} THEN v ELSE coalesce({cuts}) END "
            f"FROM (SELECT {blank} AS v)) AS {name}")


# The dump after the load step: blanks to null, strings cut to their byte widths.
CLEANED_ADS_SQL = "SELECT " + ", ".join(_clean_column_sql(c) for c in schema.AD_COLUMNS) + " FROM car_ads"

# Newest version of every id among the cleaned rows that have one.
LATEST_ADS_SQL = f"""
SELECT {", ".join(schema.AD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_id
    ORDER BY date DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS)}
  ) AS rn
  FROM ({CLEANED_ADS_SQL}) WHERE unique_id IS NOT NULL
) WHERE rn = 1
"""

# Production baseline: integer-truncated mileage and year means, price mean, zeros ignored.
PEER_BASELINE_SQL = f"""
SELECT make, model, count(*) AS ads,
  CAST(sum(nullif(mileage, 0))::HUGEINT // count(nullif(mileage, 0)) AS BIGINT) AS avg_mileage,
  sum(nullif(price, 0)) / count(nullif(price, 0)) AS avg_price,
  CAST(sum(nullif(year, 0))::HUGEINT // count(nullif(year, 0)) AS BIGINT) AS avg_year
FROM ({LATEST_ADS_SQL}) GROUP BY make, model
"""

# Latest ads with their production peer averages (text columns left out).
ATTACHED_BASELINE_SQL = f"""
SELECT {", ".join("a." + c for c in schema.PUBLIC_COLUMNS)}, b.avg_mileage, b.avg_price, b.avg_year
FROM ({LATEST_ADS_SQL}) a LEFT JOIN ({PEER_BASELINE_SQL}) b ON a.make = b.make AND a.model = b.model
"""

GUARDED_POINTS_SQL = """
  CASE WHEN coalesce(avg_mileage, 0) - coalesce(nullif(mileage, 0), 800000) > 50000 THEN 1 ELSE 0 END AS mileage_score,
  CASE WHEN coalesce(avg_price, 0) - coalesce(nullif(price, 0), 100000) > 4000 THEN 1 ELSE 0 END AS price_score,
  CASE WHEN year - coalesce(avg_year, 3000) > 3 THEN 1 ELSE 0 END AS year_score
"""

NO_FALLBACK_POINTS_SQL = """
  CASE WHEN avg_mileage - nullif(mileage, 0) > 50000 THEN 1 ELSE 0 END AS mileage_score,
  CASE WHEN avg_price - nullif(price, 0) > 4000 THEN 1 ELSE 0 END AS price_score,
  CASE WHEN year - avg_year > 3 THEN 1 ELSE 0 END AS year_score
"""

DEAL_SQL = """CASE mileage_score + price_score + year_score
  WHEN 0 THEN 'Bad' WHEN 1 THEN 'Average' WHEN 2 THEN 'Interesting' WHEN 3 THEN 'Good' END"""

# Production insights.
GRADED_ADS_GUARDED_SQL = f"""
SELECT {", ".join(schema.PUBLIC_COLUMNS)}, {DEAL_SQL} AS deal
FROM (SELECT *, {GUARDED_POINTS_SQL} FROM ({ATTACHED_BASELINE_SQL}))
"""

# Production baseline, points only on real comparisons.
GRADED_ADS_NO_FALLBACKS_SQL = f"""
SELECT {", ".join(schema.PUBLIC_COLUMNS)}, {DEAL_SQL} AS deal
FROM (SELECT *, {NO_FALLBACK_POINTS_SQL} FROM ({ATTACHED_BASELINE_SQL}))
"""

# ``plain`` rules: fractional means, only groups with all three, values as they are.
PLAIN_BASELINE_SQL = f"""
SELECT make, model,
  avg(CASE WHEN mileage <> 0 THEN mileage END) AS avg_mileage,
  avg(CASE WHEN price <> 0 THEN price END) AS avg_price,
  avg(CASE WHEN year <> 0 THEN year END) AS avg_year
FROM ({LATEST_ADS_SQL}) WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY make, model
HAVING count(CASE WHEN mileage <> 0 THEN 1 END) > 0 AND count(CASE WHEN price <> 0 THEN 1 END) > 0
   AND count(CASE WHEN year <> 0 THEN 1 END) > 0
"""

GRADED_ADS_PLAIN_SQL = f"""
SELECT {", ".join(schema.PUBLIC_COLUMNS)}, {DEAL_SQL} AS deal FROM (
  SELECT a.*,
    CASE WHEN b.avg_mileage - a.mileage > 50000 THEN 1 ELSE 0 END AS mileage_score,
    CASE WHEN b.avg_price - a.price > 4000 THEN 1 ELSE 0 END AS price_score,
    CASE WHEN a.year - b.avg_year > 3 THEN 1 ELSE 0 END AS year_score
  FROM ({LATEST_ADS_SQL}) a LEFT JOIN ({PLAIN_BASELINE_SQL}) b ON a.make = b.make AND a.model = b.model
)
"""
