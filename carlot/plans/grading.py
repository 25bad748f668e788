"""Jobs around grading: baselines, points, labels and the reports built on them.

They all start from the deduplicated ads (pruned of the text columns, which
never change a grade) and reuse one materialized copy of them per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import scoring
from carlot.plans.batch import (
    ATTACHED_BASELINE_SQL, GRADED_ADS_GUARDED_SQL, GRADED_ADS_PLAIN_SQL, GUARDED_POINTS_SQL,
    LATEST_ADS_SQL, PEER_BASELINE_SQL, LEAN_COLUMNS, graded_insights, latest_ads, store_for,
)
from carlot.sources.tables import TableStore

PUBLIC = schema.PUBLIC_COLUMNS


def _latest(spark: SparkSession, source_dir: str, store: TableStore, label: str) -> DataFrame:
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return store.stage(latest.select(*PUBLIC), f"{label}_latest")


def _with_guarded_baseline(spark: SparkSession, source_dir: str, store: TableStore, label: str) -> DataFrame:
    latest = _latest(spark, source_dir, store, label)
    baseline = store.stage(base_ops.baseline_for(latest, schema.GUARDED), f"{label}_baseline")
    return base_ops.attach_baseline(latest, baseline)


def peer_baseline(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Production baseline per (make, model): ad count and zero-free averages."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return base_ops.peer_baseline(latest)


def peer_baseline_with_zeros(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fractional averages counting zeros, the outlier-blind baseline."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return base_ops.peer_baseline_with_zeros(latest)


def metric_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (make, model, metric): mean and count of the non-zero values."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return base_ops.metric_average(latest)


def merge_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups with all three per-metric averages, as one baseline row each."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return base_ops.merge_baselines(base_ops.metric_average(latest)).select(
        *schema.PEER_KEYS, "avg_year", "avg_mileage", "avg_price"
    )


def baseline_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer groups whose production baseline lacks an average."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return base_ops.baseline_coverage(base_ops.peer_baseline(latest))


def attach_baseline(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Each deduplicated ad with its production peer averages (null when it has no group)."""
    store = store_for(spark, source_dir, output_root)
    return _with_guarded_baseline(spark, source_dir, store, "attach_baseline")


def score_ads_guarded(spark: SparkSession, source_dir: str, output_root: str | None = None,
                      label: str = "score_ads_guarded") -> DataFrame:
    """Production points per ad."""
    store = store_for(spark, source_dir, output_root)
    attached = _with_guarded_baseline(spark, source_dir, store, label)
    scored = scoring.score_ads(attached, schema.GUARDED)
    return scored.select(schema.ID, "mileage_score", "price_score", "year_score")


def score_ads_plain(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """``plain`` points per ad against complete baselines."""
    store = store_for(spark, source_dir, output_root)
    latest = _latest(spark, source_dir, store, "score_ads_plain")
    baseline = store.stage(base_ops.baseline_for(latest, schema.PLAIN), "score_ads_plain_baseline")
    scored = scoring.score_ads(base_ops.attach_baseline(latest, baseline), schema.PLAIN)
    return scored.select(schema.ID, "mileage_score", "price_score", "year_score")


def label_deal(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Production points and label per ad."""
    scores = score_ads_guarded(spark, source_dir, output_root, label="label_deal")
    return scoring.label_deal(scores, schema.GUARDED, points_col="points").select(schema.ID, "points", "deal")


def attach_scores(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the production scores as a table, then join them back to the ads by id."""
    store = store_for(spark, source_dir, output_root)
    scores = store.write(score_ads_guarded(spark, source_dir, output_root, label="attach_scores"), "scores")
    latest = store.stage(latest_ads(spark, source_dir, LEAN_COLUMNS)[0].select(*PUBLIC), "attach_scores_ads")
    return scoring.attach_scores(latest, scores)


def impute_missing(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Values as the production rules compare them, with fallbacks for unknown mileage and price."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return scoring.impute_missing(latest)


def filter_nonzero(spark: SparkSession, source_dir: str, metric: str = "price") -> DataFrame:
    """Deduplicated ads whose metric is known (neither null nor zero)."""
    latest, _ = latest_ads(spark, source_dir, LEAN_COLUMNS)
    return scoring.filter_nonzero(latest.select(*PUBLIC), metric)


def explain_deal(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The three gaps behind each production label."""
    store = store_for(spark, source_dir, output_root)
    attached = _with_guarded_baseline(spark, source_dir, store, "explain_deal")
    mileage, price, year = schema.GUARDED.criteria
    return attached.select(
        schema.ID, "make", "model",
        scoring.gap(mileage).cast("bigint").alias("mileage_gap"),
        scoring.gap(price).cast("double").alias("price_gap"),
        scoring.gap(year).cast("bigint").alias("year_gap"),
        scoring.deal_column(schema.GUARDED).alias("deal"),
    )


def fallback_sensitivity(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Ads whose production label changes when fallbacks are not applied.

    Both labels come from the same baseline in one pass over the ads.
    """
    store = store_for(spark, source_dir, output_root)
    attached = _with_guarded_baseline(spark, source_dir, store, "fallback_sensitivity")
    return (
        attached.select(
            schema.ID,
            scoring.deal_column(schema.GUARDED).alias("deal"),
            scoring.deal_column(schema.NO_FALLBACKS).alias("deal_no_fallbacks"),
        )
        .where(F.col("deal") != F.col("deal_no_fallbacks"))
    )


def mode_disagreement(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Ads the production (``guarded``) and the ``plain`` rules label differently.

    Each ad is joined to both (broadcast) baselines and labelled twice in one pass.
    """
    store = store_for(spark, source_dir, output_root)
    latest = _latest(spark, source_dir, store, "mode_disagreement")
    guarded = store.stage(base_ops.baseline_for(latest, schema.GUARDED), "mode_disagreement_guarded")
    plain = store.stage(base_ops.baseline_for(latest, schema.PLAIN), "mode_disagreement_plain")
    renamed = plain.select(*schema.PEER_KEYS, *[F.col(f"avg_{m}").alias(f"plain_avg_{m}") for m in base_ops.METRICS])
    both = base_ops.attach_baseline(base_ops.attach_baseline(latest, guarded), renamed)
    plain_deal = both.select(
        *PUBLIC, *[F.col(f"plain_avg_{m}").alias(f"avg_{m}") for m in base_ops.METRICS],
        scoring.deal_column(schema.GUARDED).alias("guarded_deal"),
    ).select(schema.ID, "make", "model", "guarded_deal", scoring.deal_column(schema.PLAIN).alias("plain_deal"))
    return plain_deal.where(F.col("guarded_deal") != F.col("plain_deal"))


def label_distribution(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Ads and share per production label, all four labels present."""
    store = store_for(spark, source_dir, output_root)
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "label_distribution")
    counts = insights.groupBy("deal").agg(F.count(F.lit(1)).alias("ads"))
    labels = spark.createDataFrame([(label,) for label in schema.LABELS], "deal string")
    full = labels.join(F.broadcast(counts), "deal", "left").select("deal", F.coalesce("ads", F.lit(0)).alias("ads"))
    # Four rows at most: the share's total is a window over the whole (tiny) frame.
    total = F.sum("ads").over(Window.partitionBy())
    return full.select("deal", "ads", F.try_divide(F.col("ads"), total).cast("double").alias("share"))


def label_distribution_by_make(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Ads per (make as stored, production label)."""
    store = store_for(spark, source_dir, output_root)
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "label_distribution_by_make")
    return insights.groupBy("make", "deal").agg(F.count(F.lit(1)).alias("ads"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

PEER_BASELINE_WITH_ZEROS_SQL = f"""
SELECT make, model, avg(mileage) AS avg_mileage, avg(price) AS avg_price, avg(year) AS avg_year
FROM ({LATEST_ADS_SQL}) GROUP BY make, model
"""

METRIC_AVERAGE_SQL = f"""
SELECT make, model, metric, avg(value) AS average, count(*) AS rows FROM (
  SELECT make, model, 'mileage' AS metric, CAST(mileage AS DOUBLE) AS value FROM ({LATEST_ADS_SQL})
  UNION ALL SELECT make, model, 'price', price FROM ({LATEST_ADS_SQL})
  UNION ALL SELECT make, model, 'year', CAST(year AS DOUBLE) FROM ({LATEST_ADS_SQL})
) WHERE value <> 0 GROUP BY make, model, metric
"""

MERGED_BASELINES_SQL = f"""
SELECT y.make, y.model, y.average AS avg_year, m.average AS avg_mileage, p.average AS avg_price
FROM ({METRIC_AVERAGE_SQL}) y
JOIN ({METRIC_AVERAGE_SQL}) m ON y.make = m.make AND y.model = m.model AND m.metric = 'mileage'
JOIN ({METRIC_AVERAGE_SQL}) p ON y.make = p.make AND y.model = p.model AND p.metric = 'price'
WHERE y.metric = 'year'
"""

BASELINE_COVERAGE_SQL = f"""
SELECT make, model, ads, avg_mileage IS NOT NULL AS has_mileage, avg_price IS NOT NULL AS has_price,
       avg_year IS NOT NULL AS has_year
FROM ({PEER_BASELINE_SQL})
WHERE make IS NOT NULL AND model IS NOT NULL
  AND (avg_mileage IS NULL OR avg_price IS NULL OR avg_year IS NULL)
"""

GUARDED_SCORES_SQL = f"SELECT unique_id, {GUARDED_POINTS_SQL} FROM ({ATTACHED_BASELINE_SQL})"

PLAIN_SCORES_SQL = f"""
SELECT unique_id, mileage_score, price_score, year_score FROM (
  SELECT a.unique_id,
    CASE WHEN b.avg_mileage - a.mileage > 50000 THEN 1 ELSE 0 END AS mileage_score,
    CASE WHEN b.avg_price - a.price > 4000 THEN 1 ELSE 0 END AS price_score,
    CASE WHEN a.year - b.avg_year > 3 THEN 1 ELSE 0 END AS year_score
  FROM ({LATEST_ADS_SQL}) a LEFT JOIN ({MERGED_BASELINES_SQL}) b ON a.make = b.make AND a.model = b.model
)
"""

DEAL_LABELS_SQL = f"""
SELECT unique_id, mileage_score + price_score + year_score AS points,
  CASE mileage_score + price_score + year_score WHEN 0 THEN 'Bad' WHEN 1 THEN 'Average'
    WHEN 2 THEN 'Interesting' WHEN 3 THEN 'Good' END AS deal
FROM ({GUARDED_SCORES_SQL})
"""

ATTACHED_SCORES_SQL = f"""
SELECT {", ".join("a." + c for c in PUBLIC)}, s.mileage_score, s.price_score, s.year_score
FROM ({LATEST_ADS_SQL}) a LEFT JOIN ({GUARDED_SCORES_SQL}) s ON a.unique_id = s.unique_id
"""

IMPUTED_VALUES_SQL = f"""
SELECT unique_id, coalesce(nullif(mileage, 0), 800000) AS mileage_used,
       coalesce(nullif(price, 0), 100000) AS price_used, nullif(year, 0) AS year_used
FROM ({LATEST_ADS_SQL})
"""

PRICED_ADS_SQL = f"SELECT {', '.join(PUBLIC)} FROM ({LATEST_ADS_SQL}) WHERE price <> 0"

DEAL_GAPS_SQL = f"""
SELECT unique_id, make, model, mileage_gap, price_gap, year_gap,
  CASE (CASE WHEN mileage_gap > 50000 THEN 1 ELSE 0 END) + (CASE WHEN price_gap > 4000 THEN 1 ELSE 0 END)
     + (CASE WHEN year_gap > 3 THEN 1 ELSE 0 END)
    WHEN 0 THEN 'Bad' WHEN 1 THEN 'Average' WHEN 2 THEN 'Interesting' WHEN 3 THEN 'Good' END AS deal
FROM (
  SELECT unique_id, make, model,
    coalesce(avg_mileage, 0) - coalesce(nullif(mileage, 0), 800000) AS mileage_gap,
    coalesce(avg_price, 0) - coalesce(nullif(price, 0), 100000) AS price_gap,
    year - coalesce(avg_year, 3000) AS year_gap
  FROM ({ATTACHED_BASELINE_SQL})
)
"""

FALLBACK_SENSITIVE_ADS_SQL = f"""
SELECT g.unique_id, g.deal, n.deal AS deal_no_fallbacks
FROM ({GRADED_ADS_GUARDED_SQL}) g JOIN (
  SELECT unique_id, CASE m + p + y WHEN 0 THEN 'Bad' WHEN 1 THEN 'Average' WHEN 2 THEN 'Interesting'
    WHEN 3 THEN 'Good' END AS deal FROM (
    SELECT unique_id,
      CASE WHEN avg_mileage - nullif(mileage, 0) > 50000 THEN 1 ELSE 0 END AS m,
      CASE WHEN avg_price - nullif(price, 0) > 4000 THEN 1 ELSE 0 END AS p,
      CASE WHEN year - avg_year > 3 THEN 1 ELSE 0 END AS y
    FROM ({ATTACHED_BASELINE_SQL}))
) n ON g.unique_id = n.unique_id
WHERE g.deal <> n.deal
"""

MODE_DISAGREEMENT_SQL = f"""
SELECT g.unique_id, g.make, g.model, g.deal AS guarded_deal, p.deal AS plain_deal
FROM ({GRADED_ADS_GUARDED_SQL}) g JOIN ({GRADED_ADS_PLAIN_SQL}) p ON g.unique_id = p.unique_id
WHERE g.deal <> p.deal
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT l.deal, coalesce(c.ads, 0) AS ads, coalesce(c.ads, 0) / sum(coalesce(c.ads, 0)) OVER () AS share
FROM (VALUES ('Bad'), ('Average'), ('Interesting'), ('Good')) l(deal)
LEFT JOIN (SELECT deal, count(*) AS ads FROM ({GRADED_ADS_GUARDED_SQL}) GROUP BY deal) c ON l.deal = c.deal
"""

LABEL_DISTRIBUTION_BY_MAKE_SQL = f"""
SELECT make, deal, count(*) AS ads FROM ({GRADED_ADS_GUARDED_SQL}) GROUP BY make, deal
"""
