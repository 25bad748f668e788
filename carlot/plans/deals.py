"""Reports on deals: junk behind the averages, the best offers per region, and how graded ads fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.operators import clean, scoring, versions
from carlot.plans.batch import (
    ATTACHED_BASELINE_SQL, CLEANED_ADS_SQL, DEAL_SQL, GUARDED_POINTS_SQL, LATEST_ADS_SQL, LEAN_COLUMNS,
    PEER_BASELINE_SQL, latest_ads, store_for,
)
from carlot.sources.tables import TableStore, read_ads

JUNK_PRICE_FACTOR = 30
JUNK_MILEAGE = 9_999_999
FIRST_CAR_YEAR = 1900
#: An ad not seen for so many days has ended.
ONLINE_DAYS = 30


def typical_prices(ads: DataFrame) -> DataFrame:
    """Per peer group: the median of its prices above 0, the lower one of two in the middle.

    Prices are counted before they are sorted, so a large group sorts only its
    distinct prices.
    """
    prices = ads.where("price > 0").groupBy(*schema.PEER_KEYS, "price").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*schema.PEER_KEYS)
    placed = prices.select(
        *schema.PEER_KEYS, "price", F.sum("n").over(group.orderBy("price")).alias("up_to"), F.sum("n").over(group).alias("total"))
    return placed.where("2 * up_to >= total").groupBy(*schema.PEER_KEYS).agg(F.min("price").alias("typical_price"))


def baseline_outliers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Junk values per peer group, and the production averages with and without them."""
    store = store_for(spark, source_dir, output_root)
    latest = store.stage(latest_ads(spark, source_dir, LEAN_COLUMNS)[0].select("make", "model", "date", *base_ops.METRICS),
                         "baseline_outliers_latest")
    typical = typical_prices(latest).toDF("typical_make", "typical_model", "typical_price")
    same_group = F.col("make").eqNullSafe(F.col("typical_make")) & F.col("model").eqNullSafe(F.col("typical_model"))
    junk = {
        "mileage": F.col("mileage") == JUNK_MILEAGE,
        "price": (F.col("price") < 0) | (F.col("price") > JUNK_PRICE_FACTOR * F.col("typical_price")),
        "year": (F.col("year") != 0) & ((F.col("year") < FIRST_CAR_YEAR) | (F.col("year") > F.year("date"))),
    }
    sums = [F.count("*").alias("ads")]
    for metric, is_junk in junk.items():
        known = F.nullif(F.col(metric), F.lit(0))
        sound = F.when(~F.coalesce(is_junk, F.lit(False)), known)
        sums += [F.count_if(is_junk).alias(f"junk_{metric}s"),
                 F.sum(known).alias(f"sum_{metric}"), F.count(known).alias(f"n_{metric}"),
                 F.sum(sound).alias(f"clean_sum_{metric}"), F.count(sound).alias(f"clean_n_{metric}")]
    groups = latest.join(typical, same_group, "left").groupBy(*schema.PEER_KEYS).agg(*sums)
    averages = [
        base_ops.mean_from_sum(f"{kind}sum_{m}", f"{kind}n_{m}", m != "price").alias(f"{kind}avg_{m}")
        for m in base_ops.METRICS for kind in ("", "clean_")]
    return groups.select(*schema.PEER_KEYS, "ads", "junk_prices", "junk_mileages", "junk_years", *averages)


def top_deals_by_region(spark: SparkSession, source_dir: str, output_root: str | None = None, top: int = 10) -> DataFrame:
    """The best Good and Interesting ads of every region, those with the largest saving first."""
    store = store_for(spark, source_dir, output_root)
    latest = store.stage(latest_ads(spark, source_dir, LEAN_COLUMNS)[0], "top_deals_latest")
    baseline = store.stage(base_ops.baseline_for(latest, schema.GUARDED), "top_deals_baseline")
    graded = base_ops.attach_baseline(latest, baseline).withColumn("deal", scoring.deal_column(schema.GUARDED))
    offers = graded.where("deal in ('Good', 'Interesting') and price > 0 and region is not null")
    offers = offers.withColumn("saving", F.col("avg_price") - F.col("price"))
    best_first = Window.partitionBy("region").orderBy(
        F.when(F.col("deal") == "Good", 0).otherwise(1), F.col("saving").desc_nulls_last(), schema.ID)
    return offers.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= top).select(
        "region", "position", schema.ID, "deal", "make", "model", "year", "mileage", "price", "saving")


def first_deals(spark: SparkSession, source_dir: str, store: TableStore, label: str) -> DataFrame:
    """Every ad with a dated version: its first version, that version's ``deal``, and the day and price of its last."""
    cleaned = store.stage(clean.clean_ads(read_ads(spark, source_dir, LEAN_COLUMNS))[0], f"{label}_ads")
    baseline = store.stage(base_ops.baseline_for(versions.dedup_latest(cleaned), schema.GUARDED), f"{label}_baseline")
    rest = [c for c in versions.version_order_columns(cleaned) if c != schema.VERSION_DATE]
    day = F.unix_date(schema.VERSION_DATE)
    # The greatest negative day is the earliest date; ties go to the newest-version order both times.
    spans = cleaned.where(F.col(schema.VERSION_DATE).isNotNull() & F.col(schema.ID).isNotNull()).groupBy(schema.ID).agg(
        F.max(F.struct((-day).alias("minus_day"), *rest)).alias("first"), F.max(F.struct(day.alias("day"), *rest)).alias("last"))
    firsts = spans.select(
        schema.ID, "first.*", (F.col("last.day") + F.col("first.minus_day")).alias("days"), F.col("last.day").alias("last_day"),
        F.col("last.price").alias("last_price"))
    return base_ops.attach_baseline(firsts, baseline).withColumn("deal", scoring.deal_column(schema.GUARDED))


def label_outcomes(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Per label of an ad's first version: how long such ads stay, and how often their price is cut."""
    firsts = first_deals(spark, source_dir, store_for(spark, source_dir, output_root), "label_outcomes")
    priced = (F.col("price") > 0) & (F.col("last_price") > 0)
    outcomes = firsts.groupBy("deal").agg(
        F.count("*").alias("ads"), F.avg("days").alias("avg_days"), F.count_if(priced).alias("priced_ads"),
        F.avg(F.when(priced, (F.col("last_price") < F.col("price")).cast("int"))).alias("cut_share"))
    labels = spark.createDataFrame([(label,) for label in schema.LABELS], "deal string")
    return labels.join(F.broadcast(outcomes), "deal", "left").fillna(0, ["ads", "priced_ads"])


def survival(spans: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per ``deal`` from each ad's ``days`` and whether it ``ended`` after them.

    Ads are counted per day first, so a window sees one row per number of days.
    """
    counts = spans.groupBy("deal", "days").agg(F.count("*").alias("ads"), F.count_if("ended").alias("ended"))
    longer = Window.partitionBy("deal").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("ads").over(longer)).where("ended > 0")
    still_listed = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("deal").orderBy("days"))
    return at_risk.select("deal", "days", "at_risk", "ended", still_listed.alias("still_listed"))


def deal_survival(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """How long ads of each first label stay on the site.

    Ads last seen in the final 30 days may still be online: they count as listed
    for as long as they were seen, not as gone.
    """
    store = store_for(spark, source_dir, output_root)
    firsts = store.stage(first_deals(spark, source_dir, store, "deal_survival").select("deal", "days", "last_day"), "deal_survival_spans")
    end = firsts.agg(F.max("last_day")).first()[0] or 0
    return survival(firsts.select("deal", "days", (F.col("last_day") <= end - ONLINE_DAYS).alias("ended")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

BASELINE_OUTLIERS_SQL = f"""
WITH ads AS (
  SELECT *, quantile_disc(price, 0.5) FILTER (WHERE price > 0) OVER (PARTITION BY make, model) AS typical
  FROM ({LATEST_ADS_SQL})
), marked AS (
  SELECT *, coalesce(price < 0 OR price > 30 * typical, false) AS bad_price,
    coalesce(mileage = 9999999, false) AS bad_mileage,
    coalesce(year <> 0 AND (year < 1900 OR year > extract(year FROM date)), false) AS bad_year
  FROM ads
)
SELECT make, model, count(*) AS ads, count_if(bad_price) AS junk_prices, count_if(bad_mileage) AS junk_mileages,
  count_if(bad_year) AS junk_years,
  CAST(sum(nullif(mileage, 0))::HUGEINT // count(nullif(mileage, 0)) AS BIGINT) AS avg_mileage,
  CAST(sum(nullif(mileage, 0)) FILTER (NOT bad_mileage)::HUGEINT
    // count(nullif(mileage, 0)) FILTER (NOT bad_mileage) AS BIGINT) AS clean_avg_mileage,
  avg(nullif(price, 0)) AS avg_price, avg(nullif(price, 0)) FILTER (NOT bad_price) AS clean_avg_price,
  CAST(sum(nullif(year, 0))::HUGEINT // count(nullif(year, 0)) AS BIGINT) AS avg_year,
  CAST(sum(nullif(year, 0)) FILTER (NOT bad_year)::HUGEINT
    // count(nullif(year, 0)) FILTER (NOT bad_year) AS BIGINT) AS clean_avg_year
FROM marked GROUP BY make, model
"""

TOP_DEALS_SQL = f"""
SELECT * FROM (
  SELECT region, row_number() OVER (
      PARTITION BY region ORDER BY deal = 'Interesting', avg_price - price DESC NULLS LAST, unique_id) AS position,
    unique_id, deal, make, model, year, mileage, price, avg_price - price AS saving
  FROM (SELECT *, {DEAL_SQL} AS deal FROM (SELECT *, {GUARDED_POINTS_SQL} FROM ({ATTACHED_BASELINE_SQL})))
  WHERE deal IN ('Good', 'Interesting') AND price > 0 AND region IS NOT NULL
) WHERE position <= 10
"""

_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS)

_FIRST_DEALS_SQL = f"""
WITH dated AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY date, {_TIES}) AS from_first,
    row_number() OVER (PARTITION BY unique_id ORDER BY date DESC, {_TIES}) AS from_last
  FROM ({CLEANED_ADS_SQL}) WHERE unique_id IS NOT NULL AND date IS NOT NULL
), spans AS (
  SELECT f.*, b.avg_mileage, b.avg_price, b.avg_year, l.date - f.date AS days, l.price AS last_price, l.date AS last_date
  FROM dated f JOIN dated l ON f.unique_id = l.unique_id AND f.from_first = 1 AND l.from_last = 1
  LEFT JOIN ({PEER_BASELINE_SQL}) b ON f.make = b.make AND f.model = b.model
), graded AS (SELECT *, {DEAL_SQL} AS deal FROM (SELECT *, {GUARDED_POINTS_SQL} FROM spans))
"""

LABEL_OUTCOMES_SQL = f"""
{_FIRST_DEALS_SQL}
SELECT l.deal, count(unique_id) AS ads, avg(days) AS avg_days, count(*) FILTER (price > 0 AND last_price > 0) AS priced_ads,
  avg(CASE WHEN last_price < price THEN 1 ELSE 0 END) FILTER (price > 0 AND last_price > 0) AS cut_share
FROM (VALUES ('Bad'), ('Average'), ('Interesting'), ('Good')) l(deal) LEFT JOIN graded g ON l.deal = g.deal
GROUP BY l.deal
"""

DEAL_SURVIVAL_SQL = f"""
{_FIRST_DEALS_SQL}, ended AS (
  SELECT deal, days, last_date <= (SELECT max(last_date) FROM graded) - 30 AS ended FROM graded
), steps AS (
  SELECT deal, days, count(*) AS ended,
    (SELECT count(*) FROM ended a WHERE a.deal = e.deal AND a.days >= e.days) AS at_risk
  FROM ended e WHERE ended GROUP BY deal, days
)
SELECT deal, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY deal ORDER BY days) AS still_listed FROM steps
"""
