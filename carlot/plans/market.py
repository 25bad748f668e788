"""How a peer group's market moves, and which of its offers are worth a look."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.batch import LATEST_ADS_SQL, LEAN_COLUMNS, latest_ads, store_for

# Ship this module's functions with the tasks, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_DAYS = 90
#: Values a sketch keeps: up to so many are exact, beyond them ranks are off by about 0.3% at most.
SKETCH_VALUES = 1000
LEAST_PRICE = 100
FIRST_CAR_YEAR = 1900


def rolling_medians(ads: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per peer group and day with ads: the group's medians over the ``days`` up to it.

    Every day's values go into mergeable sketches first, so a window adds up at
    most ``days`` small rows, however many ads a group has.
    """
    kinds = {"mileage": "bigint", "price": "double", "year": "bigint"}
    dated = ads.where("make IS NOT NULL AND model IS NOT NULL AND date IS NOT NULL")
    daily = dated.groupBy(*schema.PEER_KEYS, "date").agg(F.count("*").alias("ads"), *[
        F.expr(f"kll_sketch_agg_{kind}(CAST(nullif({m}, 0) AS {kind}), {SKETCH_VALUES})").alias(m) for m, kind in kinds.items()])
    window = Window.partitionBy(*schema.PEER_KEYS).orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    merged = daily.select(*schema.PEER_KEYS, "date", F.sum("ads").over(window).alias("ads"), *[
        F.expr(f"kll_merge_agg_{kind}({m}, {SKETCH_VALUES})").over(window).alias(m) for m, kind in kinds.items()])
    types = dict(schema.AD_FIELDS)
    return merged.select(*schema.PEER_KEYS, "date", "ads", *[
        F.when(F.expr(f"kll_sketch_get_n_{kind}({m})") > 0, F.expr(f"kll_sketch_get_quantile_{kind}({m}, 0.5D)"))
        .cast(types[m]).alias(f"median_{m}") for m, kind in kinds.items()])


def rolling_peer_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical mileage, price and year of every make and model over the last 90 days, day by day."""
    return rolling_medians(latest_ads(spark, source_dir, LEAN_COLUMNS)[0])


def _unbeaten(points: pd.DataFrame) -> pd.DataFrame:
    """The distinct points of one peer group that no other one beats.

    In this order, a point can be beaten only by one before it. The lowest
    mileage per price so far is kept as a staircase that falls as prices rise.
    """
    points = points.drop_duplicates().sort_values(["year", "price", "mileage"], ascending=[False, True, True])
    prices, mileages, kept = np.empty(0), np.empty(0), []
    for price, mileage in zip(points["price"].to_numpy(float), points["mileage"].to_numpy(float)):
        at = np.searchsorted(prices, price, "right")
        kept.append(at == 0 or mileages[at - 1] > mileage)
        if kept[-1]:
            at = np.searchsorted(prices, price, "left")
            after = at + np.count_nonzero(mileages[at:] >= mileage)
            prices = np.concatenate([prices[:at], [price], prices[after:]])
            mileages = np.concatenate([mileages[:at], [mileage], mileages[after:]])
    return points[kept]


def unbeaten_ads(ads: DataFrame) -> DataFrame:
    """Ads that no other of their make and model beats on price, mileage and year, and how many each ``beats``.

    Every task first drops what is beaten among its own ads, so only the few
    unbeaten ones of each task meet to be compared again.
    """
    columns = [*schema.PEER_KEYS, "price", "mileage", "year"]
    points, keys = ads.select(*columns), list(schema.PEER_KEYS)

    def unbeaten_here(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[pd.DataFrame] = []
        for batch in batches:
            best = [_unbeaten(group) for _, group in pd.concat([*best, batch]).groupby(keys)]
        if best:
            yield pd.concat(best)

    local = points.mapInPandas(unbeaten_here, points.schema)
    best = local.groupBy(*schema.PEER_KEYS).applyInPandas(_unbeaten, points.schema)
    # Equal points are counted once and weighted, before they meet the unbeaten ones.
    weighted = points.groupBy(*columns).agg(F.count("*").alias("ads"))
    other = weighted.select(*schema.PEER_KEYS, "ads", *[F.col(c).alias(f"other_{c}") for c in columns[2:]])
    worse = (F.col("price") <= F.col("other_price")) & (F.col("mileage") <= F.col("other_mileage")) & (F.col("year") >= F.col("other_year"))
    same = (F.col("price") == F.col("other_price")) & (F.col("mileage") == F.col("other_mileage")) & (F.col("year") == F.col("other_year"))
    beats = best.join(other, schema.PEER_KEYS).where(worse).groupBy(*columns).agg(F.sum(F.when(same, 0).otherwise(F.col("ads"))).alias("beats"))
    return ads.join(beats, columns).select(schema.ID, *columns, "beats")


def unbeaten_offers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The ads a buyer need compare: none of the same make and model is as cheap, as little driven and as new."""
    latest = latest_ads(spark, source_dir, LEAN_COLUMNS)[0]
    sound = latest.where(
        (F.col("price") >= LEAST_PRICE) & (F.col("price") < float("inf")) & (F.col("mileage") > 0)
        & F.col("year").between(FIRST_CAR_YEAR, F.year("date")) & F.col("make").isNotNull() & F.col("model").isNotNull())
    store = store_for(spark, source_dir, output_root)
    return unbeaten_ads(store.stage(sound.select(schema.ID, *schema.PEER_KEYS, "price", "mileage", "year"), "unbeaten_offers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

# The same number of ads per day; the medians may be either of two middle values.
ROLLING_ADS_SQL = f"""
SELECT make, model, date, CAST(sum(n) OVER (
    PARTITION BY make, model ORDER BY date RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS ads
FROM (SELECT make, model, date, count(*) AS n FROM ({LATEST_ADS_SQL})
  WHERE make IS NOT NULL AND model IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
"""

UNBEATEN_OFFERS_SQL = f"""
WITH sound AS (
  SELECT unique_id, make, model, price, mileage, year FROM ({LATEST_ADS_SQL})
  WHERE make IS NOT NULL AND model IS NOT NULL AND price >= 100 AND isfinite(price) AND mileage > 0
    AND year BETWEEN 1900 AND extract(year FROM date)
), beaten AS (
  SELECT a.unique_id AS better, b.unique_id AS worse FROM sound a JOIN sound b
    ON a.make = b.make AND a.model = b.model AND a.price <= b.price AND a.mileage <= b.mileage AND a.year >= b.year
  WHERE a.price < b.price OR a.mileage < b.mileage OR a.year > b.year
)
SELECT *, (SELECT count(*) FROM beaten WHERE better = unique_id) AS beats
FROM sound WHERE unique_id NOT IN (SELECT worse FROM beaten)
"""
