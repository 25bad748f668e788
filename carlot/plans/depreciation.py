"""How much of its price a model keeps as it ages.

Average prices per age go up and down where there are few ads. A car of one model
is not worth more for being older, though, so the averages are fitted by the
closest curve that never rises (isotonic regression, weighted by ads).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.batch import LATEST_ADS_SQL, LEAN_COLUMNS, latest_ads

# Ship this module's functions with the tasks, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Euros; prices outside are symbolic or typing errors.
PRICES = (100, 1_000_000)
FIRST_CAR_YEAR = 1900


def never_rising(totals: list[float], counts: list[int]) -> list[float]:
    """The closest curve that never rises through the means ``totals / counts``, weighted by ``counts``.

    Neighbours that rise are pooled into one mean until none does.
    """
    pools: list[tuple[float, int, int]] = []
    for total, count in zip(totals, counts):
        places = 1
        while pools and total / count >= pools[-1][0] / pools[-1][1]:
            before = pools.pop()
            total, count, places = total + before[0], count + before[1], places + before[2]
        pools.append((total, count, places))
    return [total / count for total, count, places in pools for _ in range(places)]


def price_by_age(ads: DataFrame) -> DataFrame:
    """Per make, model and age in years: its ads, their ``average_price``, the fitted ``typical_price`` and ``kept``.

    Averages are geometric, so that a few absurd prices move them little. ``kept``
    is the typical price as a share of that of the model's newest cars on offer.
    Ads without make, model, date, or a sound year and price are left out.
    """
    age = F.year("date") - F.col("year")
    sound = ads.where(
        F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("price").between(*PRICES)
        & F.col("year").between(FIRST_CAR_YEAR, F.year("date")))
    by_age = sound.groupBy(*schema.PEER_KEYS, age.alias("age")).agg(F.count("*").alias("ads"), F.sum(F.log("price")).alias("total"))

    @F.pandas_udf("array<double>")
    def fitted(totals: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([never_rising(t, n) for t, n in zip(totals, counts)])

    # A model has at most one entry per year since the first cars.
    models = by_age.groupBy(*schema.PEER_KEYS).agg(F.array_sort(F.collect_list(F.struct("age", "ads", "total"))).alias("ages"))
    curves = models.withColumn("curve", fitted("ages.total", "ages.ads"))
    each = curves.select(*schema.PEER_KEYS, F.get("curve", F.lit(0)).alias("newest"), F.explode(F.arrays_zip("ages", "curve")).alias("at"))
    return each.select(
        *schema.PEER_KEYS, "at.ages.age", "at.ages.ads", F.round(F.exp(F.col("at.ages.total") / F.col("at.ages.ads")), 2).alias("average_price"),
        F.round(F.exp("at.curve"), 2).alias("typical_price"), F.round(F.exp(F.col("at.curve") - F.col("newest")), 4).alias("kept"))


def depreciation_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a car of each model is typically offered for at every age, and how much of its price it has kept."""
    return price_by_age(latest_ads(spark, source_dir, LEAN_COLUMNS)[0])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

# The fitted value at an age is the least, over all starts up to it, of the greatest mean from there to any end after it.
DEPRECIATION_CURVES_SQL = f"""
WITH by_age AS (
  SELECT make, model, extract(year FROM date) - year AS age, count(*) AS ads, sum(ln(price)) AS total FROM ({LATEST_ADS_SQL})
  WHERE make IS NOT NULL AND model IS NOT NULL AND price BETWEEN {PRICES[0]} AND {PRICES[1]}
    AND year BETWEEN {FIRST_CAR_YEAR} AND extract(year FROM date) GROUP BY ALL
), spans AS (
  SELECT a.make, a.model, a.age AS first, b.age AS last, sum(c.total) / sum(c.ads) AS mean
  FROM by_age a JOIN by_age b ON a.make = b.make AND a.model = b.model AND a.age <= b.age
    JOIN by_age c ON a.make = c.make AND a.model = c.model AND c.age BETWEEN a.age AND b.age
  GROUP BY ALL
), greatest_means AS (
  SELECT i.make, i.model, i.age, first, max(mean) AS mean
  FROM by_age i JOIN spans s ON i.make = s.make AND i.model = s.model AND i.age BETWEEN first AND last GROUP BY ALL
), curve AS (SELECT make, model, age, min(mean) AS fitted FROM greatest_means GROUP BY ALL)
SELECT make, model, age, ads, round(exp(total / ads), 2) AS average_price, round(exp(fitted), 2) AS typical_price,
  round(exp(fitted - first_value(fitted) OVER (PARTITION BY make, model ORDER BY age)), 4) AS kept
FROM by_age JOIN curve USING (make, model, age)
"""
