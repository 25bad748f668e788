"""Fair prices: accuracy, odd rows, and independence of an ad's own price."""

import math
import statistics

from pyspark.sql import functions as F

from carlot.plans import fair_price


def _copy(ads, folder):
    ads.coalesce(1).write.parquet(f"{folder}/car_ads.parquet")
    return folder


def test_estimates_are_close_and_always_usable(spark, data_dir, scratch):
    rows = fair_price.fair_price_model(spark, f"{data_dir}/sf0.01", scratch).collect()
    assert all(r.fair_price is not None and math.isfinite(r.fair_price) and r.fair_price > 0 for r in rows)
    assert statistics.median(abs(r.fair_price - r.price) / r.price for r in rows if (r.price or 0) > 0) <= 0.25


def test_own_price_has_no_influence(spark, data_dir, scratch):
    ads = spark.read.parquet(f"{data_dir}/sf0.001/car_ads.parquet").where("unique_id is not null and price > 0")
    one = ads.agg(F.min("unique_id")).first()[0]
    dearer = ads.withColumn("price", F.when(F.col("unique_id") == one, 654_321.0).otherwise(F.col("price")))
    prices = []
    for name, rows in (("as_is", ads), ("dearer", dearer), ("unpriced", dearer.withColumn(
            "price", F.when(F.col("unique_id") != one, F.col("price"))))):
        priced = fair_price.fair_price_model(spark, _copy(rows, f"{scratch}/{name}"), f"{scratch}/out")
        prices.append(priced.where(F.col("unique_id") == one).first().fair_price)
    assert math.isclose(prices[0], prices[1], rel_tol=1e-9) and math.isclose(prices[0], prices[2], rel_tol=1e-9)


def test_an_ad_without_company_still_gets_a_price(spark, data_dir, scratch):
    ads = spark.read.parquet(f"{data_dir}/sf0.001/car_ads.parquet").where("unique_id is not null")
    for count in (0, 1):
        source = _copy(ads.limit(count), f"{scratch}/{count}")
        found = fair_price.fair_price_model(spark, source, f"{scratch}/out").collect()
        assert [round(r.fair_price) for r in found] == [fair_price.FIRST_GUESS] * count
