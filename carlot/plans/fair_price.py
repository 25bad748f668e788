"""What an ad's car should cost, judged by comparable cars.

The logarithm of the price is the level of the car's make and model plus what
its age and its mileage add. Ads are split into ``FOLDS`` parts by id, and each
part is priced by a model learned from the others, so an ad's own price never
enters its estimate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions.hashing import stable_salt
from carlot.operators import baseline as base_ops
from carlot.plans.batch import LEAN_COLUMNS, latest_ads, store_for
from carlot.sources.tables import TableStore

FOLDS = 5
#: Prices outside these limits are junk or placeholders: nothing is learned from them, and no estimate leaves them.
PRICES = (100, 1_000_000)
#: The estimate when no other ad has a price.
FIRST_GUESS = 10_000
#: A level counts as at least this many ads of the next wider group.
MODEL_PRIOR, MAKE_PRIOR = 0.5, 2.0

_GROUP = ["held_out", "make_key", "model_key"]


def _cars(ads: DataFrame) -> DataFrame:
    """Ads with comparable names, their part, and year and mileage as differences from the usual; unknown counts as usual."""
    known = ads.withColumns({
        "known_year": F.when(F.col("year").between(1950, 2100), F.col("year")),
        "known_mileage": F.when(F.col("mileage").between(1, 999_999), F.col("mileage") / 100_000)})
    usual = known.agg(F.avg("known_year").alias("year"), F.avg("known_mileage").alias("mileage")).first()
    return known.select(
        schema.ID, "make", "model", "price",
        *[F.lower(F.btrim(F.coalesce(c, F.lit("")))).alias(f"{c}_key") for c in ("make", "model")],
        stable_salt(F.col(schema.ID), FOLDS).alias("held_out"),
        F.coalesce(F.col("known_year") - F.lit(usual["year"]), F.lit(0.0)).alias("newer"),
        F.coalesce(F.col("known_mileage") - F.lit(usual["mileage"]), F.lit(0.0)).alias("driven"),
        (F.col("known_year").isNotNull() & F.col("known_mileage").isNotNull()).alias("complete"))


def price_levels(cars: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Price levels learned for every part from the others: by model, by make, and overall with both slopes.

    Everything follows from one aggregation of the ads; what comes after works on its groups.
    """
    others = F.filter(F.array(*map(F.lit, range(FOLDS))), lambda part: part != F.col("held_out"))
    priced = cars.where(F.col("price").between(*PRICES)).withColumns(
        {"held_out": F.explode(others), "log_price": F.log("price"),
         "x": F.when(F.col("complete"), F.col("newer")), "z": F.when(F.col("complete"), F.col("driven"))})

    def moment(a: str, b: str):
        return (F.coalesce(F.covar_pop(a, b), F.lit(0.0)) * F.count("x")).alias(f"{a}_{b}")

    groups = store.stage(priced.groupBy(*_GROUP).agg(
        F.count("*").alias("n"), F.sum("log_price").alias("total"), F.sum("newer").alias("newer"), F.sum("driven").alias("driven"),
        moment("x", "x"), moment("x", "z"), moment("z", "z"), moment("x", "log_price"), moment("z", "log_price")), "price_groups")

    # Least squares within groups; the added one keeps slopes small where there are few ads.
    sums = groups.groupBy("held_out").agg(
        (F.sum("x_x") + 1).alias("xx"), F.sum("x_z").alias("xz"), (F.sum("z_z") + 1).alias("zz"),
        F.sum("x_log_price").alias("xy"), F.sum("z_log_price").alias("zy"))
    slopes = sums.select(
        "held_out", F.expr("(zz * xy - xz * zy) / (xx * zz - xz * xz)").alias("per_year"),
        F.expr("(xx * zy - xz * xy) / (xx * zz - xz * xz)").alias("per_mileage"))
    levelled = groups.join(F.broadcast(slopes), "held_out").withColumn(
        "total", F.expr("total - per_year * newer - per_mileage * driven"))
    overall = levelled.groupBy("held_out").agg((F.sum("total") / F.sum("n")).alias("overall"))
    makes = levelled.groupBy("held_out", "make_key").agg(F.sum("total").alias("make_total"), F.sum("n").alias("make_n"))
    makes = makes.join(F.broadcast(overall), "held_out").withColumn(
        "make_level", (F.col("make_total") + MAKE_PRIOR * F.col("overall")) / (F.col("make_n") + MAKE_PRIOR)).select("held_out", "make_key", "make_level")
    models = levelled.select(*_GROUP, "n", "total").join(makes, ["held_out", "make_key"]).select(
        *_GROUP, ((F.col("total") + MODEL_PRIOR * F.col("make_level")) / (F.col("n") + MODEL_PRIOR)).alias("model_level"))
    return store.stage(models, "price_by_model"), store.stage(makes, "price_by_make"), overall.join(slopes, "held_out")


def fair_price_model(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Every deduplicated ad with its ``fair_price`` in euros."""
    store = store_for(spark, source_dir, output_root)
    latest = latest_ads(spark, source_dir, LEAN_COLUMNS)[0].select(schema.ID, "make", "model", "year", "mileage", "price")
    cars = _cars(store.stage(latest, "fair_price_ads"))
    by_model, by_make, overall = price_levels(cars, store)
    found = base_ops.attach_baseline(cars, by_model, keys=_GROUP)
    found = base_ops.attach_baseline(found, by_make, keys=["held_out", "make_key"]).join(F.broadcast(overall), "held_out", "left")
    level = F.coalesce("model_level", "make_level", "overall", F.lit(math.log(FIRST_GUESS)))
    wear = F.coalesce(F.expr("per_year * newer + per_mileage * driven"), F.lit(0.0))
    low, high = map(float, PRICES)
    return found.select(schema.ID, "make", "model", "price", F.least(F.lit(high), F.greatest(F.lit(low), F.exp(level + wear))).alias("fair_price"))
