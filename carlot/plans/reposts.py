"""Recognise cars that were posted again under a new ad id.

A seller who posts a car again changes the id, the date, perhaps the price and a
few words. Ads of the same model and year, with about the same mileage and a
phrase in common, are compared field by field. How much an agreement says follows
from how often two ads agree by chance, counted over all ads, and from how often
ads of one car agree, which is fitted to the compared pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions.hashing import row_digest
from carlot.operators.components import connected
from carlot.plans.batch import latest_ads, store_for
from carlot.plans.names import comparable
from carlot.sources.tables import TableStore

#: Ads up to this many km apart are compared.
MILEAGE_GAP = 1000
#: Prices of one car differ by less than this factor.
PRICE_FACTOR = 1.2
#: Two-word phrases kept of each text (those with the smallest hashes), and how many of them lead to other ads.
PHRASES, LEADS = 64, 6
#: Texts with at least so many phrases are judged apart from short ones, which are often alike by chance.
LONG_TEXT = 20
#: How much likelier than chance one car must be.
LEAST_ODDS = 20.0

SAME_VALUE = ["city", "color", "fuel", "transmission"]
FIELDS = ["price", *SAME_VALUE, "long_text", "short_text"]
COMPARED = ["make", "model", "year", "mileage", "price", *SAME_VALUE, "phrases"]


def _phrases(text: str) -> Column:
    """Hashes of the text's phrases, the smallest ones: a sample that two similar texts share."""
    words = F.filter(F.split(F.lower(text), r"(?U)[\s\p{Punct}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.slice(F.array_sort(F.array_distinct(F.array_compact(pairs))), 1, PHRASES)


def _described(ads: DataFrame) -> DataFrame:
    """Each ad with what is compared, and a digest that ads equal in all of it share."""
    known = [F.nullif(comparable(c), F.lit("")).alias(c) for c in (*schema.PEER_KEYS, *SAME_VALUE)]
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("year", "mileage", "price")]
    rows = ads.select(schema.ID, *known, *numbers, _phrases("content_chunk").alias("phrases"))
    comparable_rows = rows.where("make IS NOT NULL AND model IS NOT NULL AND size(phrases) > 0")
    return comparable_rows.withColumn("offer", F.unhex(F.substring(row_digest(*COMPARED), 1, 32)))


def _pairs(offers: DataFrame) -> DataFrame:
    """Offers that share model, year, about the mileage and a leading phrase; also each repeated offer with itself."""
    width = 2 * MILEAGE_GAP
    # Two grids, half a cell apart: mileages within the gap share a cell of at least one.
    cells = F.array(*[F.struct(F.lit(grid), F.floor((F.col("mileage") + grid * MILEAGE_GAP) / width)) for grid in (0, 1)])
    leads = offers.select("offer", *schema.PEER_KEYS, "year", F.explode(cells).alias("cell"), "phrases").select(
        "offer", F.explode(F.slice("phrases", 1, LEADS)).alias("phrase"), *schema.PEER_KEYS, "year", "cell")
    keyed = leads.select("offer", F.xxhash64("phrase", *schema.PEER_KEYS, "year", "cell").alias("key"))
    met = keyed.select("key", F.col("offer").alias("a")).join(keyed.select("key", F.col("offer").alias("b")), "key").where("a < b")
    return met.select("a", "b").distinct().unionByName(offers.where("ads > 1").select(F.col("offer").alias("a"), F.col("offer").alias("b")))


def _agreements() -> list[Column]:
    """Per field whether offers ``x`` and ``y`` agree; null if either doesn't say."""
    low, high = F.least("x.price", "y.price"), F.greatest("x.price", "y.price")
    union = F.slice(F.array_sort(F.array_union("x.phrases", "y.phrases")), 1, PHRASES)
    shared = F.size(F.array_intersect(F.array_intersect(union, "x.phrases"), "y.phrases"))
    alike = shared * 2 >= F.size(union)
    long_texts = F.least(F.size("x.phrases"), F.size("y.phrases")) >= LONG_TEXT
    return [F.when(low > 0, high < low * PRICE_FACTOR).alias("price"), *[(F.col(f"x.{c}") == F.col(f"y.{c}")).alias(c) for c in SAME_VALUE],
            F.when(long_texts, alike).alias("long_text"), F.when(~long_texts, alike).alias("short_text")]


def _chance(described: DataFrame) -> tuple[int, dict[str, float]]:
    """The number of ads, and per field how often two of them agree by chance."""
    long_text = F.size("phrases") >= LONG_TEXT
    values = {
        "car": F.xxhash64(*schema.PEER_KEYS, "year", F.floor(F.col("mileage") / (2 * MILEAGE_GAP))),
        "price": F.when(F.col("price") > 0, F.floor(F.log("price") / math.log(PRICE_FACTOR))),
        **{c: F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in SAME_VALUE},
        "long_text": F.when(long_text, F.xxhash64("phrases")), "short_text": F.when(~long_text, F.xxhash64("phrases")),
    }
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), value.cast("long").alias("value")) for name, value in values.items()]))
    counts = described.select(each.alias("v")).where("v.value IS NOT NULL").groupBy("v.field", "v.value").agg(F.count("*").cast("double").alias("n"))
    found = counts.groupBy("field").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same")).collect()
    total = next((int(r.n) for r in found if r.field == "car"), 0)
    return total, {r.field: min(r.same / r.n ** 2, 0.99) for r in found}


def fit_agreement(patterns: list[tuple[tuple[bool | None, ...], int]], chance: list[float], chance_pairs: float,
                  rounds: int = 50) -> tuple[float, list[float]]:
    """How many pairs are one car, and how often such pairs agree in each field.

    ``patterns`` counts the compared pairs by the fields they agree in. Expectation
    and maximisation take turns. The fit starts from 20 imagined pairs that agree in
    nine of ten fields and keeps them, so that a few pairs can't turn it over.
    """
    same_car, agree = 1.0, [0.9] * len(chance)
    for _ in range(rounds):
        weights = []
        for pattern, n in patterns:
            one_car, by_chance = same_car, chance_pairs
            for known, m, u in zip(pattern, agree, chance):
                if known is not None:
                    one_car, by_chance = one_car * (m if known else 1 - m), by_chance * (u if known else 1 - u)
            weights.append((pattern, n * one_car / (one_car + by_chance)))
        same_car = max(1.0, sum(w for _, w in weights))
        for i in range(len(agree)):
            yes, no = (sum(w for pattern, w in weights if pattern[i] is known) for known in (True, False))
            agree[i] = (yes + 18) / (yes + no + 20)
    return same_car, agree


def match_ads(ads: DataFrame, store: TableStore) -> DataFrame:
    """``car_id`` for every ad: the smallest id among the ads of its car.

    An ad without make, model or at least two words of text stands for itself, and so
    does one that nothing matches. Ads equal in all that is compared are compared once.
    """
    described = store.stage(_described(ads), "reposts_described")
    total, chance = _chance(described)
    offers = store.stage(described.groupBy("offer").agg(
        F.count("*").alias("ads"), *[F.first(c).alias(c) for c in COMPARED]), "reposts_offers")
    x, y = (offers.select(F.col("offer").alias(end), F.struct(*COMPARED).alias(name)) for end, name in (("a", "x"), ("b", "y")))
    compared = store.stage(_pairs(offers).join(x, "a").join(y, "b").select("a", "b", *_agreements()), "reposts_compared")
    # At most three values a field, whatever the number of ads.
    patterns = [(tuple(r[f] for f in FIELDS), r["count"]) for r in compared.groupBy(*FIELDS).count().collect()]
    by_chance = [chance.get(f, 0.5) for f in FIELDS]
    chance_pairs = max(1.0, total * total / 2 * chance.get("car", 1.0))
    same_car, agree = fit_agreement(patterns, by_chance, chance_pairs)
    odds = F.lit(math.log(same_car / chance_pairs))
    for field, m, u in zip(FIELDS, agree, by_chance):
        odds += F.when(F.col(field), math.log(m / u)).when(~F.col(field), math.log((1 - m) / (1 - u))).otherwise(0.0)
    cars = connected(compared.where(odds >= math.log(LEAST_ODDS)).select("a", "b"), store)
    members = described.select(schema.ID, F.col("offer").alias("node")).join(cars, "node")
    named = members.join(members.groupBy("component").agg(F.min(schema.ID).alias("car_id")), "component")
    return ads.select(schema.ID).join(named.select(schema.ID, "car_id"), schema.ID, "left").select(
        schema.ID, F.coalesce("car_id", schema.ID).alias("car_id"))


def match_reposted_ads(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The newest version of every ad with the car it offers, so that cars posted again count once."""
    store = store_for(spark, source_dir, output_root)
    columns = [schema.ID, schema.VERSION_DATE, *[c for c in schema.AD_COLUMNS if c not in (schema.ID, schema.VERSION_DATE)]]
    return match_ads(store.stage(latest_ads(spark, source_dir, columns)[0], "reposts_ads"), store)
