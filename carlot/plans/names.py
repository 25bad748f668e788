"""Map misspelt and padded-out makes and models to their usual names.

A name is taken for a slip of a far more frequent one that is a single edit away.
Candidates are found through an index of deletions: two names one edit apart
become equal when one character is left out of either or both, so equal keys are
joined and the few pairs that meet are verified. No name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.batch import LEAN_COLUMNS, latest_ads, store_for
from carlot.sources.tables import TableStore

#: How many times the ads of a slip its usual name has.
TIMES = 20


def comparable(name: str) -> Column:
    """Lower case, without outer white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _each_place(shortened: int, change) -> Column:
    """``change`` at every place of ``name`` that has ``shortened`` characters after it."""
    last = F.length("name") - shortened
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), change)).otherwise(F.array().cast("array<string>"))


def _rest(after: Column) -> Column:
    return F.substring("name", after, F.length("name"))


def _deletions() -> Column:
    return F.array_union(F.array("name"), _each_place(0, lambda i: F.concat(F.left("name", i - 1), _rest(i + 1))))


def _swaps() -> Column:
    def swap(i: Column) -> Column:
        one, two = F.substring("name", i, F.lit(1)), F.substring("name", i + 1, F.lit(1))
        return F.when(~F.concat(one, two).rlike("[0-9]"), F.concat(F.left("name", i - 1), two, one, _rest(i + 2)))

    return _each_place(1, swap)


def _starts() -> Column:
    """The name up to each white space in it."""
    return _each_place(1, lambda i: F.when(F.substring("name", i + 1, F.lit(1)).rlike(r"(?U)^\s$"), F.left("name", i)))


def usual_names(names: DataFrame, store: TableStore, scope: list[str], padded: bool = False) -> DataFrame:
    """``scope``, ``name`` and the ``usual`` name it stands for, only for names that are repaired.

    ``names`` has one row per name within ``scope``, with its ``ads``. Edits that
    involve a digit don't count: A4 is no slip of A3. With ``padded``, a name that
    goes on after a usual one and white space is repaired too.
    """
    keyed = names.select(*scope, "name", "ads", F.explode(_deletions()).alias("key"))
    other = keyed.select(*scope, F.col("name").alias("other"), F.col("ads").alias("other_ads"), "key")
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("name", "other")]
    edited = keyed.join(other, [*scope, "key"]).where(F.levenshtein("name", "other", 1) == 1).where(digits[0] == digits[1])
    moved = F.concat(_swaps(), _starts()) if padded else _swaps()
    exact = names.select(*scope, "name", "ads", F.explode(moved).alias("other")).join(
        names.select(*scope, F.col("name").alias("other"), F.col("ads").alias("other_ads")), [*scope, "other"])
    pairs = edited.select(*exact.columns).unionByName(exact).where(F.col("other_ads") >= TIMES * F.col("ads"))
    links = store.stage(pairs.groupBy(*scope, "name").agg(
        F.min(F.struct((-F.col("other_ads")).alias("minus_ads"), "other")).alias("best")).select(*scope, "name", F.col("best.other").alias("usual")), "usual_names")
    # Every step leads to a name with twenty times the ads, so chains are short; each round halves them.
    while True:
        onward = links.select(*scope, F.col("name").alias("usual"), F.col("usual").alias("next"))
        further = links.join(onward, [*scope, "usual"], "left")
        if further.where("next IS NOT NULL").isEmpty():
            return links
        links = store.stage(further.select(*scope, "name", F.coalesce("next", "usual").alias("usual")), "usual_names")


def _most_frequent(names: DataFrame, keys: list[str], spelling: str, alias: str) -> DataFrame:
    counts = names.groupBy(*keys, spelling).agg(F.sum("ads").alias("n"))
    best_first = Window.partitionBy(*keys).orderBy(F.desc("n"), spelling)
    return counts.withColumn("place", F.row_number().over(best_first)).where("place = 1").select(*keys, F.col(spelling).alias(alias))


def repair_names(ads: DataFrame, store: TableStore) -> DataFrame:
    """Every stored make and model with its number of ads and their usual spelling."""
    named = ads.where("make IS NOT NULL AND model IS NOT NULL").groupBy(*schema.PEER_KEYS).agg(F.count("*").alias("ads"))
    named = store.stage(named.select("*", comparable("make").alias("make_name"), comparable("model").alias("model_name")), "peer_names")
    makes = store.stage(named.groupBy(F.col("make_name").alias("name")).agg(F.sum("ads").alias("ads")), "makes")
    slips = usual_names(makes, store, [], padded=True).toDF("make_name", "usual")
    named = store.stage(named.join(slips, "make_name", "left").withColumn("in_make", F.coalesce("usual", "make_name")).drop("usual"), "peer_names")
    models = store.stage(named.groupBy("in_make", F.col("model_name").alias("name")).agg(F.sum("ads").alias("ads")), "models")
    slips = usual_names(models, store, ["in_make"]).toDF("in_make", "model_name", "usual")
    named = named.join(slips, ["in_make", "model_name"], "left").withColumn("as_model", F.coalesce("usual", "model_name"))
    make_spelling = _most_frequent(named, ["make_name"], "make", "usual_make").withColumnRenamed("make_name", "in_make")
    model_spelling = _most_frequent(named, ["in_make", "model_name"], "model", "usual_model").withColumnRenamed("model_name", "as_model")
    return named.join(make_spelling, "in_make").join(model_spelling, ["in_make", "as_model"]).select(
        *schema.PEER_KEYS, "ads", "usual_make", "usual_model")


def repair_peer_names(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The usual make and model behind every spelling among the deduplicated ads."""
    return repair_names(latest_ads(spark, source_dir, LEAN_COLUMNS)[0], store_for(spark, source_dir, output_root))
