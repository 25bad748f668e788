"""Peer baselines: average mileage, price and year per (make, model), and attaching them to ads.

Averages are sums divided by counts: whole-number metrics are summed as
integers, prices as doubles, so every value counts however large or small. A
baseline is a partial aggregation, so a hot peer group is pre-aggregated in
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions.hashing import stable_salt
from carlot.schema import GradingRules

METRICS = ["mileage", "price", "year"]

# Largest baseline, in rows, that is broadcast to every task. Beyond it the
# join shuffles both sides, with the ads of each group spread over salts.
MAX_BROADCAST_ROWS = 2_000_000
SALT_BUCKETS = 64

def _usable(c: str, ignore_zero: bool) -> Column:
    return F.nullif(F.col(c), F.lit(0)) if ignore_zero else F.col(c)


def metric_sums(df: DataFrame, keys: list[str] | None = None, ignore_zero: bool = True,
                with_count: bool = True) -> DataFrame:
    """Per peer group: ``sum_<metric>`` and ``n_<metric>`` of the usable values."""
    keys = keys or schema.PEER_KEYS
    aggs = [F.count(F.lit(1)).alias("ads")] if with_count else []
    for m in METRICS:
        value = _usable(m, ignore_zero)
        aggs.append(F.sum(value).alias(f"sum_{m}"))
        aggs.append(F.count(value).alias(f"n_{m}"))
    return df.groupBy(*keys).agg(*aggs)


def mean_from_sum(total: str, count: str, integer: bool) -> Column:
    """Mean from a sum column and a count column, null when the count is 0.

    With ``integer`` the quotient is truncated toward zero by exact integral
    division (``div``); otherwise it is a double.
    """
    if integer:
        mean = F.expr(f"`{total}` div `{count}`").cast("bigint")
    else:
        mean = F.col(total).cast("double") / F.col(count).cast("double")
    return F.when(F.col(count) > 0, mean)


def averages_from_sums(sums: DataFrame, keys: list[str] | None = None,
                       integer_metrics: tuple[str, ...] = ("mileage", "year"),
                       with_count: bool = True) -> DataFrame:
    keys = keys or schema.PEER_KEYS
    cols = [*keys] + (["ads"] if with_count and "ads" in sums.columns else [])
    avgs = [
        mean_from_sum(f"sum_{m}", f"n_{m}", m in integer_metrics).alias(f"avg_{m}")
        for m in METRICS
    ]
    return sums.select(*cols, *avgs)


def peer_baseline(df: DataFrame, keys: list[str] | None = None,
                  integer_metrics: tuple[str, ...] = ("mileage", "year"),
                  ignore_zero: bool = True, with_count: bool = True) -> DataFrame:
    """One row per peer group with ``avg_<metric>`` for mileage, price and year, in one pass.

    Null and (with ``ignore_zero``) zero values are left out metric by metric;
    an average is null when its group has no usable value. Metrics in
    ``integer_metrics`` are truncated toward zero to whole numbers. A null key
    forms its own group, but never matches an ad when attached.
    """
    sums = metric_sums(df, keys, ignore_zero, with_count)
    return averages_from_sums(sums, keys, integer_metrics, with_count)


def baseline_for(df: DataFrame, rules: GradingRules, keys: list[str] | None = None) -> DataFrame:
    """The baseline a rule set grades against.

    ``rules.baseline == "complete"`` keeps only groups with all three
    averages and non-null keys, as inner-joining per-metric averages does.
    """
    integer = tuple(c.column for c in rules.criteria if c.integer_average)
    base = peer_baseline(df, keys, integer_metrics=integer, ignore_zero=rules.ignore_zero,
                         with_count=False)
    if rules.baseline == "complete":
        keys = keys or schema.PEER_KEYS
        complete = [F.col(k).isNotNull() for k in keys] + [F.col(f"avg_{m}").isNotNull() for m in METRICS]
        cond = complete[0]
        for c in complete[1:]:
            cond = cond & c
        base = base.where(cond)
    return base


def peer_baseline_with_zeros(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fractional means over all non-null values, zeros included."""
    return peer_baseline(df, keys, integer_metrics=(), ignore_zero=False, with_count=False)


def metric_average(df: DataFrame, keys: list[str] | None = None,
                   metrics: list[str] | None = None) -> DataFrame:
    """Per (group, metric): fractional mean and count of the values neither null nor zero.

    All metrics are unpivoted into one column and averaged in a single
    aggregation; groups without a usable value of a metric have no row for it.
    """
    keys = keys or schema.PEER_KEYS
    metrics = metrics or METRICS
    long = df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("_m"),
    ).select(*keys, "_m.metric", "_m.value").where(F.col("value") != 0)
    return long.groupBy(*keys, "metric").agg(
        F.avg("value").alias("average"),
        F.count("value").alias("rows"),
    )


def merge_baselines(averages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Combine per-metric averages into one row per group having all three, keys non-null.

    A pivot in one aggregation replaces a chain of inner joins.
    """
    keys = keys or schema.PEER_KEYS
    wide = averages.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("average"))).alias(f"avg_{m}") for m in ["year", "mileage", "price"]]
    )
    return wide.where(F.col("avg_year").isNotNull() & F.col("avg_mileage").isNotNull()
                      & F.col("avg_price").isNotNull())


def baseline_coverage(baseline: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Groups (non-null keys) whose baseline lacks at least one average."""
    keys = keys or schema.PEER_KEYS
    has = {m: F.col(f"avg_{m}").isNotNull() for m in METRICS}
    return (
        baseline.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
        .where(~(has["mileage"] & has["price"] & has["year"]))
        .select(*keys, "ads", has["mileage"].alias("has_mileage"), has["price"].alias("has_price"),
                has["year"].alias("has_year"))
    )


def attach_baseline(ads: DataFrame, baseline: DataFrame, keys: list[str] | None = None,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                    salt_buckets: int = SALT_BUCKETS, id_col: str = schema.ID) -> DataFrame:
    """Left-join each ad to its peer group's averages; ads without a group keep null averages.

    ``baseline`` should be a stored (materialized) table: its row count is
    checked, and it is broadcast only when within ``max_broadcast_rows``.
    A larger baseline is joined by shuffle, with every group's ads spread
    over ``salt_buckets`` salts (derived from the ad id, so retries agree) and
    the group's baseline row copied to each salt; a hot group then never lands
    in one task. Keys compare exactly, and null keys match nothing.
    """
    keys = keys or schema.PEER_KEYS
    extra = [c for c in baseline.columns if c not in keys]
    order = ads.columns + [c for c in extra if c not in ads.columns]
    if baseline.count() <= max_broadcast_rows:
        joined = ads.join(F.broadcast(baseline), keys, "left")
    else:
        salted_ads = ads.withColumn("_salt", stable_salt(F.col(id_col), salt_buckets))
        salted_base = baseline.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        )
        joined = salted_ads.join(salted_base, keys + ["_salt"], "left").drop("_salt")
    return joined.select(*order)
