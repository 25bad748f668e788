"""Points and deal labels: compare each ad with its peer averages by the rules' margins.

Every comparison is strict, and a comparison with a null side earns no point.
All of it is plain column arithmetic inside the same projection as the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot import schema
from carlot.schema import Criterion, GradingRules


def used_value(c: Criterion) -> Column:
    """The ad's value as compared: zero as missing if the rule says so, then its substitute."""
    value = F.nullif(F.col(c.column), F.lit(0)) if c.zero_is_missing else F.col(c.column)
    if c.missing_value is not None:
        value = F.coalesce(value, F.lit(c.missing_value).cast(_value_type(c)))
    return value


def used_average(c: Criterion, avg_col: str | None = None) -> Column:
    avg = F.col(avg_col or f"avg_{c.column}")
    if c.missing_average is not None:
        avg = F.coalesce(avg, F.lit(c.missing_average))
    return avg


def _value_type(c: Criterion) -> str:
    return "double" if c.column == "price" else "int"


def gap(c: Criterion) -> Column:
    """How far the ad beats its average: average minus value when lower is better, else the reverse."""
    if c.better == "lower":
        return used_average(c) - used_value(c)
    return used_value(c) - used_average(c)


def point(c: Criterion) -> Column:
    """1 when the gap strictly exceeds the margin, else 0 (also when a side is null)."""
    return F.when(gap(c) > F.lit(c.margin), 1).otherwise(0)


def score_columns(rules: GradingRules) -> dict[str, Column]:
    return {f"{c.column}_score": point(c) for c in rules.criteria}


def score_ads(with_baseline: DataFrame, rules: GradingRules) -> DataFrame:
    """Add ``<metric>_score`` 0/1 columns to ads that carry their peer averages."""
    return with_baseline.withColumns(score_columns(rules))


def label_for(points: Column, labels: tuple[str, ...] | list[str] = tuple(schema.LABELS)) -> Column:
    """Label for a number of points (0 Bad ... 3 Good); null for any other total."""
    expr = None
    for n, label in enumerate(labels):
        expr = F.when(points == n, F.lit(label)) if expr is None else expr.when(points == n, F.lit(label))
    return expr


def total_points(rules: GradingRules) -> Column:
    total = None
    for c in rules.criteria:
        total = F.col(f"{c.column}_score") if total is None else total + F.col(f"{c.column}_score")
    return total


def label_deal(scored: DataFrame, rules: GradingRules, points_col: str | None = None) -> DataFrame:
    """Add ``deal`` from the sum of the score columns (and ``points`` when asked)."""
    points = total_points(rules)
    out = scored
    if points_col:
        out = out.withColumn(points_col, points)
        points = F.col(points_col)
    return out.withColumn("deal", label_for(points, rules.labels))


def deal_column(rules: GradingRules) -> Column:
    """The deal label computed straight from the averages, without score columns."""
    total = None
    for c in rules.criteria:
        total = point(c) if total is None else total + point(c)
    return label_for(total, rules.labels)


def attach_scores(ads: DataFrame, scores: DataFrame, key: str = schema.ID) -> DataFrame:
    """Join a stored score table back to ads by id; ads without scores get nulls."""
    extra = [c for c in scores.columns if c != key]
    return ads.join(scores, key, "left").select(*ads.columns, *extra)


def impute_missing(df: DataFrame, rules: GradingRules = schema.GUARDED) -> DataFrame:
    """Values as the production rules compare them: zero as unknown, then the fallback."""
    out = {}
    for c in rules.criteria:
        out[f"{c.column}_used"] = used_value(Criterion(
            c.column, c.better, c.margin, c.missing_value, c.missing_average,
            c.integer_average, zero_is_missing=True,
        ))
    return df.select(schema.ID, *[v.alias(k) for k, v in out.items()])


def filter_nonzero(df: DataFrame, metric: str = "price") -> DataFrame:
    """Rows whose metric is neither null nor zero; negative values stay."""
    return df.where(F.col(metric) != 0)
