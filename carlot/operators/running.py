"""Running totals and maxima along an order, for keys of any size.

A window function hands all rows of a key to one task. Here the rows are cut
into ranges of the order instead: each range works on its own rows, and what a
key brought in from earlier ranges is added from a table of at most one row per
range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.sources.tables import TableStore


def running(df: DataFrame, store: TableStore, keys: list[str], order: list[str], sums: dict[str, str] | None = None,
            newest: dict[str, str] | None = None, ranges: int | None = None) -> DataFrame:
    """Add running values per key: ``sums`` and ``newest`` map new columns to the columns they are taken from.

    A sum includes the row itself; a ``newest`` value is the greatest one of all
    rows before it, null for the first. Keys must not be null, and ``order`` must
    be unique within a key.
    """
    sums, newest = sums or {}, newest or {}
    rows = df.repartitionByRange(ranges, *keys, *order) if ranges else df.repartitionByRange(*keys, *order)
    placed = store.stage(rows.withColumn("_range", F.spark_partition_id()), "running")
    totals = placed.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(f"_{name}") for name, c in sums.items()], *[F.max(c).alias(f"_{name}") for name, c in newest.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a range can have begun before it.
    begun = totals.select(
        *keys, "_range", F.count("*").over(earlier).alias("_ranges"),
        *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums],
        *[F.max(f"_{name}").over(earlier).alias(f"_{name}") for name in newest]).where("_ranges > 0").drop("_ranges")
    here = Window.partitionBy("_range", *keys).orderBy(*order)
    within = placed.withColumns({
        **{name: F.sum(c).over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for name, c in sums.items()},
        **{name: F.max(c).over(here.rowsBetween(Window.unboundedPreceding, -1)) for name, c in newest.items()}})
    joined = within.join(F.broadcast(begun), [*keys, "_range"], "left")

    def whole(name: str) -> Column:
        if name in newest:
            return F.greatest(name, f"_{name}")
        return F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(F.coalesce(name, F.lit(0)) + F.col(f"_{name}"))

    return joined.select(*df.columns, *[whole(name).alias(name) for name in (*sums, *newest)])
