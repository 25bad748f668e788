"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.sources.tables import TableStore


def connected(links: DataFrame, store: TableStore) -> DataFrame:
    """``node`` and ``component``, the smallest node of its group, for every node of links ``a``-``b``.

    Each step gives a node the smallest component among its neighbours, then the
    component that this one has itself by now, so long chains shorten quickly. A
    node linked with itself alone is a group of its own.
    """
    both = store.stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found = store.stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        near = both.join(found.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        least = store.stage(found.join(near, "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("before")), "components")
        jump = least.select(F.col("node").alias("next"), F.col("next").alias("component"))
        after = store.stage(least.join(jump, "next").select("node", "component", (F.col("component") != F.col("before")).alias("moved")), "components")
        found = after.select("node", "component")
        if after.where("moved").isEmpty():
            return found
