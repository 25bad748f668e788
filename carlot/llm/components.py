"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.storage import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction does not matter,
    and links with a null end are ignored. Alternates two steps until nothing
    changes: point every larger neighbour of a node at the smallest one, then
    point the smaller neighbours (and the node) at it. Paths shrink by half or
    more each time, so long chains need few rounds. The links stay distributed
    and are written to shared storage every round.
    """
    edges = durable(_downward(links.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        stars = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = stars.groupBy("a").agg(F.min("b").alias("root"))
        joined = stars.join(least, "a")
        edges = durable(_downward(
            least.select("a", F.col("root").alias("b"))
            .unionByName(joined.select(F.col("b").alias("a"), F.col("root").alias("b")))))
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
