"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of all characters divided
by its present share. Every document is repeated a Poisson-distributed number of
times with that mean, found by inverting the distribution at a uniform number
hashed from the document's id and a seed. Rates below one thin a source out,
rates above one repeat it. A rerun, or a task retried after a lost executor,
makes the same copies. All copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.storage import broadcast_if_small, durable
from carlot.sources.tables import read_table


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     temperature: float = 0.7) -> DataFrame:
    """``source`` and its mean number of copies ``rate``; the total volume stays about the same.

    ``weights`` gives relative target weights by source, and sources it leaves
    out get none. Without it, a source's weight is its volume to the power
    ``temperature``, which lifts small sources. A null source is one of its own.
    """
    volumes = durable(
        documents.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("volume")))
    if weights is None:
        wanted = volumes.withColumn("weight", F.pow("volume", F.lit(float(temperature))))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        wanted = volumes.join(given, "source", "left").fillna(0.0, ["weight"])
    total = wanted.agg(F.sum("volume").alias("v"), F.sum("weight").alias("w")).first()
    scale = (total["v"] or 0) / (total["w"] or 1)
    return durable(wanted.select("source", (F.col("weight") / F.col("volume") * scale).alias("rate")))


def poisson_count(uniform: Column, rate: Column) -> Column:
    """The smallest count whose cumulative Poisson probability reaches ``uniform``.

    The terms are added in logarithms, so large rates don't underflow; the sum
    ends 12 standard deviations above the mean, beyond any double below one.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0).alias("count"), (-rate).alias("log_term"), F.exp(-rate).alias("reached"))

    def step(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(rate) - F.log(k.cast("double"))
        more = F.struct(k.alias("count"), log_term.alias("log_term"), (state["reached"] + F.exp(log_term)).alias("reached"))
        return F.when(state["reached"] < uniform, more).otherwise(state)

    counted = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])
    return F.when(rate > 0, counted).otherwise(F.lit(0))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every copy of every row as struct ``doc`` with its ``copy`` number from 1, in random order.

    Rows without an id draw by their text. Repeated rows draw alike.
    """
    rows = documents.select(F.struct("*").alias("doc"))
    rated = rows.join(broadcast_if_small(rates), F.col("doc.source").eqNullSafe(F.col("source")))
    identity = F.coalesce(F.col("doc.doc_id").cast("string"), F.col("doc.text"))
    # The upper 53 bits of the hash, centred, so that the number is strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) + 0.5) / float(2**53)
    copies = rated.select("doc", F.explode(F.sequence(F.lit(0), poisson_count(uniform, F.col("rate")))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), identity, "copy")
    return copies.where("copy > 0").withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents mixed with small sources lifted, each copy with its number, in training order."""
    return number_copies(read_table(spark, source_dir, "documents"))


def number_copies(documents: DataFrame) -> DataFrame:
    """The documents' columns and ``copy``, with underscores after it if they have a column of that name."""
    number = "copy"
    while number in [c.lower() for c in documents.columns]:
        number += "_"
    return mix_sources(documents, repetition_rates(documents)).select("doc.*", F.col("copy").alias(number))
