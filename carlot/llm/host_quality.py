"""Quality rules judged per host as well as per document.

A document fails on its own if it is very short or repeats itself. A host (the
``source`` of a document) most of whose documents fail one of the rules is itself
unreliable, and then all its documents go. A host with few documents proves little, so failure
rates are shrunk towards the usual rate with a beta prior estimated from all
hosts.

Everything is a Spark expression: the counts come from the text within its row,
and only counts are grouped by host, added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.storage import broadcast_if_small, durable
from carlot.sources.tables import read_table

WHITESPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: The prior counts as at least this many documents, so a few failures never condemn a host.
MIN_PRIOR_WEIGHT = 10.0
MAX_PRIOR_WEIGHT = 1000.0


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts of every text; a null text counts as empty.

    ``n_repeat_words`` are the words inside five-word windows that occur twice or
    more. Windows are compared by a 64-bit hash; only texts where one repeats
    sort them to find their places.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    last_window = F.size("words") - WINDOW
    lines = documents.select(
        "doc_id", "source", text.alias("text"),
        F.when(trimmed != "", F.split(trimmed, f"[{WHITESPACE}]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "").alias("lines"))
    counted = lines.select(
        "doc_id", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last_window >= 0, F.transform(
            F.sequence(F.lit(0), last_window), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
        )).alias("windows"))
    placed = counted.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = placed.withColumn("places", F.sort_array(F.transform(
        F.filter("placed", lambda w, k: (F.get("placed", k - 1)["hash"].eqNullSafe(w["hash"]))
                 | (F.get("placed", k + 1)["hash"].eqNullSafe(w["hash"]))), lambda w: w["at"])))
    # Each window adds its words, less those it shares with the one before it.
    added = F.transform("places", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(at - F.get("places", k - 1), F.lit(WINDOW))))
    words = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return repeated.withColumn("n_repeat_words", F.coalesce(words, F.lit(0).cast("long"))).drop("windows", "placed", "places")


def failing_hosts(judged: DataFrame, rules: tuple[str, ...], most: float = 0.5) -> DataFrame:
    """``source`` of the hosts that fail a rule too often, with the ``failing_rules``.

    ``judged`` has one row per document with a boolean column per rule. Failures
    are counted per rule and host. A rule's prior has the overall failure rate as
    its mean, and its weight follows from how much the hosts' rates vary beyond
    what chance explains, each host counting by its documents. A null source is a
    host of its own.
    """
    hosts = durable(judged.groupBy("source").agg(F.count("*").alias("n"), *[F.count_if(r).alias(r) for r in rules]))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(F.pow("n", F.lit(2))).alias("squares"),
                      *[F.sum(r).alias(r) for r in rules]).first()
    means = {r: ((total[r] or 0) + 0.5) / ((total["n"] or 0) + 1) for r in rules}
    spreads = hosts.agg(*[F.sum(F.col("n") * F.pow(F.col(r) / F.col("n") - means[r], 2)).alias(r) for r in rules]).first()
    failing = []
    for rule, mean in means.items():
        weight = _prior_weight(mean, spreads[rule] or 0.0, total["hosts"], total["n"] or 0, total["squares"] or 0.0)
        rate = (F.col(rule) + mean * weight) / (F.col("n") + weight)
        failing.append(F.when(rate > most, F.lit(rule)))
    return hosts.select("source", F.array_compact(F.array(*failing)).alias("failing_rules")).where(F.size("failing_rules") > 0)


def _prior_weight(mean: float, spread: float, hosts: int, n: int, squares: float) -> float:
    """The beta prior's weight in documents, from the hosts' squared deviations weighted by their documents."""
    chance = mean * (1 - mean)
    beyond = n - squares / n if n else 0
    variance = (spread - (hosts - 1) * chance) / beyond if beyond > 0 else 0
    return min(MAX_PRIOR_WEIGHT, max(MIN_PRIOR_WEIGHT, chance / variance - 1)) if variance > 0 else MAX_PRIOR_WEIGHT


def judge_quality(documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """The counts of every document, whether it failed by itself, and whether it is ``kept``."""
    rules = {"too_short": F.col("n_words") < min_words, "repetitive": 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")}
    judged = durable(text_counts(documents).withColumns(rules).withColumn("base_failed", F.col("too_short") | F.col("repetitive")))
    bad = broadcast_if_small(durable(failing_hosts(judged, tuple(rules)))).select(F.col("source").alias("bad_source"), "failing_rules")
    joined = judged.join(bad, F.col("source").eqNullSafe(F.col("bad_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("failing_rules").isNull()).drop(
        "source", "bad_source", "failing_rules", *rules)


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its host taken into account."""
    return judge_quality(read_table(spark, source_dir, "documents"))
