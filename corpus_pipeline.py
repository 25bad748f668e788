"""From raw documents to a training corpus, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last repeats documents to reach the target mix. Every
stage is written before the next one starts, so a failure repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import decontamination, language_id, line_dedup, mixing, simhash_dedup
from carlot.session import checkpoint_root
from carlot.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, empty and letterless texts.

    If no document says what language it is in, every text with a letter stays.
    """
    model = language_id.learn_languages(docs.where(F.col("lang") != language_id.UNKNOWN))
    if not model.languages:
        return docs.where(F.udf(language_id.has_letter, "boolean", useArrow=True)("text"))
    found = language_id.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines found in three documents or more from all but one of them."""
    cut = line_dedup.apply_bitmaps(docs, line_dedup.shared_line_bitmaps(docs))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep one row: that with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so rows are told apart by id and text together;
    rows equal in both are reduced to one at the end.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("key")
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", key)
    groups = simhash_dedup.near_duplicate_groups(numbered, shingle_words=4, max_distance=4, carried=("key",))
    chosen = groups.groupBy("component_id").agg(F.min("key").alias("key"))
    rows = docs.select(key, F.struct("*").alias("doc"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that quote ten words or more of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, source_dir, "benchmark"))
    return found.where("found.n_hit = 0").select("doc.*")


def mix_to_target(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Thin out large sources, repeat small ones and shuffle."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs)).select("doc.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the corpus.

    Stages are written to a new folder under the checkpoint folder; each is
    removed once the next one is complete, and the last stays for the caller.
    """
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs, previous = read_table(spark, source_dir, "documents"), None
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if previous:
            _remove(spark, previous)
        previous = path
    return docs


def _remove(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
