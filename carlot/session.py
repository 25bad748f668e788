"""Session helpers: where outputs and checkpoints live, and a ready session.

Jobs never pick machine-local folders. Outputs go under the folder named by
the ``spark.carlot.outputDir`` setting, or else a ``carlot`` folder in the
session's warehouse directory (shared storage on a cluster). Checkpoints go to
the folder the cluster names in ``spark.checkpoint.dir``; only when that is
unset does the library choose one under the output folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.carlot.outputDir"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and files this library writes."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/carlot"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; set under the output root only when unset.

    The setting itself is used (not the per-session subfolder Spark makes for
    RDD checkpoints), so stream checkpoints and staged stages keep their
    place across sessions and a restarted job resumes.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = output_root(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """A short, stable name for an input folder, so outputs of different inputs never mix."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    base = os.path.basename(path.rstrip("/")) or "data"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def build_session(master: str = "local[*]", app_name: str = "carlot",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed shuffle partitions; the session time zone is UTC so dates
    derived from timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
