"""Input tables and the stored tables jobs write between stages."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.session import checkpoint_root, dataset_tag, output_root


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input with fewer splits than the session's cores over all of them.

    A table stored as one large row group is read by a single task, and so is
    every row-wise step before the first shuffle (cleaning, JSON parsing,
    map-side aggregation). An input with enough splits is returned as it is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


def files_digest(spark: SparkSession, path: str) -> str:
    """Changes when a file at ``path``, or in that folder, is added, removed or written anew."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    found = sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha256(repr(found).encode("utf-8")).hexdigest()


def read_ads(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The ads dump with the declared column types, optionally pruned to ``columns``."""
    df = read_table(spark, source_dir, "car_ads")
    cols = columns or schema.AD_COLUMNS
    return df.select(*[F.col(c).cast(dict(schema.AD_FIELDS)[c]).alias(c) for c in cols])


class TableStore:
    """Parquet tables under one folder, written whole and read back.

    Writing a stage and reading it back cuts the lineage, so a lost executor
    only recomputes the stage being written, and gives later joins the real
    size of the table. Each write replaces the table (``mode="overwrite"``)
    unless the caller appends.
    """

    def __init__(self, spark: SparkSession, root: str, tag: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tag = tag
        # Work folders (staged stages, stream checkpoints) are named after the
        # store's root too, so two stores never share one.
        self.work_key = f"{tag}-{hashlib.sha1(self.root.encode('utf-8')).hexdigest()[:8]}"

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "TableStore":
        """A store for the outputs derived from one input folder."""
        base = (root or output_root(spark)).rstrip("/")
        tag = dataset_tag(source_dir)
        return cls(spark, f"{base}/{tag}", tag)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None, only_partitions: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` and read it back.

        An overwrite replaces the whole table, or with ``only_partitions`` just
        the partitions present in ``df`` (the others are kept).
        """
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "dynamic" if only_partitions else "static"
            )
        writer.save(self.path(name))
        # A partitioned table without rows has no file to take a schema from.
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def finished(self, name: str) -> str | None:
        """Where a complete attempt at ``write_once`` of table ``name`` is stored, if there is one."""
        complete = (a for a in sorted(self.folders(name)) if self.exists(f"{name}/{a}/_SUCCESS"))
        return next((self.path(f"{name}/{a}") for a in complete), None)

    def write_once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Table ``name``, made and written only if no complete one is stored.

        Every attempt writes to a folder of its own, so jobs running at the same
        time never overwrite each other.
        """
        if path := self.finished(name):
            return self.spark.read.parquet(path)
        return self.write(make(), f"{name}/{uuid.uuid4().hex}")

    def folders(self, name: str) -> list[str]:
        """Names of the folders in folder ``name``; none if it does not exist."""
        if not self.exists(name):
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        return [f.getPath().getName() for f in found if f.isDirectory()]

    def work_path(self, kind: str, label: str) -> str:
        """A folder under the session's checkpoint folder that belongs to this store."""
        return f"{checkpoint_root(self.spark)}/carlot/{self.work_key}/{kind}/{label}"

    def stage_path(self, label: str) -> str:
        """A new folder for one intermediate result, kept apart by application.

        The folders of an application can be removed once it has ended.
        """
        application = self.spark.sparkContext.applicationId
        return self.work_path("stage", f"{application}/{label}-{uuid.uuid4().hex[:12]}")

    def checkpoint_path(self, job: str) -> str:
        """Checkpoint location of a streaming job writing into this store.

        The location carries a generation id kept with the store's outputs: if
        the outputs are removed, the next run starts a new checkpoint instead
        of trusting state that describes outputs which no longer exist.
        """
        marker = f"_streams/{job}"
        if self.exists(marker):
            generation = self.spark.read.text(self.path(marker)).first()[0]
        else:
            generation = uuid.uuid4().hex
            self.spark.createDataFrame([(generation,)], "g string").coalesce(1).write.mode(
                "overwrite").text(self.path(marker))
        return self.work_path("streams", f"{job}/{generation}")

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an intermediate result in the checkpoint folder and read it back."""
        path = self.stage_path(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
