"""Records of backslash-escaped text files that may span several lines.

A line that ends in an odd number of backslashes goes on in the next one. Each
task joins the lines of its part of a file. A record may also begin in one part
and end in the next, so the first record of a part and an unfinished last one
are put together afterwards; that is at most two records a part.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ship this module with its tasks, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "file string, start long, number long, open boolean, line string"


def goes_on(line: str) -> bool:
    return (len(line) - len(line.rstrip("\\"))) % 2 == 1


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records within each part of a file: their number from 0, and whether the part ends before they do."""
    place, number, lines = None, 0, []
    for batch in batches:
        found = []

        def end(unfinished: bool) -> None:
            nonlocal number
            found.append((*place, number, unfinished, "\n".join(lines)))
            number += 1
            lines.clear()

        for *here, line in zip(*(column.to_pylist() for column in batch.columns)):
            if here != place:
                if lines:
                    end(True)
                place, number = here, 0
            lines.append(line)
            if not goes_on(line):
                end(False)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, _TYPES)], _NAMES)
    if lines:
        yield pa.record_batch([pa.array([v], t) for v, t in zip((*place, number, True, "\n".join(lines)), _TYPES)], _NAMES)


_NAMES = ["file", "start", "number", "open", "line"]
_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record at ``path`` (plain or compressed) as ``line``, with its line breaks."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    pieces = lines.mapInArrow(join_lines, PIECES)
    at_edge = F.col("open") | ((F.col("number") == 0) & (F.col("start") > 0))
    in_file = Window.partitionBy("file").orderBy("start", "number")
    begins = (~F.coalesce(F.lag("open").over(in_file), F.lit(False))).cast("int")
    edges = pieces.where(at_edge).withColumn("begins", begins).withColumn("record", F.sum("begins").over(in_file))
    parts = F.array_sort(F.collect_list(F.struct("start", "number", "line")))
    joined = edges.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
    return pieces.where(~at_edge).select("line").unionByName(joined.select("line"))
