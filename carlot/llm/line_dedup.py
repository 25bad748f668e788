"""Drop lines that many documents share, keeping them in one document.

Boilerplate such as navigation bars and footers repeats across documents. A
line's key is the line without surrounding ASCII whitespace and with A-Z in
lower case. Keys long enough and found in enough documents stay only in the
document with the largest id that holds them.

Only line hashes are shuffled: they are range-partitioned by (hash, document),
so a line that a third of all documents share is spread over many tasks, and
each task streams its sorted slice once. The result is one compressed bitmap
per changed document instead of its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.llm.storage import durable
from carlot.sources.tables import read_table

WHITESPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shared_line_bitmaps(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``keep`` for every document that loses lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line from the first, set
    where the line stays; lines past its end stay. Null and empty texts have no
    line to drop. Rows without an id are left whole. Rows that share an id count
    as one document, but each text among them has its own bitmap.
    """
    key = F.translate(F.btrim("line", F.lit(WHITESPACE)), UPPER, LOWER)
    hashes = (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", "text", F.xxhash64("text").alias("digest"))
        .select("doc_id", "digest", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc_id", "digest", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        # Two independent 64-bit hashes: no clash to expect among trillions of lines.
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "digest", "position")
    )
    order = [F.col("h1"), F.col("h2"), F.col("doc_id").desc()]
    slices = durable(
        hashes.repartitionByRange(*order).sortWithinPartitions(*order, "position")
        .withColumn("slice", F.spark_partition_id())
    )
    borders = _borders(slices.mapInArrow(
        _slice_ends, "slice int, first array<long>, first_documents long, last array<long>, last_documents long"))

    def drops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _dropped_lines(batches, borders, min_documents)

    return (
        slices.mapInArrow(drops, "doc_id long, digest long, position int")
        .groupBy("doc_id", "digest").agg(F.collect_set("position").alias("dropped"))
        .select("doc_id", "digest", _bitmap("dropped").alias("keep"))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(h1, h2, doc_id, digest, position, slice) of every row, one batch in memory at a time."""
    return chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)


_KEY, _DOCUMENT = itemgetter(0, 1), itemgetter(2)


def _slice_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last key of a slice, with how many documents hold each in it."""
    first = last = None
    number = 0
    for key, lines in groupby(_rows(batches), _KEY):
        head = next(lines)
        number = head[5]
        count = sum(1 for _ in groupby(chain([head], lines), _DOCUMENT))
        last = (list(key), count)
        first = first or last
    if first:
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array([number], pa.int32()),
            "first": pa.array([first[0]], pa.list_(pa.int64())), "first_documents": pa.array([first[1]], pa.int64()),
            "last": pa.array([last[0]], pa.list_(pa.int64())), "last_documents": pa.array([last[1]], pa.int64()),
        })


def _borders(ends: DataFrame) -> dict[int, tuple]:
    """Per slice: documents holding its first key in earlier slices, its last key, and documents holding that later.

    Reads one row per slice; a slice is one shuffle partition.
    """
    rows = sorted(ends.collect(), key=itemgetter("slice"))

    def carried(rows: list, near: str, far: str) -> list[int]:
        """For each slice, documents of its ``near`` key in the slices before it, in the order given."""
        counts, key, total = [], None, 0
        for r in rows:
            counts.append(total if r[near] == key else 0)
            total = r[f"{far}_documents"] + (counts[-1] if r[near] == r[far] else 0)
            key = r[far]
        return counts

    before = carried(rows, "first", "last")
    after = carried(rows[::-1], "last", "first")[::-1]
    return {r["slice"]: (b, tuple(r["last"]), a) for r, b, a in zip(rows, before, after)}


def _dropped_lines(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple],
                   min_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop. A key's documents arrive largest id first; the first keeps its lines.

    The next ones wait until the key has been seen in ``min_documents``
    documents, so at most that many are held.
    """
    out: list[tuple[int, int, int]] = []
    is_first = True
    for key, lines in groupby(_rows(batches), _KEY):
        head = next(lines)
        before, last_key, after = borders[head[5]]
        seen, is_first = before if is_first else 0, False
        waiting: list[tuple[int, int, int]] = []
        for _, run in groupby(chain([head], lines), _DOCUMENT):
            seen += 1
            if seen > 1:
                waiting.extend(line[2:5] for line in run)
            if seen >= min_documents:
                out += waiting
                waiting = []
                if len(out) >= 50_000:
                    yield _positions(out)
                    out = []
        if key == last_key and seen + after >= min_documents:
            out += waiting
    yield _positions(out)


def _positions(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([r[0] for r in rows], pa.int64()), "digest": pa.array([r[1] for r in rows], pa.int64()),
        "position": pa.array([r[2] for r in rows], pa.int32())})


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(positions: np.ndarray) -> bytes:
        bits = np.ones((positions.max() // 8 + 1) * 8, np.uint8)
        bits[positions] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return dropped.map(pack)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
    def apply(text: str | None, keep: bytes | None) -> tuple[str | None, int]:
        if text is None or keep is None:
            return text, 0
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        kept = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
        return "\n".join(kept), len(lines) - len(kept)

    return pd.DataFrame([apply(t, k) for t, k in zip(text, keep)], columns=["text", "n_dropped"])


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``documents`` as struct ``doc``, with its ``kept`` text and ``n_dropped`` lines.

    Only changed texts pass through Python.
    """
    rows = documents.select(F.struct("*").alias("doc"))
    maps = bitmaps.select(F.col("doc_id").alias("changed_id"), "digest", "keep")
    same_text = (F.col("doc.doc_id") == F.col("changed_id")) & (F.xxhash64("doc.text") == F.col("digest"))
    joined = rows.join(maps, same_text, "left")
    changed = joined.withColumn("cut", _kept_text(F.when(F.col("keep").isNotNull(), F.col("doc.text")), "keep"))
    return changed.select(
        "doc", F.when(F.col("keep").isNotNull(), F.col("cut.text")).otherwise(F.col("doc.text")).alias("kept"),
        F.coalesce("cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of lines, how many are dropped, and the SHA-256 of the text that stays."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cut = apply_bitmaps(documents, shared_line_bitmaps(documents))
    return cut.select(
        "doc.doc_id",
        F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
