"""Near-duplicate documents by SimHash, found through a Gray-ordered hierarchical index.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

The index over the distinct fingerprints has these levels:

1. Fingerprints are cut into two more blocks than bits may differ, so two linked
   ones agree on at least two whole blocks. Each pair of blocks is a masked bit
   pattern; fingerprints sharing it form a node.
2. Within a node, fingerprints are sorted by Gray rank, which puts similar ones
   side by side, and neighbours are grouped under masks of the bits they share.
3. A search adds up the differences to those shared bits on the way down and
   leaves out every group that already exceeds the limit.

Nodes are range-partitioned together with the Gray rank, so a node that holds a
large share of all fingerprints is cut into segments over many tasks; segments
of one node are then compared with each other unless their shared bits rule it
out. Tasks report links that join what they found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.components import connected_components
from carlot.llm.storage import durable
from carlot.sources.tables import read_table

BITS = 64
SEED = 42
FANOUT = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, as an unsigned number.

    Words are separated by ASCII whitespace and A-Z is lower-cased. A bit is set
    if more than half of the shingle hashes (XXH64), repeats included, have it. A
    text with fewer words than a shingle is hashed whole; one with none gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed long) and the ``carried`` columns of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("bits"), *carried)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def block_masks(max_distance: int) -> list[int]:
    """Masks of every two of ``max_distance + 2`` blocks; codes within the distance agree on one of them."""
    cuts = np.linspace(0, BITS, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


class GrayIndex:
    """Search tree over codes in Gray order; each node knows the bits all its codes share."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        zeros = np.zeros(len(codes), np.uint64)
        self.levels = [(codes, ~zeros)]  # (shared pattern, mask of shared bits), leaves first
        ones, every = codes, codes
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, every = np.bitwise_or.reduceat(ones, starts), np.bitwise_and.reduceat(every, starts)
            self.levels.append((every, ~(ones ^ every)))
        self.alive = [np.ones(len(pattern), bool) for pattern, _ in self.levels]

    def take_near(self, code: np.uint64, max_distance: int) -> np.ndarray:
        """Positions of the codes within the distance, which leave the index."""
        nodes = np.flatnonzero(self.alive[-1])
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[depth]
            near = np.bitwise_count((pattern[nodes] ^ code) & mask[nodes]) <= max_distance
            nodes = nodes[near]
            if depth and len(nodes):
                children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                children = children[children < len(self.levels[depth - 1][0])]
                nodes = children[self.alive[depth - 1][children]]
        self._remove(nodes)
        return nodes

    def _remove(self, leaves: np.ndarray) -> None:
        self.alive[0][leaves] = False
        for depth in range(1, len(self.levels)):
            leaves = np.unique(leaves // FANOUT)
            below = self.alive[depth - 1]
            leaves = np.array([n for n in leaves if not below[n * FANOUT:(n + 1) * FANOUT].any()], np.int64)
            if not len(leaves):
                return
            self.alive[depth][leaves] = False


def spanning_links(codes: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that join every group of codes connected within the distance, one fewer than its members."""
    index, left, right = GrayIndex(codes), [], []
    for start in range(len(codes)):
        if not index.alive[0][start]:
            continue
        index._remove(np.array([start]))
        frontier = [start]
        while frontier:
            at = frontier.pop()
            found = index.take_near(codes[at], max_distance).tolist()
            left += [at] * len(found)
            right += found
            frontier += found
    return left, right


def joining_links(left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """Of the links given, those that join what the ones before did not."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node

    a, b = [], []
    for i, j in zip(left.tolist(), right.tolist()):
        one, other = root(i), root(j)
        if one != other:
            parent[one] = other
            a.append(i)
            b.append(j)
    return a, b


FOUND = ("a long, b long, node int, pattern long, first long, every long, ones long, codes binary, ids binary")
_FOUND = pa.schema([
    ("a", pa.int64()), ("b", pa.int64()), ("node", pa.int32()), ("pattern", pa.int64()), ("first", pa.int64()),
    ("every", pa.int64()), ("ones", pa.int64()), ("codes", pa.binary()), ("ids", pa.binary())])


def _links(ids: np.ndarray, a: list[int], b: list[int]) -> pa.RecordBatch:
    rows = [{"a": x, "b": y} for x, y in zip(ids[a].tolist(), ids[b].tolist())] if a else []
    return pa.RecordBatch.from_pylist(rows, _FOUND)


def _search_nodes(batches: Iterator[pa.RecordBatch], max_distance: int, segment_size: int) -> Iterator[pa.RecordBatch]:
    """Links within the nodes of one sorted partition.

    A node at either end of the partition may go on in the next one, and one
    larger than ``segment_size`` is cut; both are also reported as segments.
    """

    def segment(node, pattern, codes, ids):
        yield _links(ids, *spanning_links(codes, max_distance))
        signed = codes.view(np.int64)
        yield pa.RecordBatch.from_pylist([{
            "node": int(node[0]), "pattern": int(pattern[0]), "first": int(signed[0]),
            "every": int(np.bitwise_and.reduce(signed)), "ones": int(np.bitwise_or.reduce(signed)),
            "codes": codes.tobytes(), "ids": ids.tobytes()}], _FOUND)

    held, at_border = None, True
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(4)]
        columns[2] = columns[2].view(np.uint64)
        if held:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        node, pattern, codes, ids = columns
        starts = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (pattern[1:] != pattern[:-1])])
        done = starts[-1]
        if at_border and done:
            yield from segment(*(c[:starts[1]] for c in columns))
            at_border = False
            starts = starts[1:]
        yield from _whole_nodes(codes, ids, starts, max_distance)
        held = [c[done:] for c in columns]
        while len(held[0]) > segment_size:
            yield from segment(*(c[:segment_size] for c in held))
            held, at_border = [c[segment_size:] for c in held], True
    if held:
        yield from segment(*held)


def _whole_nodes(codes: np.ndarray, ids: np.ndarray, starts: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each node; a node reaches from one start to the next, and what follows the last start is left."""
    sizes = np.diff(starts)
    ends = np.repeat(starts[1:], sizes)
    position = np.arange(starts[0], starts[-1])
    small = np.repeat(sizes <= FANOUT, sizes)
    position, ends = position[small], ends[small]
    near: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, FANOUT):
        inside = position + step < ends
        position, ends = position[inside], ends[inside]
        if not len(position):
            break
        close = position[np.bitwise_count(codes[position] ^ codes[position + step]) <= max_distance]
        near.append((close, close + step))
    if near:
        yield _links(ids, *joining_links(*(np.concatenate(side) for side in zip(*near))))
    for start, size in zip(starts[:-1][sizes > FANOUT].tolist(), sizes[sizes > FANOUT].tolist()):
        yield _links(ids[start:start + size], *spanning_links(codes[start:start + size], max_distance))


def fingerprint_links(distinct: DataFrame, max_distance: int, segment_size: int = 65_536) -> DataFrame:
    """Links ``a``, ``b`` between the ``node_id`` of fingerprints (``bits``) within the distance.

    ``distinct`` holds every fingerprint once. The links connect exactly the
    groups that all pairs within the distance would connect.
    """
    masks = block_masks(max_distance)

    def with_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            rank = (gray_rank(bits) ^ np.uint64(1 << 63)).view(np.int64)
            for node, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(bits), node, np.int32)), pa.array((bits & np.uint64(mask)).view(np.int64)),
                    batch.column(0), batch.column(1), pa.array(rank)],
                    ["node", "pattern", "bits", "node_id", "rank"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_nodes(batches, max_distance, segment_size)

    order = ["node", "pattern", "rank"]
    found = durable(
        distinct.select("bits", "node_id")
        .mapInArrow(with_patterns, "node int, pattern long, bits long, node_id long, rank long")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(search, FOUND))

    segments = found.where("codes is not null")
    one, other = segments.alias("one"), segments.alias("other")
    both_share = "~(one.ones ^ one.every) & ~(other.ones ^ other.every)"
    pairs = one.join(other, F.expr(
        "one.node = other.node AND one.pattern = other.pattern AND one.first < other.first "
        f"AND bit_count((one.every ^ other.every) & {both_share}) <= {max_distance}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one_codes, other_codes, one_ids, other_ids in zip(*(c.to_pylist() for c in batch.columns)):
                yield _links(np.frombuffer(one_ids + other_ids, np.int64),
                             *spanning_links(np.frombuffer(one_codes + other_codes, np.uint64), max_distance))

    across = (
        pairs.select("one.codes", F.col("other.codes").alias("c"), "one.ids", F.col("other.ids").alias("i"))
        .repartition("ids", "i").mapInArrow(compare, FOUND))
    return found.where("codes is null").unionByName(across).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``bits``, ``component_id`` (smallest id reachable over links) and the ``carried`` columns of every row.

    Empty and null texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are reduced to their smallest id before the search. Rows without
    an id never name a group; they take the group of their fingerprint, null if
    no other row has it. Repeated rows stay repeated.
    """
    rows = durable(fingerprints(documents, shingle_words, carried))
    distinct = durable(rows.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node_id")))
    groups = connected_components(fingerprint_links(distinct, max_distance))
    named = (
        distinct.join(groups.withColumnRenamed("node", "node_id"), "node_id", "left")
        .select("bits", F.coalesce("component", "node_id").alias("component_id")))
    return rows.join(named, "bits", "left").select("doc_id", "bits", "component_id", *carried)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
