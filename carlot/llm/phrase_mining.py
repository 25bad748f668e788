"""Mine phrases whose words stand together more often than chance explains.

Counting every word sequence of a large corpus means shuffling mostly sequences
that occur once. The documents are therefore dealt into a few shards. A phrase
found ``min_count`` times in all is found at least ``min_count / SHARDS`` times
in one of them, so each shard is mined completely at that lower support, and
only phrases that are frequent in some shard are counted over all documents.
Longer phrases are tried only where all word pairs in them are frequent.

Shards are mined on 64-bit hashes. A bitmap of fixed size tells the later passes
which phrases may be frequent; a hash it lets pass wrongly costs time, not
correctness, because the final counts are taken on the words themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.storage import broadcast_if_small, durable
from carlot.sources.tables import read_table

#: A local support of 3 for the usual 30; with more shards nothing would be left out.
SHARDS = 10
MAX_WORDS = 4
#: Bits of the bitmap, as a power of two (16 MB).
BITMAP_POWER = 27

#: Characters that end a piece; no phrase reaches across them.
STOPS = b".,;:!?\n\x0b\x0c\r"
_TO_FULL_STOP = bytes(46 if b in STOPS else b for b in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2 << 20
_BUFFERED = 2_000_000


class _WordHashes(dict):
    """The hash of every word asked for; the full stop between pieces has 0, which no word has."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = 0 if word == b"." else xxhash.xxh3_64_intdigest(word) | 1
        return value


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a few megabytes of text in one language, with a full stop between pieces."""
    for batch in batches:
        texts, size = defaultdict(list), Counter()
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts[lang].append(text)
            size[lang] += len(text)
            if size[lang] > _CHUNK_BYTES:
                yield lang, _words(texts.pop(lang))
                size[lang] = 0
        for lang, rest in texts.items():
            yield lang, _words(rest)


def _words(texts: list[bytes]) -> list[bytes]:
    return b".".join(texts).lower().translate(_TO_FULL_STOP).replace(b".", b" . ").split()


def _phrase_hashes(lang: str, words: list[bytes], hashes: _WordHashes) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per phrase length: a hash for every place, and whether a phrase within one piece starts there."""
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    whole = single != 0
    value, fits, found = single + np.uint64(xxhash.xxh3_64_intdigest(lang)), whole, {}
    for length in range(2, MAX_WORDS + 1):
        value = value[:-1] * _MULTIPLIER + single[length - 1:]
        fits = fits[:-1] & whole[length - 1:]
        found[length] = value, fits
    return found


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_POWER)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(hashes: DataFrame) -> Broadcast:
    """A bitmap of all hashes in column ``phrase``, put together by Spark in at most 2^21 numbers of 64 bits."""
    bit = F.shiftrightunsigned("phrase", 64 - BITMAP_POWER)
    parts = hashes.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(phrase, {64 - BITMAP_POWER}) & 63 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.uint64)
    bitmap[parts["at"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _mine_shards(texts: DataFrame, min_count: int, frequent_pairs: Broadcast | None = None) -> DataFrame:
    """Hashes of the phrases that may occur ``min_count`` times in all, judged by the shards they are frequent in.

    Without ``frequent_pairs`` these are word pairs; with it, longer phrases made of such pairs.
    A shard is every tenth partition of the documents. Where a phrase isn't
    frequent, it still may occur once less than the local support.
    """
    support = -(-min_count // SHARDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, hashes, buffer = TaskContext.get().partitionId() % SHARDS, _WordHashes(), []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(buffer), return_counts=True)
            buffer.clear()
            return pa.record_batch({"shard": np.full(len(found), shard, np.int32), "phrase": found.view(np.int64), "n": n})

        for lang, words in _chunks(batches):
            places = _phrase_hashes(lang, words, hashes)
            pairs, fits = places.pop(2)
            if frequent_pairs is None:
                buffer.append(pairs[fits])
            else:
                good = frequent = fits & _in_bitmap(frequent_pairs.value, pairs)
                for length, (value, _) in places.items():
                    good = good[:-1] & frequent[length - 2:]
                    buffer.append(value[good])
            if sum(map(len, buffer)) > _BUFFERED:
                yield counted()
        if buffer:
            yield counted()

    local = texts.mapInArrow(count, "shard int, phrase long, n long").groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
    reported = local.where(F.col("n") >= support).groupBy("phrase").agg(F.sum("n").alias("n"), F.count("*").alias("shards"))
    return reported.where(F.col("n") + (support - 1) * (SHARDS - F.col("shards")) >= min_count).select("phrase")


def _count_exactly(texts: DataFrame, candidates: Broadcast) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and ``n`` of all single words and candidate phrases.

    A row without a phrase has the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for lang, words in _chunks(batches):
            numbers: dict[bytes, int] = {}
            single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
            n = np.bincount(single, minlength=len(numbers))
            rows = [(w, 1, int(n[i])) for w, i in numbers.items() if w != b"."]
            rows.append((None, 0, sum(r[2] for r in rows)))
            # Numbering the distinct phrases of each length makes those one word longer pairs of numbers.
            # A phrase can only be frequent if the one without its last word is.
            rank, at = single, np.arange(len(single))
            for length, (value, fits) in _phrase_hashes(lang, words, hashes).items():
                at = at[at < len(value)]
                at = at[fits[at] & _in_bitmap(candidates.value, value[at])]
                _, first, inverse, n = np.unique(
                    rank[at] << 32 | single[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                rank = np.zeros_like(single)
                rank[at] = inverse
                rows += [(b" ".join(words[i:i + length]), length, k) for i, k in zip(at[first].tolist(), n.tolist())]
            phrases, lengths, counts = zip(*rows)
            yield pa.record_batch({"lang": pa.array([lang] * len(rows)), "phrase": pa.array(phrases, pa.binary()),
                                   "words": pa.array(lengths, pa.int32()), "n": pa.array(counts, pa.int64())})

    counts = texts.mapInArrow(count, "lang string, phrase binary, words int, n long")
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, min_count: int = 30) -> DataFrame:
    """All words and phrases of up to four words found ``min_count`` times or more in their language.

    A null ``lang`` counts as ``und``; null and empty texts have no words. Rows
    without a phrase give the number of all words of a language.
    """
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    pairs = durable(_mine_shards(texts, min_count))
    longer = _mine_shards(texts, min_count, _bitmap(pairs))
    counted = _count_exactly(texts, _bitmap(pairs.unionByName(longer)))
    return durable(counted.where((F.col("n") >= min_count) | F.col("phrase").isNull()))


def rank_phrases(frequent: DataFrame, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    A phrase of frequency a is cut in two at its weakest place; with frequencies l
    and r of the parts, its score is 2a / (l + r) in millionths. A phrase that
    mostly occurs as part of a longer one (``absorbed_percent`` of its places) is
    left out.
    """
    totals = frequent.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    known = frequent.where("phrase IS NOT NULL")
    phrases = known.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("parts"))

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(broadcast_if_small(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))), ["lang", side])
    # Decimals hold products beyond 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)").cast("long")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = [(start, length) for length in range(2, MAX_WORDS) for start in range(1, MAX_WORDS - length + 2)]
    parts = F.filter(F.array(*[F.when(F.lit(start + length - 1) <= F.col("words"), part(start, length)) for start, length in inner]),
                     lambda p: p.isNotNull() & (p != F.col("phrase")))
    longer = phrases.where("words > 2").select("lang", "a", F.explode(parts).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | F.expr(f"CAST(longer AS DECIMAL(19, 0)) * 100 < CAST(a AS DECIMAL(19, 0)) * {absorbed_percent}"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return rank_phrases(frequent_phrases(read_table(spark, source_dir, "documents")))
