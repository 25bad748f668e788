"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not where. Each sentence gets a score from
its words, and a document is toxic if any sentence is: the scores are combined
by noisy-or. Fitting the document labels through that combination teaches the
sentence scores, which then point to the offending sentences.
"""

from __future__ import annotations

import math
import re
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.sources.tables import read_table

#: Words and their stems are hashed to this many features, a power of two.
FEATURES = 1 << 18
STEM_CHARS = 4
#: Labelled documents used for fitting, chosen by a hash of their id.
MAX_TRAINING_DOCUMENTS = 10_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, int]:
    """The word itself, and its first letters, which inflected forms share."""
    whole = xxhash.xxh32_intdigest(word.encode("utf-8", "replace"))
    stem = xxhash.xxh32_intdigest(word[:STEM_CHARS].encode("utf-8", "replace"), 1)
    return whole % FEATURES, stem % FEATURES


def sentence_features(text: str | None) -> tuple[bytes, bytes]:
    """The distinct features of every sentence with words, one after another, and how many each has (32-bit numbers)."""
    found = [set(_WORD.findall(sentence.lower())) for sentence in _SENTENCE.findall(text or "")]
    features = [{f for word in words for f in word_features(word)} for words in found if words]
    flat = np.fromiter((f for one in features for f in one), np.int32)
    return flat.tobytes(), np.array([len(one) for one in features], np.int32).tobytes()


def _surely(score: float) -> float:
    """Minus the logarithm of the chance that a sentence with this score is clean."""
    return max(score, 0.0) + math.log1p(math.exp(-abs(score)))


class ToxicityModel:
    """Feature weights, and the score of a sentence without any (all in log-odds)."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self._known: dict[str, tuple[int, ...]] = {}

    def _weighted(self, word: str) -> tuple[int, ...]:
        """The word's features that have a weight."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 500_000:
                self._known.clear()
            found = self._known[word] = tuple(f for f in word_features(word) if f in self.weights)
        return found

    def judge(self, text: str | None) -> tuple[float, list[list[int]]]:
        """The document's score, and the ``[start, end)`` spans of sentences more likely toxic than not.

        A feature counts once per sentence, however many words share it. A text
        without words scores like one harmless sentence.
        """
        clean, spans, total = _surely(self.bias), [], 0.0
        for match in _SENTENCE.finditer(text or ""):
            words = set(_WORD.findall(match[0].lower()))
            if not words:
                continue
            value = sum(self.weights[f] for f in set(chain.from_iterable(map(self._weighted, words))))
            total += _surely(self.bias + value) if value else clean
            if self.bias + value >= 0:
                spans.append(list(match.span()))
        return -math.expm1(-(total or clean)), spans


def fit(documents: list[tuple[bytes, bytes, int]], rounds: int = 150, step: float = 0.5,
        sparsity: float = 2e-4) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal gradient steps.

    ``documents`` has the ``sentence_features`` and the label of each. The
    weights start at zero, and those of uninformative words stay there. Documents
    are worked through in blocks, so little is held beside their features.
    """
    if not documents:
        return ToxicityModel({}, -10.0)
    toxic = np.array([label for _, _, label in documents]) == 1
    blocks = []
    for start in range(0, len(documents), 500):
        features, counts, _ = zip(*documents[start:start + 500])
        sizes = np.frombuffer(b"".join(counts), np.int32)
        if len(sizes):
            blocks.append((np.frombuffer(b"".join(features), np.int32), sizes, np.cumsum(sizes) - sizes))
    owner = np.repeat(np.arange(len(documents)), [len(counts) // 4 for _, counts, _ in documents])
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    weights, bias = np.zeros(FEATURES), -6.0
    size_w, size_b = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        scores = bias + np.concatenate([np.zeros(0), *(np.add.reduceat(weights[f], starts) for f, _, starts in blocks)])
        # The chance that no sentence is toxic is exp(-total).
        total = np.maximum(np.bincount(owner, np.logaddexp(0, scores), len(toxic)), 1e-9)
        slope = share * np.where(toxic, -1 / np.expm1(np.minimum(total, 500)), 1.0)
        by_sentence = slope[owner] / (1 + np.exp(-scores))
        gradient, done = np.zeros(FEATURES), 0
        for features, sizes, _ in blocks:
            gradient += np.bincount(features, np.repeat(by_sentence[done:done + len(sizes)], sizes), FEATURES)
            done += len(sizes)
        size_w += gradient**2
        size_b += by_sentence.sum() ** 2
        rate = step / np.sqrt(size_w)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        bias -= step * by_sentence.sum() / np.sqrt(size_b)
    used = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(used.tolist(), weights[used].tolist())), float(bias))


def training_documents(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> list[tuple[bytes, bytes, int]]:
    """Sentence features and label of at most ``most`` labelled documents.

    Only the chosen documents' features reach the driver. Labels other than 0
    and 1 are ignored.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))

    @F.pandas_udf("features binary, counts binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sentence_features(t) for t in texts], columns=["features", "counts"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("f"), "toxic")
    return list(rows.select("f.*", "toxic").toPandas().itertuples(index=False, name=None))


def judge_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row as struct ``doc`` with its toxicity ``score`` and the spans of ``offending`` sentences."""

    @F.pandas_udf("score double, offending array<array<int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.judge(t) for t in texts], columns=["score", "offending"])

    return documents.select(F.struct("*").alias("doc")).withColumn("found", judge("doc.text")).select("doc", "found.*")


def is_held_out() -> F.Column:
    """A fifth of the documents, chosen by id, is never learned from and shows how well the model does."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    model = fit(training_documents(documents, labels))
    found = judge_toxicity(documents.withColumn("held_out", is_held_out()), model)
    return found.select("doc.doc_id", "doc.held_out", "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
