"""Language identification with error-correcting output codes.

Every language gets a codeword, and one binary classifier over hashed letter
trigrams predicts each bit. A text is given the language whose codeword loses
least against the predicted bits, so single wrong bits are corrected. A bit
weighs more for a language whose texts it tells apart well. Texts for which the
second language loses hardly more are flagged as ambiguous.

The classifiers are naive Bayes: all they need from the corpus is how often each
trigram occurs in each language, which Spark sums over all training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.sources.tables import read_table

#: Trigrams are hashed to this many features, a power of two.
FEATURES = 1 << 14
UNKNOWN = "und"
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of UTF-8 bytes occurs; digits and punctuation count as blanks."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    grams = line[:-2] | line[1:-1] << 8 | line[2:] << 16
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_by_language(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over all rows; each task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                if has_letter(text):
                    sums[lang] = sums.get(lang, 0) + trigram_counts(text)
        for lang, counts in sums.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.astype(np.int32), "n": counts[grams]})

    rows = texts.where("lang is not null and text is not null").select("text", "lang")
    return rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Few languages get every split into two sides; more get random splits, ten
    for each doubling of their number.
    """
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
    else:
        draw = np.random.default_rng(languages)
        splits = [s for s in draw.choice((1, -1), (int(10 * np.ceil(np.log2(languages))), languages)) if len(set(s)) == 2]
    return np.array(splits, float).reshape(-1, languages).T


class LanguageModel:
    """Classifier weights for every bit, and the codewords to decode them with."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts`` has a row of trigram counts per language."""
        self.languages = languages
        if not languages:
            return
        self.codes = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [(self.codes == side).astype(float) for side in (1, -1)]
        one, other = ((s / np.maximum(s.sum(axis=0), 1)).T @ share for s in sides)
        self.weights = np.log(one / other).T
        # How clearly each bit comes out on a language's own texts is how much it counts for that language.
        clear = np.maximum(self.codes * (share @ self.weights), 1e-9)
        self.trust = clear / clear.sum(axis=1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the lead of its codeword over the next, from 0 to 1."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = trigram_counts(text)
        margins = counts @ self.weights / counts.sum()
        losses = (self.trust * np.logaddexp(0, -self.codes * margins)).sum(axis=1)
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second])


def learn_languages(texts: DataFrame) -> LanguageModel:
    """A model of the languages in ``lang``; the driver receives one number per language and trigram."""
    rows = count_by_language(texts).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, rows["lang"]), rows["gram"].to_numpy(int)] = rows["n"]
    return LanguageModel(languages, counts)


def identify_languages(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.2) -> DataFrame:
    """Every row as struct ``doc`` with its ``lang_pred``, ``score`` and whether it is ``ambiguous``.

    Texts that are null or have no letter, and all texts if the model knows no
    language, get ``und`` with score 0 and count as ambiguous.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    rows = documents.select(F.struct("*").alias("doc")).withColumn("found", predict("doc.text"))
    return rows.select("doc", "found.lang_pred", "found.score", (F.col("found.score") < ambiguous_below).alias("ambiguous"))


def is_held_out() -> F.Column:
    """A third of the documents, chosen by id, is never learned from and shows how well the model does."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def label_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the languages given for two thirds of them."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(documents.where(~is_held_out()))
    found = identify_languages(documents.select("doc_id", "text", is_held_out().alias("held_out")), model)
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score", "ambiguous")
