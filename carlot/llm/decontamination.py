"""Find benchmark passages inside documents with one Aho-Corasick automaton.

Models must not be trained on the questions they are later tested with. Every
run of ``window_words`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern as a whole. All patterns go into one
automaton, which reads each normalised document once. Hits are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.storage import durable
from carlot.sources.tables import read_table

#: A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FINDINGS = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<array<int>>>"


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_SEPARATORS).split()


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every distinct ``window`` (words joined by spaces) with the ``items`` holding it.

    Items without words have none. An item without an id has windows like any
    other, but is not named.
    """

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        def cut(text: str | None) -> list[str]:
            words = words_of(text)
            starts = range(max(1, len(words) - window_words + 1)) if words else ()
            return [b" ".join(words[i:i + window_words]).decode("utf-8", "replace") for i in starts]

        return texts.map(cut, na_action=None)

    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items")))


def _scanner(patterns: list[tuple[str, list[str]]]):
    """A function of (text, items, spans) that adds the patterns' occurrences to what is known of the text."""
    automaton = ahocorasick.Automaton()
    for window, items in patterns:
        # One character per UTF-8 byte; the blanks around keep words whole.
        key = f" {window} ".encode().decode("latin-1")
        automaton.add_word(key, (window.count(" ") + 1, items))
    automaton.make_automaton()

    def scan(text: str | None, items, spans) -> tuple[int, int, list[str], list[list[int]]]:
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        found = list(automaton.iter(line.decode("latin-1"))) if len(automaton) and words else []
        known = [] if spans is None else [list(s) for s in spans]
        if not found and not known:
            return len(words), 0, [], []
        change = np.zeros(len(words) + 1, np.int64)
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        for after, (end, (length, _)) in zip(np.searchsorted(blanks, [end for end, _ in found]).tolist(), found):
            change[after - length] += 1
            change[after] -= 1
        places = np.array([m.span() for m in WORD.finditer(text)])
        for start, end in known:
            change[np.searchsorted(places[:, 0], start)] += 1
            change[np.searchsorted(places[:, 0], end)] -= 1
        hit = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
        merged = [[int(places[a, 0]), int(places[b - 1, 1])] for a, b in zip(edges[::2], edges[1::2])]
        names = {item for _, (_, ids) in found for item in ids}.union([] if items is None else items)
        return len(words), int(hit.sum()), sorted(names), merged

    return scan


def _scan_with(patterns: Broadcast):
    """The column function that runs a broadcast list of patterns over a column of texts."""

    @F.pandas_udf(FINDINGS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        # A broadcast value stays with its worker, and so does the automaton put into it.
        if "scan" not in patterns.value:
            patterns.value["scan"] = _scanner(patterns.value.pop("patterns"))
        one = patterns.value["scan"]
        for columns in batches:
            yield pd.DataFrame([one(*row) for row in zip(*columns)], columns=["n_words", "n_hit", "items", "spans"])

    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  automaton_chars: int = 4_000_000) -> DataFrame:
    """Every row of ``documents`` as struct ``doc``, with what was ``found`` in its text.

    ``found`` has the number of words, how many of them lie inside an occurrence
    of a window, the ids of the items concerned, and the ``[start, end)``
    character spans of the words hit. Null and empty texts have no words. Every
    worker builds the automaton once; patterns beyond ``automaton_chars`` characters (about 200 MB in memory) go
    into further ones, which read the documents one after another.
    """
    windows = durable(benchmark_windows(benchmark, window_words))
    parts = 1 + (windows.agg(F.sum(F.length("window"))).first()[0] or 0) // automaton_chars
    rows = documents.select(F.struct("*").alias("doc"), F.lit(None).cast(FINDINGS).alias("found"))
    for part in range(parts):
        chosen = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        patterns = documents.sparkSession.sparkContext.broadcast({"patterns": [(r["window"], r["items"]) for r in chosen]})
        rows = rows.select("doc", _scan_with(patterns)("doc.text", "found.items", "found.spans").alias("found"))
        if parts > 1:
            rows = durable(rows)
    return rows


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside 10-word benchmark windows, and a digest of the items found."""
    found = find_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                          read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("found.items"), ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
