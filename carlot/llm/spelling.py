"""Group spelling variants: rare words that differ by one character from a far more common one.

Comparing all pairs of words is out of the question, so words meet by exact
signatures. A word's letters form a binary vector with one entry per letter and
occurrence; inserting, deleting or replacing a character changes at most two
entries. The entries are partitioned into ``LETTER_GROUPS`` groups, and for every
choice of all but two of them a signature is enumerated: near words agree in at
least one. As anagrams agree in all, a signature also holds the characters
outside one of ``SEGMENTS`` segments of the word, the one in which the change
lies. Words with an equal signature are joined and then verified, so no pair is
missed and none is reported wrongly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.storage import durable

#: A run of Latin letters.
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 7
LETTER_GROUPS = 3
SEGMENTS = 4


def word_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every text, A-Z in lower case; null texts have none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word")))


def _letters(group: int) -> Column:
    """The word's letters of one group in alphabetical order."""
    chosen = F.filter(F.split("word", ""), lambda c: F.ascii(c) % LETTER_GROUPS == group)
    return F.array_join(F.array_sort(chosen), "")


def _signatures(words: DataFrame) -> DataFrame:
    """Every signature of every word, as a word of its own length and as one with a character too many."""
    grouped = words.select("word", "n", F.length("word").alias("length"), *[_letters(g).alias(f"group_{g}") for g in range(LETTER_GROUPS)])
    found = []
    for longer in (False, True):
        length = F.col("length") - int(longer)
        for segment in range(SEGMENTS):
            before = F.floor(length * segment / SEGMENTS).cast("int")
            after = length - F.floor(length * (segment + 1) / SEGMENTS).cast("int")
            around = [F.left("word", before), F.right("word", after)]
            for number, chosen in enumerate(combinations(range(LETTER_GROUPS), LETTER_GROUPS - 2)):
                key = F.xxhash64(F.lit(segment), F.lit(number), length, *around, *[f"group_{g}" for g in chosen])
                found.append(F.struct(key.alias("signature"), F.lit(longer).alias("longer")))
    return grouped.select("word", "n", F.explode(F.array(*found)).alias("found")).select("word", "n", "found.*")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one character, both ways round."""
    signatures = _signatures(words)
    one = signatures.where("NOT longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    two = signatures.select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = one.join(two, "signature").where("longer OR a < b").where(F.levenshtein("a", "b", 1) == 1)
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_spellings(runs: DataFrame, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every distinct ``word`` of at least seven characters found ``min_count`` times, with its usual spelling.

    ``runs`` has one row per occurrence. ``form`` is the most frequent near word
    if that is at least ``times`` as frequent; ``root`` is where the forms lead
    to, the word itself if it has none. Null words don't count.
    """
    counted = runs.where(F.length("word") >= MIN_CHARS).groupBy("word").agg(F.count("*").alias("n"))
    words = durable(counted.where(F.col("n") >= min_count))
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= F.col("n") * times
    named = durable(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")))
    roots = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step leads to a word ten times as frequent, so the digits of the largest count bound their number.
    steps, most = 1, len(str(words.agg(F.max("n")).first()[0] or 0))
    while steps < most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = durable(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
