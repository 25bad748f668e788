"""Find licenses in documents by diagonal voting.

Every pair of neighbouring words in a document is looked up, by its hash, among
the word pairs of license names and notices. Matches that belong together lie on
one diagonal: the position in the document less the position in the template is
the same. Votes are counted per diagonal. An inserted or missing word moves the
rest of a notice to a neighbouring diagonal, so neighbours are merged. The words
of a merged span are then compared with the template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.storage import broadcast_if_small, durable
from carlot.sources.tables import read_table

#: A word is a run of ASCII letters, digits and non-ASCII characters, after lower-casing.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license text of at most 64 words to look for; ``least`` is the share of its word pairs that must be found."""

    label: str
    text: str
    least: float = 1.0


NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", 0.7),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.7),
    Template("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license", 0.7),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted", 0.7),
    Template("cc-by-notice", "this work is licensed under a creative commons attribution", 0.7),
    Template("all-rights-reserved", "all rights reserved"),
)


def _words(text: Column) -> Column:
    """Words in order; the ends of the text may add an empty one, which matches nothing."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per word pair of every template: its hash, its words and its position."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        rows += [(number, i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "template int, at int, one string, two string").withColumn("hash", F.xxhash64("one", "two"))


def _document(documents: DataFrame) -> Column:
    """Tells documents apart by id and text together, because ids may repeat or be missing."""
    return F.struct(documents["doc_id"], F.xxhash64(documents["text"]), F.xxhash64(F.lit(1), documents["text"])).alias("document")


def matching_spans(documents: DataFrame, templates: tuple[Template, ...], slack: int = 3) -> DataFrame:
    """``document`` (its id and hashes of its text), ``template`` number, first and last word and ``share`` of every accepted span.

    Word positions count from 0. A template that must match whole is accepted on
    a single diagonal; others may continue on diagonals up to ``slack`` words
    away. Rows with equal id and text share their spans.
    """
    spark = documents.sparkSession
    texts = documents.select(_document(documents), _words(F.col("text")).alias("words"))
    # A text that starts with a separator has an empty word in front.
    texts = texts.select("document", "words", F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0).alias("offset"))
    neighbours = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.struct(
        F.get("words", i).alias("one"), F.get("words", i + 1).alias("two")))
    pairs = texts.where(F.size("words") > 1).select("document", "offset", F.posexplode(neighbours).alias("place", "pair"))
    pairs = pairs.withColumn("hash", F.xxhash64("pair.one", "pair.two"))
    # The words themselves are compared too, so equal hashes of different words don't count.
    found = pairs.join(F.broadcast(template_pairs(spark, templates)), "hash").where("pair.one = one AND pair.two = two")
    place = F.col("place") - F.col("offset")
    diagonals = found.select("document", "template", "at", place.alias("place"), (place - F.col("at")).alias("diagonal")).groupBy(
        "document", "template", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))

    rules = spark.createDataFrame(
        [(i, t.label, t.text, t.least, len(t.text.split()) - 1) for i, t in enumerate(templates)],
        "template int, label string, wording string, least double, pairs int")
    voted = diagonals.join(F.broadcast(rules), "template")
    in_order = Window.partitionBy("document", "template").orderBy("diagonal")
    apart = (F.col("least") == 1) | (F.col("diagonal") - F.lag("diagonal", 1, -slack - 1).over(in_order) > slack)
    merged = (
        voted.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy("document", "template", "label", "wording", "least", "pairs", "span")
        # One bit per place in the template, so a place found several times counts once.
        .agg(F.bit_count(F.bit_or("votes")).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.col("votes") / F.col("pairs")
    fits = F.col("last") - F.col("first") < F.col("pairs") + slack * 2
    spans = durable(merged.withColumn("share", share).where((share >= F.col("least")) & fits).select(
        "document", "template", "label", "wording", "least", F.col("first").cast("long").alias("first"),
        (F.col("last") + 1).cast("long").alias("last"), "share"))
    # Whole templates on one diagonal are equal word by word; the others are read again.
    partial = texts.join(broadcast_if_small(spans.where("least < 1")), "document")
    wording = F.array_join(F.slice("words", F.col("first").cast("int") + 1 + F.col("offset"), (F.col("last") - F.col("first") + 1).cast("int")), " ")
    alike = F.levenshtein(wording, "wording") <= (1 - F.col("least")) * F.greatest(F.length(wording), F.length("wording"))
    columns = ["document", "template", "label", "first", "last", "share"]
    # Rows with equal id and text find the same spans.
    return spans.where("least = 1").select(*columns).unionByName(partial.where(alike).select(*columns).distinct())


def find_licenses(documents: DataFrame) -> DataFrame:
    """Every document with the license names and notices in it; null and empty texts have none."""
    spans = matching_spans(documents, NAMES + NOTICES)
    named = F.col("template") < len(NAMES)
    by_document = spans.groupBy("document").agg(
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("first"))).alias("first_word"),
        F.max(F.when(named, F.col("first"))).alias("last_word"),
        F.collect_set(F.when(named, F.col("label"))).alias("base"), F.collect_set("label").alias("every"),
        F.max("share").alias("score"))
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words")
    rows = documents.select("doc_id", _document(documents), n_words)
    labels = [F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(n) for c, n in (("base", "base_labels"), ("every", "labels"))]
    return rows.join(by_document, "document", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word", *labels,
        F.coalesce("score", F.lit(0.0)).alias("score"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return find_licenses(read_table(spark, source_dir, "documents"))
