import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carlot.llm.mixing import mix_sources, number_copies, poisson_count, repetition_rates
from tests.llm.rows import documents, odd_texts


def test_counts_invert_the_poisson_distribution(spark):
    def smallest(uniform, rate):
        count, term = 0, math.exp(-rate)
        total = term
        while total < uniform:
            count += 1
            term *= rate / count
            total += term
        return count

    cases = [(u, r) for u in (0.001, 0.3, 0.5, 0.9, 0.999) for r in (0.01, 0.7, 3.0, 40.0)]
    df = spark.createDataFrame(cases, "u double, r double")
    assert [r[0] for r in df.select(poisson_count(F.col("u"), F.col("r"))).collect()] == [smallest(u, r) for u, r in cases]
    large = spark.range(1).select(poisson_count(F.lit(0.5), F.lit(5000.0))).first()[0]
    assert abs(large - 5000) <= 1


def test_sources_reach_their_weights(spark):
    docs = documents(spark, ["ten chars."] * 3000)
    mixed = mix_sources(docs, repetition_rates(docs, {"host0": 6.0, "host1": 2.0}))
    shares = Counter(r.source for r in mixed.select("doc.source").collect())
    assert abs(shares["host0"] - 2250) < 250 and abs(shares["host1"] - 750) < 150 and "host2" not in shares
    again = mix_sources(docs, repetition_rates(docs, {"host0": 6.0, "host1": 2.0}))
    assert Counter(map(tuple, mixed.select("doc.doc_id", "copy").collect())) == Counter(map(tuple, again.select("doc.doc_id", "copy").collect()))


def test_a_column_named_copy_is_kept(spark, scratch):
    docs = documents(spark, ["ten chars."] * 50).withColumn("Copy", F.lit("mine"))
    number_copies(docs).write.parquet(f"{scratch}/mixed")
    rows = spark.read.parquet(f"{scratch}/mixed").collect()
    assert rows and all(r["Copy"] == "mine" and r["copy_"] >= 1 for r in rows)


@pytest.fixture()
def source_dir(spark, scratch):
    benchmark = [(1, "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("texts", [[], odd_texts()], ids=["empty", "odd"])
def test_every_stage_takes_odd_documents(spark, source_dir, texts):
    docs = documents(spark, texts)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, source_dir)
        assert kept.columns == docs.columns
        kept.count()


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_of_unnamed_languages_stay(spark, source_dir, lang):
    docs = documents(spark, ["Some text", None, "", "12 $", "é"]).withColumn("lang", F.lit(lang).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, source_dir)
    assert {r.doc_id for r in kept.collect()} == {0, 4}


def test_one_row_of_each_group_stays_whatever_its_id(spark, source_dir):
    text, other, third = "one text that is written down again", "quite another thing to read here", "copies nobody has numbered so far"
    docs = documents(spark, [(1, text), (1, text), (2, text), (None, text), (2, other), (None, third), (None, third)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, source_dir).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(third, None), (text, 1), (other, 2)]


def test_run_keeps_one_clean_copy(spark, source_dir):
    text = "A sentence that nobody else has written down before today"
    quoted = "One two three four five six seven eight nine ten"
    other = [f"Thought {i} of {'abcdefghijklmnopqrst'[i % 20] * (i + 3)} is about nothing but {i * i} things" for i in range(40)]
    documents(spark, [text, text, quoted, "123", *other]).write.parquet(f"{source_dir}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, source_dir).collect()}
    # Mixing repeats each document about once, so about a third of them are left out.
    assert not ids & {1, 2, 3} and len(ids) > 15
