import random

from carlot.llm.language_id import codewords, identify_languages, learn_languages
from carlot.llm.toxicity import ToxicityModel, fit, judge_toxicity, sentence_features, word_features
from tests.llm.rows import documents, odd_texts

WORDS = {"xx": "lorem ipsum dolor sit amet tempor", "yy": "kvack brzd jask wolny krtek zima", "zz": "aloha mahalo kuleana ohana"}


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(1)
    texts = [(" ".join(draw.choices(WORDS[lang].split(), k=8)), lang) for lang in WORDS for _ in range(20)]
    model = learn_languages(spark.createDataFrame([*texts, (None, "xx"), ("12", "yy"), ("free", None)], "text string, lang string"))
    unseen = [" ".join(draw.choices(WORDS[lang].split(), k=3)) for lang in WORDS for _ in range(10)]
    found = {r[0]: r.lang_pred for r in identify_languages(documents(spark, unseen), model).select("doc.doc_id", "lang_pred").collect()}
    assert [found[i] for i in range(30)] == [lang for lang in WORDS for _ in range(10)]
    odd = identify_languages(documents(spark, odd_texts()), model).select("doc.doc_id", "lang_pred", "score").collect()
    assert len(odd) == len(odd_texts()) and {r.lang_pred for r in odd if r.doc_id in (0, 1, 2, 3)} == {"und"}


def test_nothing_to_learn_from_gives_unknown(spark):
    model = learn_languages(documents(spark, []))
    assert identify_languages(documents(spark, ["some text"]), model).first().lang_pred == "und"


def test_every_two_codewords_differ():
    for languages in (2, 3, 5, 40):
        codes = codewords(languages)
        assert len({tuple(c) for c in codes}) == languages


def test_offending_sentences_are_found_from_document_labels(spark):
    # "grumpf" stands for an insult; only documents are labelled.
    draw = random.Random(2)
    clean = "the cat sat on a mat and saw one more dog".split()

    def text(toxic):
        sentences = [" ".join(draw.choices(clean, k=6)) for _ in range(5)]
        if toxic:
            sentences[draw.randrange(5)] += " grumpf" + draw.choice(["", "ing", "s"])
        return ". ".join(sentences)

    labels = [i % 3 == 0 for i in range(300)]
    model = fit([(*sentence_features(text(y)), int(y)) for y in labels])
    unseen = [text(i % 2) for i in range(40)]
    rows = {r.doc.doc_id: r for r in judge_toxicity(documents(spark, unseen), model).collect()}
    assert all((rows[i].score >= 0.5) == bool(i % 2) for i in rows)
    assert all("grumpf" in unseen[i][a:b] for i in rows for a, b in rows[i].offending)
    odd = judge_toxicity(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score < 0.5 for r in odd)
    assert 0 <= fit([]).judge("anything")[0] < 0.01


def test_a_stem_counts_once_per_sentence():
    model = ToxicityModel({word_features("grumpf")[1]: 2.0}, -3.0)
    assert model.judge("grumpf grumpfing grumpfs") == (model.judge("grumpf")[0], [])
