import random

from carlot.llm.spelling import group_spellings, word_runs
from tests.llm.rows import documents, odd_texts


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    form = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in form.items() if counts[b] >= 10 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}


def test_matches_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randrange(7, 10))) for _ in range(400)}
    counts = {w: draw.choice([2, 3, 20, 25, 200, 2100]) for w in sorted(words)}
    runs = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr("explode(array_repeat(word, n)) AS word")
    assert {tuple(r) for r in group_spellings(runs).collect()} == _expected(counts)


def test_runs_of_letters(spark):
    rows = word_runs(documents(spark, ["Écoute L'ÉTÉ, naïve2Word", None, "12"])).collect()
    assert sorted(r.word for r in rows) == sorted(["Écoute", "l", "ÉtÉ", "naïve", "word"])


def test_odd_texts(spark):
    found = {r.word: r.n for r in group_spellings(word_runs(documents(spark, odd_texts()))).collect()}
    assert found == {"documents": 5}
    assert group_spellings(word_runs(documents(spark, []))).count() == 0
