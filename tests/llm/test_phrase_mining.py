import random
import re
from collections import Counter, defaultdict

from carlot.llm.phrase_mining import frequent_phrases, rank_phrases
from tests.llm.rows import documents, odd_texts


def _expected(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * a >= 80 * frequent[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        ranked = sorted(r for r in ranked if tuple(r[2].decode().split(" ")) not in absorbed)
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(ranked[:top])]
    return sorted(found)


def test_matches_a_count_of_all_phrases(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["en", "de"]), "".join(draw.choices(["a ", "b ", "é ", "d x ", "e\t", ". ", "a b é ", ",", "\n"], k=60))) for _ in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    for least, top in ((30, 2000), (3, 20)):
        found = rank_phrases(frequent_phrases(docs, least), top).collect()
        assert sorted(map(tuple, found)) == _expected(rows, least, top)


def test_counts_beyond_32_bits_are_exact(spark):
    large = 4 * 10**17
    frequent = spark.createDataFrame(
        [("en", None, 0, 5 * large), ("en", "a", 1, large + 1), ("en", "b", 1, large), ("en", "a b", 2, large - 1)],
        "lang string, phrase string, words int, n long")
    row = rank_phrases(frequent).first()
    assert row.score == 2_000_000 * (large - 1) // (2 * large + 1)


def test_odd_texts(spark):
    docs = documents(spark, [*odd_texts(), *["Odd Pair"] * 30]).withColumnRenamed("words", "phrase")
    found = {(r.lang, r.phrase, r.a) for r in rank_phrases(frequent_phrases(docs, 15)).collect()}
    assert found == {("en", "odd pair", 15), ("und", "odd pair", 15), ("und", "word word word word", 49_997)}
    assert rank_phrases(frequent_phrases(documents(spark, []))).count() == 0
