import pytest

from carlot.llm.decontamination import find_passages
from tests.llm.rows import documents, odd_texts, random_texts


def _expected(text, items, size):
    words, hit, names = (text or "").split(), set(), set()
    for name, item in items:
        item = (item or "").split()
        for window in [item[k:k + size] for k in range(max(1, len(item) - size + 1))] if item else []:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("automaton_chars", [100, 10_000])
def test_matches_a_search_at_every_position(spark, automaton_chars):
    texts = [*random_texts(60, words=40), None]
    items = [*enumerate(random_texts(12, seed=2)), (98, None), (99, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(documents(spark, texts), benchmark, 4, automaton_chars).select("doc.doc_id", "found.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: _expected(t, items, 4) for i, t in enumerate(texts)}


def test_spans_are_places_in_the_original_text(spark):
    benchmark = spark.createDataFrame([(1, "what is the answer")], "item_id long, text string")
    plain = "So: What -- IS the?\nAnswer! No"
    found = find_passages(documents(spark, [plain]), benchmark).first().found
    assert [plain[a:b] for a, b in found.spans] == ["What -- IS the?\nAnswer"]


def test_items_without_an_id_count_but_have_no_name(spark):
    benchmark = spark.createDataFrame([(None, "a b c d"), (1, "b c d e")], "item_id long, text string")
    found = find_passages(documents(spark, ["x a b c d e"]), benchmark, 4).first().found
    assert (found.n_hit, found["items"]) == (5, ["1"])
    found = find_passages(documents(spark, ["x a b c d"]), benchmark, 4).first().found
    assert (found.n_hit, found["items"]) == (4, [])


def test_odd_texts_and_an_empty_benchmark(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = find_passages(documents(spark, odd_texts()), nothing).collect()
    assert len(found) == len(odd_texts()) and not any(r.found.n_hit for r in found)
