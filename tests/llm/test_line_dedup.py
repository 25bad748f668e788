import hashlib
import random
from collections import defaultdict

from carlot.llm.line_dedup import apply_bitmaps, shared_line_bitmaps
from tests.llm.rows import documents, odd_texts


def _kept(spark, texts, **limits):
    docs = documents(spark, texts)
    return apply_bitmaps(docs, shared_line_bitmaps(docs, **limits)).select("doc.doc_id", "kept", "n_dropped").collect()


def test_matches_a_plain_count_of_lines(spark):
    # One line stands in nearly all documents, so its hashes cross from task to task.
    draw = random.Random(5)
    lines = ["Shared BY nearly all", *(f"line number {i}" for i in range(40)), "short", ""]
    texts = ["\n".join([lines[0]] * (i % 9 > 0) + draw.choices(lines, k=6)) for i in range(400)]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)

    def stays(i, line):
        key = line.strip().lower()
        return len(key) < 8 or len(holders[key]) < 12 or max(holders[key]) == i

    expected = {i: "\n".join(x for x in t.split("\n") if stays(i, x)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.kept for r in _kept(spark, texts, min_chars=8, min_documents=12)} == expected


def test_odd_texts(spark):
    rows = _kept(spark, odd_texts())
    assert len(rows) == len(odd_texts())
    digest = {r.doc_id: hashlib.sha256((r.kept or "").encode()).hexdigest() for r in rows if r.doc_id is not None}
    assert digest[0] == digest[1] == digest[5] == hashlib.sha256(b"").hexdigest()
    assert {r.kept for r in rows if r.doc_id == 8} == {odd_texts()[8]}  # the largest id keeps the line
    assert _kept(spark, []) == []


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    shared, own = "This line stands in many documents", "This line stands in no other document"
    rows = _kept(spark, [(1, f"{shared}\nfirst"), (1, f"{own}\n{shared}"), (2, shared), (3, shared)])
    assert sorted(r.kept for r in rows) == sorted(["first", own, "", shared])
