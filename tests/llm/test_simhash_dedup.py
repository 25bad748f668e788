import numpy as np
import pytest
import xxhash

from carlot.llm.components import connected_components
from carlot.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicate_groups
from tests.llm.rows import documents, odd_texts


def _groups(codes, distance):
    """Smallest position reachable over all pairs within the distance."""
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= distance):
            a, b = sorted((group[i], group[int(j)]))
            group = [a if g == b else g for g in group] if a != b else group
    return dict(enumerate(group))


@pytest.mark.parametrize("segment_size", [7, 65_536])
def test_links_join_the_same_groups_as_all_pairs(spark, segment_size):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 30, np.uint64)
    # A tight cluster larger than a tree node, loose chains, and codes on their own.
    near = np.concatenate([np.repeat(centres[:1], 80), np.repeat(centres, 4)])
    for _ in range(3):
        near = near ^ (np.uint64(1) << draw.integers(0, 64, len(near), np.uint64))
    codes = np.unique(near)
    rows = [(int(c), i) for i, c in enumerate(codes.view(np.int64))]
    links = fingerprint_links(spark.createDataFrame(rows, "bits long, node_id long").repartition(5), 4, segment_size)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in range(len(codes))} == _groups(codes, 4)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two THREE four five six".lower().split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]), seed=42).intdigest() for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint("One two\tTHREE four\nfive six", 4) == expected
    assert fingerprint("one  TWO", 4) == xxhash.xxh64("one two", seed=42).intdigest()
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_odd_texts(spark):
    rows = near_duplicate_groups(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == group[1] == group[2] == 0  # texts without words are alike
    assert group[4] == group[5] == group[None] == 4
    assert near_duplicate_groups(documents(spark, [])).count() == 0
