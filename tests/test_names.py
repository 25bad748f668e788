"""Repaired makes and models against a comparison of all names with all others."""

import random
import re
from collections import Counter

import pytest

from carlot.plans import batch, names
from carlot.sources.tables import TableStore


def _one_edit(a, b):
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short and not long[i].isdigit() for i in range(len(long)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    if any(c[i].isdigit() for c in (a, b) for i in wrong):
        return False
    return len(wrong) == 1 or len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]


def _usual(ads, padded):
    best = {}
    for name, n in ads.items():
        near = [o for o in ads if ads[o] >= 20 * n and (_one_edit(name, o) or padded and re.match(re.escape(o) + r"\s", name))]
        if near:
            best[name] = min(near, key=lambda o: (-ads[o], o))

    def root(name):
        return root(best[name]) if name in best else name

    return {name: root(name) for name in ads}


def _spelling(counts):
    return min(counts, key=lambda s: (-counts[s], s))


def _expected(rows):
    stored = Counter(r for r in rows if None not in r)

    def total(key):
        found = Counter()
        for (make, model), n in stored.items():
            found[key(make, model)] += n
        return found

    def plain(name):
        return name.strip().lower()

    makes = _usual(total(lambda make, model: plain(make)), True)
    models = total(lambda make, model: (makes[plain(make)], plain(model)))
    usual = {m: _usual({model: n for (make, model), n in models.items() if make == m}, False) for m in set(makes.values())}
    expected = set()
    for (make, model), n in stored.items():
        as_make = makes[plain(make)]
        as_model = usual[as_make][plain(model)]
        expected.add((make, model, n, _spelling(Counter({a: k for a, k in total(lambda a, b: a).items() if plain(a) == as_make})),
                      _spelling(Counter({b: k for (m, b), k in total(lambda a, b: (makes[plain(a)], b)).items() if m == as_make and plain(b) == as_model}))))
    return expected


@pytest.mark.parametrize("invented", [True, False])
def test_matches_a_comparison_of_all_names(spark, data_dir, scratch, invented):
    if invented:
        draw = random.Random(8)
        common = ["Seyra", "Seyra 20", "Ole", "Kumo x"]
        odd = ["Syera", "seyr", "SEYRA ", "Seyra Motor", "Seyrra Motor", "Seyra 21", "Seyra 2", "Kumox", "Loe", "O", "", "2Ole", "Ol e", "syer", None]
        rows = [(draw.choice(common), draw.choice(common)) for _ in range(3000)] + [(draw.choice(odd), draw.choice(common + odd)) for _ in range(60)]
        ads = spark.createDataFrame(rows, "make string, model string")
    else:
        ads = batch.latest_ads(spark, f"{data_dir}/sf0.01")[0].select("make", "model")
        rows = [tuple(r) for r in ads.collect()]
    found = names.repair_names(ads, TableStore(spark, scratch)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(rows)
