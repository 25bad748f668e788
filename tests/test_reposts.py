"""Cars posted again are recognised: planted copies of stored ads, and small made-up ones."""

import datetime
import random

from carlot.operators.components import connected
from carlot.plans import reposts
from carlot.plans.batch import latest_ads
from carlot.sources.tables import TableStore


def test_planted_copies_find_their_original(spark, data_dir, scratch):
    store = TableStore(spark, scratch, "reposts")
    ads = store.stage(latest_ads(spark, f"{data_dir}/sf0.01")[0], "ads")
    before = {r.unique_id: r.car_id for r in reposts.match_ads(ads, store).collect()}
    assert len(before) == ads.count() and set(before.values()) <= set(before)
    sizes = {car: list(before.values()).count(car) for car in set(before.values())}
    draw = random.Random(7)
    copies = []
    for ad in ads.where("make IS NOT NULL AND model IS NOT NULL AND date IS NOT NULL").orderBy("unique_id").collect():
        words = (ad.content_chunk or "").split()
        if len(words) >= 30 and sizes[before[ad.unique_id]] == 1 and len(copies) < 300:
            words[::10] = [f"nuevo{draw.randrange(1000)}" for _ in words[::10]]
            copies.append({**ad.asDict(), "unique_id": "copy of " + ad.unique_id, "url_anonymized": None, "content_chunk": " ".join(words),
                           "date": ad.date + datetime.timedelta(draw.randrange(1, 31)), "price": (ad.price or 0) * draw.uniform(0.9, 1),
                           "mileage": (ad.mileage or 0) + draw.randrange(501)})
    assert len(copies) >= 200
    after = {r.unique_id: r.car_id for r in reposts.match_ads(ads.unionByName(spark.createDataFrame(copies, ads.schema)), store).collect()}
    members = {}
    for ad, car in after.items():
        members.setdefault(car, set()).add(ad)
    found = [members[after[c["unique_id"]]] for c in copies]
    own = [{c["unique_id"], c["unique_id"].removeprefix("copy of ")} for c in copies]
    assert sum(pair <= group for pair, group in zip(own, found)) >= 0.9 * len(copies)
    assert sum(bool(group - pair) for pair, group in zip(own, found)) <= 0.05 * len(copies)


def test_repeats_other_models_and_missing_values(spark, scratch):
    text = " ".join(f"palabra{i}" for i in range(40))
    row = ("Seyra", "Lumo", 2019, 50_000, 9000.0, "Rere", "gris", None, None)
    rows = [("a", *row, text), ("b", *row, text), ("c", " SEYRA", *row[1:], text.upper()), ("d", "Seyra", "Otro", *row[2:], text),
            ("e", None, *row[1:], text), ("f", *row, None), ("g", *row, ""), ("h", *[None] * 9, None)]
    rows += [(f"x{i}", "Seyra", "Lumo", 1990 + i % 30, 997 * i, 500.0 * i, f"city{i % 9}", "rojo", None, None, " ".join(f"propia{i}x{j}" for j in range(i % 40)))
             for i in range(200)]
    ads = spark.createDataFrame(rows, "unique_id string, make string, model string, year int, mileage int, price double, city string, color string, "
                                      "fuel string, transmission string, content_chunk string")
    store = TableStore(spark, scratch, "reposts")
    found = {r.unique_id: r.car_id for r in reposts.match_ads(ads, store).collect()}
    assert found == {r[0]: "a" if r[0] in "abc" else r[0] for r in rows}
    assert reposts.match_ads(ads.limit(0), store).count() == 0


def test_long_chains_and_lone_nodes(spark, scratch):
    links = [(i, i + 1) for i in range(40)] + [(70, 60), (60, 80), (90, 90)]
    found = connected(spark.createDataFrame(links, "a long, b long"), TableStore(spark, scratch, "links")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(60, 60), (70, 60), (80, 60), (90, 90)}
