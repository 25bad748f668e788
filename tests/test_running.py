"""Running values along made-up rows, with keys that span several ranges."""

import random
from collections import defaultdict

from carlot.operators.running import running
from carlot.sources.tables import TableStore


def test_running_values_match_a_pass_in_order(spark, scratch):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.7 else draw.choice("abc"), i, draw.choice([None, -2, 1, 5]), draw.choice([None, 1, 7, 9])) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, at int, change long, level int")
    found = running(df, TableStore(spark, scratch), ["k"], ["at"], {"total": "change"}, {"before": "level"}, ranges=7)
    total, best, expected = defaultdict(lambda: None), defaultdict(lambda: None), []
    for k, at, change, level in rows:
        if change is not None:
            total[k] = (total[k] or 0) + change
        expected.append((at, total[k] or 0, best[k]))
        if level is not None:
            best[k] = max(best[k] or 0, level)
    assert sorted((r["at"], r.total or 0, r.before) for r in found.collect()) == expected
