"""Price curves of made-up ads."""

import datetime
import random

import pytest

from carlot.plans.depreciation import never_rising, price_by_age


def test_curve_equals_its_definition():
    draw = random.Random(5)
    for _ in range(200):
        counts = [draw.randint(1, 5) for _ in range(draw.randint(1, 9))]
        totals = [draw.choice([1.0, 2.0, 3.5, 9.0]) * n for n in counts]
        places = range(len(counts))

        def mean(first, last):
            return sum(totals[first:last + 1]) / sum(counts[first:last + 1])

        expected = [min(max(mean(s, t) for t in places[i:]) for s in places[:i + 1]) for i in places]
        assert never_rising(totals, counts) == pytest.approx(expected)


def test_older_cars_are_never_worth_more(spark):
    day = datetime.date(2024, 1, 1)
    rows = [("Seyra", "Lumo", day, 2024, 10_000.0), ("Seyra", "Lumo", day, 2022, 4_000.0), ("Seyra", "Lumo", day, 2020, 9_000.0)]
    # Left out: later than the ad, unknown or absurd values.
    rows += [("Seyra", "Lumo", day, 2025, 500.0), ("Seyra", "Lumo", day, 0, 500.0), ("Seyra", "Lumo", None, 2020, 500.0),
             ("Seyra", "Lumo", day, 2020, 1e9), ("Seyra", "Lumo", day, 2020, float("nan")), ("Seyra", None, day, 2020, 500.0),
             ("Seyra", "Lumo", day, 2020, None)]
    ads = spark.createDataFrame(rows, "make string, model string, date date, year int, price double")
    found = sorted(price_by_age(ads).collect())
    assert [(r.age, r.ads, r.average_price, r.typical_price, r.kept) for r in found] == [
        (0, 1, 10_000.0, 10_000.0, 1.0), (2, 1, 4_000.0, 6_000.0, 0.6), (4, 1, 9_000.0, 6_000.0, 0.6)]
    assert price_by_age(ads.limit(0)).collect() == []
