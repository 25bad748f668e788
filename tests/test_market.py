"""Medians and unbeaten offers of made-up ads."""

import datetime
import random

from carlot.plans import deals, market

DAY = datetime.date(2024, 1, 1)


def test_medians_describe_the_last_days_only(spark):
    draw = random.Random(1)
    rows = [("Seyra", draw.choice("ab"), DAY + datetime.timedelta(draw.randrange(40)), draw.choice([None, 0, 5, 70_000, -3]),
             draw.choice([None, 0.0, 10.5, 900.0, 1e9]), draw.choice([0, 1990, 2020])) for _ in range(4000)]
    rows += [("Seyra", "c", None, 1, 1.0, 1), (None, "a", DAY, 1, 1.0, 1), ("Seyra", "d", DAY, 0, None, 2001)]
    ads = spark.createDataFrame(rows, "make string, model string, date date, mileage int, price double, year int")
    found = market.rolling_medians(ads, days=7).collect()
    assert len(found) == len({r[:3] for r in rows if None not in r[:3]})
    for row in found:
        inside = [r for r in rows if r[:2] == (row.make, row.model) and r[2] and 0 <= (row.date - r[2]).days < 7]
        assert row.ads == len(inside)
        for at, median in ((3, row.median_mileage), (4, row.median_price), (5, row.median_year)):
            values = [r[at] for r in inside if r[at]]
            assert (median in values) if values else median is None
            assert sum(v < median for v in values) <= 0.51 * len(values) and sum(v > median for v in values) <= 0.51 * len(values)


def test_unbeaten_ads_of_a_group_in_many_tasks(spark):
    draw = random.Random(2)
    rows = [(str(i), "Seyra", draw.choice("aab"), float(draw.randrange(30)), draw.randrange(30), draw.randrange(2000, 2006)) for i in range(600)]
    ads = spark.createDataFrame(rows, "unique_id string, make string, model string, price double, mileage int, year int")

    def beats(a, b):
        return a[2] == b[2] and a[3] <= b[3] and a[4] <= b[4] and a[5] >= b[5] and a[3:] != b[3:]

    expected = {(a[0], sum(beats(a, b) for b in rows)) for a in rows if not any(beats(b, a) for b in rows)}
    assert {(r.unique_id, r.beats) for r in market.unbeaten_ads(ads.repartition(8)).collect()} == expected


def test_ads_still_online_are_not_counted_as_gone(spark):
    # By hand: of 5 ads one ends after 2 days, one of 3 after 4; another was last seen after 2 days and may be online.
    spans = [("Good", 2, True), ("Good", 2, False), ("Good", 4, True), ("Good", 5, False), ("Good", 9, False)]
    found = deals.survival(spark.createDataFrame(spans, "deal string, days int, ended boolean")).collect()
    assert [(r.days, r.at_risk, r.ended, round(r.still_listed, 9)) for r in found] == [(2, 5, 1, 0.8), (4, 3, 1, round(0.8 * 2 / 3, 9))]
