"""Alerts are withdrawn after seven silent days, however the feed is cut. All messages are made up."""

import datetime
import random

from carlot.sources.tables import TableStore
from carlot.streaming import jobs, withdrawals
from tests.test_streaming import T0, ad, drain

WEEK = datetime.timedelta(days=7)


def _expected(feed):
    """Withdrawals by going through the feed one by one, for ads whose every version is a good deal."""
    times, heard = [], {}
    for i, (received, key) in enumerate(feed):
        times.append(max([received, *times[-1:]]))
        if key:
            heard.setdefault(key, []).append(i)
    found = set()
    for key, at in heard.items():
        for i, after in zip(at, [*[times[j] for j in at[1:]], times[-1]]):
            if after - times[i] >= WEEK:
                found.add((key, "Good", at[0], i, times[i] + WEEK))
                break
    return found


def test_withdrawn_once_however_the_feed_is_cut(spark, scratch):
    draw = random.Random(5)
    # Arrivals may step back a little; some messages are broken and only move the time on.
    feed = [(T0 + datetime.timedelta(hours=9 * i + draw.randrange(-12, 13)), draw.choice(["a", "a", "a", *"bcdefghijk", None])) for i in range(70)]
    feed += [(feed[-1][0] + datetime.timedelta(days=1), "exact"), (feed[-1][0] + datetime.timedelta(days=8), "exact"), (T0, "late")]
    baseline = spark.createDataFrame([("Seat", "Leon", 160000, 8000.0, 2014)],
                                     "make string, model string, avg_mileage bigint, avg_price double, avg_year bigint")
    expected = _expected(feed)
    assert 3 < len(expected) < 12 and any(row[0] == "exact" for row in expected)
    for name, cuts in (("whole", [0, len(feed)]), ("cut", [0, 1, 30, 31, 55, len(feed)])):
        store = TableStore(spark, f"{scratch}/{name}", name)
        for start, stop in zip(cuts, cuts[1:]):
            rows = [(i, 0, i, received, key, str(ad(key, "2024-03-01", mileage=10000, price=1000.0, year=2023)).replace("'", '"') if key else "{")
                    for i, (received, key) in list(enumerate(feed))[start:stop]]
            spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-in")
            stream = spark.readStream.schema(jobs.MESSAGE_SCHEMA).parquet(f"{scratch}/{name}-in")
            drain(withdrawals.run_withdrawals(stream, baseline, store, f"{scratch}/{name}-checkpoint", {"availableNow": True}))
        found = [tuple(r) for r in withdrawals.read_withdrawals(store).collect()]
        assert len(found) == len(expected) and set(found) == expected
