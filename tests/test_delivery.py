"""Gaps in the offsets of a made-up feed."""

import datetime
import random

from carlot.plans.delivery import offset_runs
from carlot.sources.tables import TableStore

START = datetime.datetime(2024, 1, 1)


def test_gaps_are_found_across_ranges(spark, scratch):
    draw = random.Random(4)
    lost = {(0, i) for i in (5, 6, 7, 200, 399)} | {(1, 0), (1, 2)}
    rows = [(p, i, START + datetime.timedelta(seconds=i)) for p, n in ((0, 400), (1, 10), (2, 1)) for i in range(n) if (p, i) not in lost]
    rows += [(0, 8, START + datetime.timedelta(days=1)), (None, 3, START), (2, None, START)]
    draw.shuffle(rows)
    messages = spark.createDataFrame(rows, "feed_partition int, feed_offset long, received_at timestamp")
    found = offset_runs(messages, TableStore(spark, scratch), ranges=6).collect()
    assert sorted(tuple(r)[:5] for r in found if r.missing_before is not None) == [(0, 8, 199, 192, 3), (0, 201, 398, 198, 1), (1, 3, 9, 7, 1)]
    assert sorted(tuple(r)[:4] for r in found if r.missing_before is None) == [(0, 0, 4, 5), (1, 1, 1, 1), (2, 0, 0, 1)]
    assert {r.first_offset: r.first_received_at.second for r in found if r.feed_partition == 0}[8] == 8


def test_no_messages_give_no_runs(spark, scratch):
    messages = spark.createDataFrame([], "feed_partition int, feed_offset long, received_at timestamp")
    assert offset_runs(messages, TableStore(spark, scratch)).collect() == []
