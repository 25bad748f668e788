"""Grades against the feed's running averages don't depend on how the feed is cut. All messages are made up."""

import random

from carlot.sources.tables import TableStore
from carlot.streaming import jobs, running_grades
from tests.test_streaming import ad, drain, msg


def _replayed(messages):
    """Mileage average of each message's group after it, by going through the feed one by one."""
    newest, averages = {}, {}
    for i, _, _, _, key, payload in messages:
        version = payload["date"], payload["make"], payload["mileage"]
        newest[key] = max(newest.get(key, version), version)
        values = [mileage for _, make, mileage in newest.values() if make == payload["make"] and mileage]
        averages[i] = sum(values) // len(values) if values else None
    return averages


def test_however_the_feed_is_cut(spark, scratch):
    draw = random.Random(4)
    feed = [(i, 0, i, None, key, ad(key, f"2024-03-0{draw.randrange(1, 9)}", draw.choice(["Seyra", "Ole"]), mileage=draw.choice([0, 10, 200, 3000])))
            for i in range(60) for key in [draw.choice("abcde")]]
    for name, cuts in (("whole", [0, 60]), ("cut", [0, 7, 31, 60])):
        store = TableStore(spark, f"{scratch}/{name}", name)
        for start, stop in zip(cuts, cuts[1:]):
            rows = [msg(i, payload, key) for i, _, _, _, key, payload in feed[start:stop]]
            spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-in")
            stream = spark.readStream.schema(jobs.MESSAGE_SCHEMA).parquet(f"{scratch}/{name}-in")
            drain(running_grades.run_grade_on_running_baseline(stream, store, f"{scratch}/{name}-checkpoint", {"availableNow": True}))
        assert {r.msg_id: r.avg_mileage for r in running_grades.read_running_grades(store).collect()} == _replayed(feed)
