"""Plan shapes the jobs rely on for scale."""

from carlot import schema
from carlot.operators import baseline as base_ops
from carlot.plans import batch
from carlot.sources.tables import TableStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_aggregates_before_the_shuffle(spark, data_dir):
    latest, _ = batch.latest_ads(spark, f"{data_dir}/sf0.001", batch.LEAN_COLUMNS)
    text = plan(latest)
    assert "partial_max" in text and "Exchange hashpartitioning(unique_id" in text
    assert "content_chunk" not in text


def test_refused_rows_use_a_pushed_filter(spark, data_dir):
    _, refused = batch.latest_ads(spark, f"{data_dir}/sf0.001")
    assert "PushedFilters: [Or(IsNull(unique_id),LessThan(unique_id,!))]" in plan(refused)


def test_grading_broadcasts_the_checked_baseline_and_stays_in_the_jvm(spark, data_dir, scratch):
    store = TableStore(spark, scratch, "plans")
    latest, _ = batch.latest_ads(spark, f"{data_dir}/sf0.001", batch.LEAN_COLUMNS)
    insights = batch.grade_latest(latest, schema.GUARDED, store, "plan")
    text = plan(insights)
    assert "BroadcastHashJoin" in text
    assert "Python" not in text and "ArrowEvalPython" not in text


def test_large_baseline_is_salted_not_broadcast(spark, data_dir, scratch):
    store = TableStore(spark, scratch, "plans")
    latest = store.stage(batch.latest_ads(spark, f"{data_dir}/sf0.001", batch.LEAN_COLUMNS)[0], "l")
    base = store.stage(base_ops.baseline_for(latest, schema.GUARDED), "b")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(base_ops.attach_baseline(latest, base, max_broadcast_rows=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text and "_salt" in text


def test_baseline_is_one_partial_aggregation(spark, data_dir):
    latest, _ = batch.latest_ads(spark, f"{data_dir}/sf0.001", batch.LEAN_COLUMNS)
    text = plan(base_ops.peer_baseline(latest))
    assert text.count("Exchange hashpartitioning(make") == 1 and "partial_sum" in text


def test_price_drops_limits_versions_before_the_shuffle(spark, data_dir):
    from carlot.plans import dump

    text = plan(dump.price_drops(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_single_split_inputs_are_spread_over_the_cores(spark, scratch):
    from carlot.sources.tables import spread

    one = spark.range(1000).coalesce(1)
    assert "RoundRobinPartitioning" in plan(spread(one, 4))
    many = spark.range(1000).repartition(8)
    assert spread(many, 4) is many
