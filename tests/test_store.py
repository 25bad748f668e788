"""Where outputs and checkpoints go, and how stored tables are replaced."""

from carlot.session import checkpoint_root, dataset_tag
from carlot.operators import versions
from carlot.sources.tables import TableStore
from carlot.streaming.sinks import log_newest, read_log


def test_checkpoint_root_reads_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_dataset_tag_is_stable_and_distinct():
    assert dataset_tag("/data/sf0.1") == dataset_tag("/data/sf0.1/")
    assert dataset_tag("/data/sf0.1") != dataset_tag("/other/sf0.1")


def test_stream_checkpoint_follows_the_outputs(spark, scratch):
    store = TableStore(spark, f"{scratch}/a", "tag")
    first = store.checkpoint_path("job")
    assert store.checkpoint_path("job") == first
    other = TableStore(spark, f"{scratch}/b", "tag")
    assert other.checkpoint_path("job") != first


def test_overwrite_replaces_whole_table_or_only_partitions(spark, scratch):
    store = TableStore(spark, scratch, "t")
    store.write(spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string"), "t", partition_by=["p"])
    store.write(spark.createDataFrame([(1, "c")], "p int, v string"), "t", partition_by=["p"], only_partitions=True)
    assert sorted((r.p, r.v) for r in store.read("t").collect()) == [(1, "c"), (2, "b")]
    store.write(spark.createDataFrame([(3, "d")], "p int, v string"), "t", partition_by=["p"])
    assert [(r.p, r.v) for r in store.read("t").collect()] == [(3, "d")]


def test_log_reads_the_last_complete_summary_and_what_follows(spark, scratch):
    store = TableStore(spark, scratch, "t")

    def add(batch_id, *rows):
        ads = spark.createDataFrame(rows, "unique_id string, date string")
        log_newest(ads, store, "log", batch_id, versions.dedup_latest, summarize_every=2)

    def newest():
        return sorted(map(tuple, versions.dedup_latest(read_log(store, "log")).collect()))

    add(0, ("a", "2024-01-01"), ("b", "2024-01-05"))
    add(1, ("a", "2024-01-03"))
    add(2, ("b", "2024-01-02"), ("c", "2024-01-01"))
    add(2, ("b", "2024-01-02"), ("c", "2024-01-01"))
    assert newest() == [("a", "2024-01-03"), ("b", "2024-01-05"), ("c", "2024-01-01")]
    assert read_log(store, "log").count() == 4 and store.folders("log_summaries") == ["1"]
    # A summary that was cut short has no success mark and is passed over.
    spark.createDataFrame([("z", "2024-01-01")], "unique_id string, date string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.path("log_summaries/2"))
    assert newest() == [("a", "2024-01-03"), ("b", "2024-01-05"), ("c", "2024-01-01")]
