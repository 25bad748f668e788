"""Ad versions: ranking, newest-version deduplication, duplicate audits and version summaries.

The newest version of an ad is the one with the latest date (a null date loses
to any date); remaining ties go to the version greatest in the tie-break
columns, each compared descending with nulls last. Picking it is an arg-max,
so it runs as an aggregation: every map task keeps only the best version of
each id it sees before the shuffle, and an id with a huge number of versions
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions.hashing import row_digest
from carlot.sources.tables import TableStore

#: Versions of one id that a single task numbers.
WINDOW_ROWS = 100_000


def version_order_columns(df: DataFrame, key: str = schema.ID) -> list[str]:
    """Columns that decide which version is newest, most significant first."""
    order = [schema.VERSION_DATE] + schema.TIE_BREAK_COLUMNS
    return [c for c in order if c in df.columns and c != key]


def version_order(df: DataFrame, key: str = schema.ID) -> list[Column]:
    """Sort expressions for newest-first order."""
    return [F.col(c).desc_nulls_last() for c in version_order_columns(df, key)]


def rank_versions(df: DataFrame, store: TableStore, key: str = schema.ID, rank_col: str = "version_rank",
                  ranges: int | None = None, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Number each id's versions 1, 2, 3 ... newest first, without gaps.

    Rows without an id are left out. Identical rows take consecutive ranks. Ids
    with more than ``window_rows`` versions, found by counting ids alone, are
    spread over tasks; all others are numbered in one shuffle.
    """
    rows = df.where(F.col(key).isNotNull())
    many = store.stage(rows.groupBy(key).count().where(F.col("count") > window_rows).select(key), "ids_of_many_versions")
    place = F.row_number().over(Window.partitionBy(key).orderBy(*version_order(df, key)))
    if many.isEmpty():
        return rows.withColumn(rank_col, place)
    few = rows.join(many, key, "left_anti").select(*df.columns).withColumn(rank_col, place)
    return few.unionByName(_rank_by_ranges(rows.join(many, key, "left_semi").select(*df.columns), store, key, rank_col, ranges))


def _rank_by_ranges(rows: DataFrame, store: TableStore, key: str, rank_col: str, ranges: int | None) -> DataFrame:
    """Number versions of ids that are too large for one task.

    Rows are cut into ranges of the sorted order. Each range numbers its own rows,
    and an id that began in earlier ranges goes on from the rows it has there. The
    long text columns don't take part in the cut, only in the order within a range.
    """
    order = version_order(rows, key)
    cut = [F.col(key), *[F.col(c).desc_nulls_last() for c in version_order_columns(rows, key) if c not in schema.TEXT_COLUMNS]]
    spread = rows.repartitionByRange(ranges, *cut) if ranges else rows.repartitionByRange(*cut)
    placed = store.stage(spread.withColumn("_range", F.spark_partition_id()), "rank_versions")
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(key, "_range").agg(F.count("*").alias("_n"))
    # Only the first id of a range can have begun before it, so this has at most one row per range.
    begun = counts.withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0").drop("_n")
    within = F.row_number().over(Window.partitionBy("_range", key).orderBy(*order))
    ranked = placed.withColumn(rank_col, within).join(F.broadcast(begun), [key, "_range"], "left")
    rank = (F.col(rank_col) + F.coalesce("_before", F.lit(0))).cast("int")
    return ranked.select(*rows.columns, rank.alias(rank_col))


def dedup_latest(df: DataFrame, key: str = schema.ID) -> DataFrame:
    """Keep the newest version of every id (top-1 per id), all columns unchanged.

    ``max`` over a struct compares field by field with nulls smallest, which
    is exactly "descending, nulls last" for every order column. Columns that
    are not order columns (for example a message id) ride along at the end of
    the struct and only break ties between otherwise identical versions.
    """
    order = version_order_columns(df, key)
    rest = [c for c in df.columns if c != key and c not in order]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order, *rest)).alias("_best"))
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def dedup_any(df: DataFrame, key: str = schema.ID) -> DataFrame:
    """Keep one arbitrary version per id, the way ``dropDuplicates`` does."""
    return df.where(F.col(key).isNotNull()).dropDuplicates([key])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column (nulls equal); map tasks drop copies before the shuffle."""
    return df.distinct()


def duplicate_audit(raw: DataFrame, dedup: DataFrame, key: str = schema.ID) -> DataFrame:
    """Rows, non-null ids and distinct ids before (``raw``) and after (``dedup``) deduplication."""

    def counts(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.count(key).alias("ids"),
            F.count_distinct(key).alias("distinct_ids"),
        )

    return counts(raw, "raw").unionByName(counts(dedup, "dedup"))


def version_tie_audit(df: DataFrame, key: str = schema.ID) -> DataFrame:
    """How ambiguous newest-version selection is: ties on the newest date, undated versions, copies.

    Works on 32-byte row digests instead of whole rows: the first aggregation
    collapses copies of a version map-side, so neither long texts nor a hot id
    are shuffled whole.
    """
    rows = df.where(F.col(key).isNotNull())
    versions = rows.groupBy(key, schema.VERSION_DATE, row_digest(*df.columns).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_date = versions.groupBy(key, schema.VERSION_DATE).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_versions")
    )
    per_id = per_date.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        F.max(F.struct(schema.VERSION_DATE, "distinct_versions")).alias("_newest"),
        F.max(F.col(schema.VERSION_DATE).isNull().cast("int")).alias("has_undated"),
        F.max(F.col(schema.VERSION_DATE).isNotNull().cast("int")).alias("has_dated"),
    )
    id_counts = per_id.agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("rows") >= 2).alias("ids_with_versions"),
        F.count_if(
            F.col(f"_newest.{schema.VERSION_DATE}").isNotNull()
            & (F.col("_newest.distinct_versions") >= 2)
        ).alias("ids_tied_newest"),
        F.count_if((F.col("has_dated") == 1) & (F.col("has_undated") == 1)).alias("ids_dated_and_undated"),
        F.count_if(F.col("has_dated") == 0).alias("ids_undated_only"),
    )
    copies = versions.agg((F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"))
    return _single_row_join(id_counts, copies)


def _single_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def version_history(df: DataFrame, key: str = schema.ID) -> DataFrame:
    """Per id: versions, distinct dated versions, first and last dates, price range over prices > 0."""
    positive = F.when(F.col("price") > 0, F.col("price"))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(schema.VERSION_DATE).alias("dated_versions"),
            F.min(schema.VERSION_DATE).alias("first_date"),
            F.max(schema.VERSION_DATE).alias("last_date"),
            F.min(positive).alias("min_price"),
            F.max(positive).alias("max_price"),
        )
    )


def approx_distinct_ids(df: DataFrame, key: str = schema.ID, rsd: float = 0.005) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct non-null ids.

    Register merges take the maximum, so the estimate does not depend on row
    order or partitioning; ``rsd`` 0.005 keeps it well within 2%.
    """
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_ids_estimate"),
    )
