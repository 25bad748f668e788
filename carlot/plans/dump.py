"""Jobs over the raw ads dump: load-time cleaning steps, version audits, samples.

Each returns rows of ``car_ads`` (or summaries of them) without grading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot import schema
from carlot.operators import clean, sampling, versions
from carlot.plans.batch import CLEANED_ADS_SQL, store_for
from carlot.sources.tables import read_ads


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every empty or whitespace-only string of the dump becomes null."""
    return clean.blank_to_null(read_ads(spark, source_dir))


def truncate_to_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long strings of the dump cut to their declared byte widths."""
    return clean.truncate_to_width(read_ads(spark, source_dir))


def require_ad_id(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Rows with a usable id pass; the others are written to a quarantine table."""
    kept, refused = clean.split_by_id(read_ads(spark, source_dir))
    store_for(spark, source_dir, output_root).write(refused, "ads_without_id")
    return kept


def scrub_marker(spark: SparkSession, source_dir: str, marker: str = "") -> DataFrame:
    """String values equal to the null marker (default: the empty string) become null."""
    return clean.scrub_marker(read_ads(spark, source_dir), marker)


def project_public(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dump without its free-text columns, in the public column order."""
    return clean.project_public(read_ads(spark, source_dir))


def rank_versions(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Every dump row with an id, numbered newest first within its id (hot ids split across tasks)."""
    store = store_for(spark, source_dir, output_root)
    return versions.rank_versions(read_ads(spark, source_dir), store)


def dedup_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """One arbitrary version per id; only the ids are returned, since the version is not fixed."""
    return versions.dedup_any(read_ads(spark, source_dir)).select(schema.ID)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dump without exact repeated rows."""
    return versions.distinct_rows(read_ads(spark, source_dir))


def sample_rows_hashed(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% sample of ads (all versions of each sampled id)."""
    return sampling.sample_hashed(read_ads(spark, source_dir))


def sample_rows_random(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unseeded 1% Bernoulli sample of dump rows."""
    return sampling.sample_random(read_ads(spark, source_dir), 0.01)


def version_tie_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row measuring ties on the newest date, undated versions and exact copies."""
    return versions.version_tie_audit(read_ads(spark, source_dir))


def version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ad: versions, dated versions, first and last dates, price range."""
    return versions.version_history(read_ads(spark, source_dir, [schema.ID, "date", "price"]))


def approx_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct ids."""
    return versions.approx_distinct_ids(read_ads(spark, source_dir, [schema.ID]))


def price_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ads whose newest version is cheaper than the version before it.

    Versions are the cleaned dump's (as stored by deduplication), ordered by the
    newest-version rule; both prices must be known (above zero). Keeping the two
    newest versions per id is a window with a rank limit, which Spark applies in
    each map task before the shuffle as well as after it.
    """
    cleaned, _ = clean.clean_ads(read_ads(spark, source_dir, [c for c in schema.AD_COLUMNS if c not in schema.TEXT_COLUMNS]))
    w = Window.partitionBy(schema.ID).orderBy(*versions.version_order(cleaned))
    # An exact copy of the newest version is not the version before it.
    top2 = cleaned.distinct().withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    pair = top2.groupBy(schema.ID).agg(
        F.max(F.when(F.col("_rank") == 1, F.struct("make", "model", "date", "price"))).alias("_new"),
        F.max(F.when(F.col("_rank") == 2, F.struct("date", "price"))).alias("_old"),
    )
    out = pair.select(
        schema.ID, F.col("_new.make").alias("make"), F.col("_new.model").alias("model"),
        F.col("_old.date").alias("previous_date"), F.col("_new.date").alias("date"),
        F.col("_old.price").alias("previous_price"), F.col("_new.price").alias("price"),
    )
    return out.where((F.col("previous_price") > 0) & (F.col("price") > 0) & (F.col("price") < F.col("previous_price"))).select(
        "*", (F.col("previous_price") - F.col("price")).alias("drop"),
        F.try_divide(F.col("previous_price") - F.col("price"), F.col("previous_price")).alias("drop_share"),
    )


def make_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Makes spelled several ways (case, padding) that split peer groups.

    Counts per raw make first (a small table), then groups spellings by their
    normalized form; the dump itself is read once and never joined.
    """
    per_make = (
        read_ads(spark, source_dir, ["make"]).where(F.col("make").isNotNull())
        .groupBy("make").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_make", F.lower(F.regexp_replace("make", r"(?U)^\s+|\s+$", "")))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_make"))
    return (
        per_make.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2)
        .select("make", "normalized_make", "rows")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``car_ads``).

_WS = "'^[ \\t\\n\\r\\v\\f]*$'"

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_matches({c}, {_WS}) THEN NULL ELSE {c} END AS {c}" if c in schema.STRING_COLUMNS else c
    for c in schema.AD_COLUMNS
) + " FROM car_ads"

TRUNCATED_TO_WIDTH_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN strlen({c}) <= {schema.BYTE_WIDTHS[c]} THEN {c} ELSE coalesce("
     + ", ".join(f"try(decode(encode({c})[1:{schema.BYTE_WIDTHS[c] - k}]))" for k in range(4))
     + f") END AS {c}") if c in schema.BYTE_WIDTHS else c
    for c in schema.AD_COLUMNS
) + " FROM car_ads"

ADS_WITH_ID_SQL = f"SELECT * FROM car_ads WHERE unique_id IS NOT NULL AND NOT regexp_matches(unique_id, {_WS})"

SCRUBBED_EMPTY_MARKER_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in schema.STRING_COLUMNS else c for c in schema.AD_COLUMNS
) + " FROM car_ads"

PUBLIC_PROJECTION_SQL = f"SELECT {', '.join(schema.PUBLIC_COLUMNS)} FROM car_ads"

RANKED_VERSIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (
  PARTITION BY unique_id
  ORDER BY date DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS)}
) AS INTEGER) AS version_rank
FROM car_ads WHERE unique_id IS NOT NULL
"""

DISTINCT_IDS_SQL = "SELECT DISTINCT unique_id FROM car_ads WHERE unique_id IS NOT NULL"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM car_ads"

HASHED_SAMPLE_SQL = """
SELECT * FROM car_ads
WHERE unique_id IS NOT NULL
  AND ('0x' || substr(md5(unique_id), 1, 8))::UBIGINT % 10000 < 100
"""

VERSION_TIE_AUDIT_SQL = """
WITH r AS (SELECT * FROM car_ads WHERE unique_id IS NOT NULL),
per_id AS (
  SELECT unique_id, count(*) AS n, max(date) AS max_date,
         count(date) AS dated, count(*) - count(date) AS undated
  FROM r GROUP BY unique_id
),
tied AS (
  SELECT r.unique_id FROM (SELECT DISTINCT * FROM r) r
  JOIN per_id p ON r.unique_id = p.unique_id AND r.date = p.max_date
  GROUP BY r.unique_id HAVING count(*) >= 2
)
SELECT
  (SELECT count(*) FROM per_id) AS ids,
  (SELECT count(*) FROM per_id WHERE n >= 2) AS ids_with_versions,
  (SELECT count(*) FROM tied) AS ids_tied_newest,
  (SELECT count(*) FROM per_id WHERE dated > 0 AND undated > 0) AS ids_dated_and_undated,
  (SELECT count(*) FROM per_id WHERE dated = 0) AS ids_undated_only,
  (SELECT count(*) FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS repeated_rows
"""

VERSION_HISTORY_SQL = """
SELECT unique_id, count(*) AS versions, count(DISTINCT date) AS dated_versions,
       min(date) AS first_date, max(date) AS last_date,
       min(CASE WHEN price > 0 THEN price END) AS min_price,
       max(CASE WHEN price > 0 THEN price END) AS max_price
FROM car_ads WHERE unique_id IS NOT NULL GROUP BY unique_id
"""

PRICE_DROPS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (
    PARTITION BY unique_id
    ORDER BY date DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in schema.TIE_BREAK_COLUMNS if c not in schema.TEXT_COLUMNS)}
  ) AS rn
  FROM (SELECT DISTINCT {", ".join(c for c in schema.AD_COLUMNS if c not in schema.TEXT_COLUMNS)} FROM ({CLEANED_ADS_SQL}))
  WHERE unique_id IS NOT NULL
)
SELECT n.unique_id, n.make, n.model, o.date AS previous_date, n.date, o.price AS previous_price, n.price,
       o.price - n.price AS drop, (o.price - n.price) / o.price AS drop_share
FROM v n JOIN v o ON n.unique_id = o.unique_id AND n.rn = 1 AND o.rn = 2
WHERE o.price > 0 AND n.price > 0 AND n.price < o.price
"""

MAKE_SPELLING_VARIANTS_SQL = """
WITH m AS (
  SELECT make, lower(regexp_replace(make, '^\\s+|\\s+$', '', 'g')) AS normalized_make, count(*) AS rows
  FROM car_ads WHERE make IS NOT NULL GROUP BY make
)
SELECT make, normalized_make, rows FROM m
WHERE normalized_make IN (SELECT normalized_make FROM m GROUP BY normalized_make HAVING count(*) >= 2)
"""
