"""Exports of the graded insights (CSV, JSON Lines) and reading a previous CSV export back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot import schema
from carlot.operators import clean, sampling
from carlot.plans.batch import (
    GRADED_ADS_GUARDED_SQL, GRADED_ADS_PLAIN_SQL, graded_insights, latest_ads, store_for,
)
from carlot.sources import export_csv
from carlot.sources.tables import read_table

_AD_TYPES = dict(schema.AD_FIELDS)

# Column types of an insight, in the public order.
INSIGHT_SCHEMA = T.StructType(
    [T.StructField(c, _AD_TYPES[c], True) for c in schema.PUBLIC_COLUMNS]
    + [T.StructField("deal", T.StringType(), True)]
)

# Field order of the sampled JSON records (id first, then the rest by name, then the label).
SAMPLE_JSON_FIELDS = [
    "uniqueId", "carType", "city", "color", "country", "date", "doors", "fuel", "make",
    "mileage", "model", "price", "region", "transmission", "year", "deal",
]


def _export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "export_lines").select("line_id", "line")


def write_csv_export(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write rows as gzipped export-dialect lines, replacing ``path``; returns the lines.

    ``single_file`` funnels the already computed lines through one writer task
    (``repartition(1)`` keeps the work before it parallel); without it every
    task writes its own gzip part.
    """
    rows = df.select(*schema.EXPORT_FIELDS)
    export_csv.write_csv(rows, path, "backslash", single_file)
    return export_csv.to_lines(rows)


def export_insights_csv(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Export the production insights as one gzipped, headerless, backslash-escaped CSV file."""
    store = store_for(spark, source_dir, output_root)
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "export_insights_csv")
    return write_csv_export(insights, store.path("exports/insights_csv"))


def backup_ads_csv(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Back up the deduplicated ads, texts included, as gzipped CSV files; returns them restored from the files.

    Each run replaces the backup. Every task writes a file of its own.
    """
    path = store_for(spark, source_dir, output_root).path("exports/ads_backup_csv")
    export_csv.write_csv(latest_ads(spark, source_dir)[0].select(*schema.AD_COLUMNS), path, single_file=False)
    return restore_ads_csv(spark, path)


def restore_ads_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ads of a backup with their types; an empty field is a null."""
    fields = export_csv.read_csv(spark, path, schema.AD_COLUMNS)
    return fields.select(*[F.nullif(F.col(c), F.lit("")).cast(t).alias(c) for c, t in schema.AD_FIELDS])


def write_insights_json(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the production insights as JSON Lines with nulls written out; returns them read back."""
    store = store_for(spark, source_dir, output_root)
    insights = graded_insights(spark, source_dir, schema.GUARDED, store, "write_insights_json")
    path = store.path("exports/insights_json")
    export_csv.write_json(insights, path, keep_nulls=True)
    return spark.read.schema(INSIGHT_SCHEMA).json(path)


def sample_insights_json(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """A repeatable 1% sample of the ``plain`` insights as JSON records without null fields."""
    store = store_for(spark, source_dir, output_root)
    insights = graded_insights(spark, source_dir, schema.PLAIN, store, "sample_insights_json")
    sample = clean.rename_fields(sampling.sample_hashed(insights)).select(*SAMPLE_JSON_FIELDS)
    path = store.path("exports/insights_sample_json")
    export_csv.write_json(sample, path, keep_nulls=False)
    return spark.read.schema(sample.schema).json(path)


def read_export_csv(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Split export lines into 16 text fields; lines with another field count are set aside."""
    store = store_for(spark, source_dir, output_root)
    parsed = store.stage(export_csv.parse_lines(_export_lines(spark, source_dir)), "export_parsed")
    store.write(parsed.where(F.col("field_count") != len(schema.EXPORT_FIELDS))
                .select("line_id", "line", "field_count"), "export_bad_lines")
    return parsed.where(F.col("field_count") == len(schema.EXPORT_FIELDS)).select("line_id", *schema.EXPORT_FIELDS)


def coerce_export_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed numbers of every 16-field export line and how many non-empty ones failed."""
    parsed = export_csv.parse_lines(_export_lines(spark, source_dir))
    parsed = parsed.where(F.col("field_count") == len(schema.EXPORT_FIELDS))
    numbers = export_csv.typed_numbers(parsed)
    bad = sum(F.when(failed, 1).otherwise(0) for _, failed in numbers.values())
    return parsed.select(
        "line_id", *[numbers[c][0].alias(c) for c in ["mileage", "price", "year", "doors"]],
        bad.cast("int").alias("bad_numbers"),
    )


def previous_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines as typed records with a refusal reason (lazy)."""
    return export_csv.typed_records(export_csv.parse_lines(_export_lines(spark, source_dir)))


def export_csv_to_json(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Convert export lines into typed JSON Lines with nulls; refused lines go to a quarantine output."""
    store = store_for(spark, source_dir, output_root)
    records = store.stage(previous_export(spark, source_dir), "export_records")
    store.write(records.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                "export_quarantine")
    accepted = records.where(F.col("reason").isNull()).select("line_id", *schema.EXPORT_FIELDS)
    path = store.path("exports/previous_export_json")
    export_csv.write_json(accepted, path, keep_nulls=True)
    return spark.read.schema(accepted.schema).json(path)


def label_transitions(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """How labels moved between the previous export and today's production grades.

    Both sides are reduced to (id, label) before the join on id.
    """
    previous = previous_export(spark, source_dir).where(F.col("reason").isNull()).select(
        schema.ID, F.col("deal").alias("previous_deal")
    )
    store = store_for(spark, source_dir, output_root)
    current = graded_insights(spark, source_dir, schema.GUARDED, store, "label_transitions").select(
        schema.ID, F.col("deal").alias("current_deal")
    )
    return previous.join(current, schema.ID).groupBy("previous_deal", "current_deal").agg(
        F.count(F.lit(1)).alias("lines")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views ``export_lines`` and ``car_ads``).


_SPLIT = ("list_transform(regexp_extract_all(line || ',', '(?s)((?:\\\\.|[^\\\\,])*),', 1), "
          "lambda f: regexp_replace(f, '(?s)\\\\(.)', '\\1', 'g'))")

EXPORT_FIELDS_SQL = f"""
SELECT line_id, {", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(schema.EXPORT_FIELDS))}
FROM (SELECT line_id, {_SPLIT} AS f FROM export_lines) WHERE len(f) = 16
"""

_INT = "CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"
_DBL = ("CASE WHEN regexp_full_match(trim({c}, ' '), '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END")


def _num(c: str) -> str:
    return (_DBL if c == "price" else _INT).format(c=c)


EXPORT_NUMBERS_SQL = f"""
SELECT line_id, {", ".join(f"{_num(c)} AS {c}" for c in ["mileage", "price", "year", "doors"])},
  CAST({" + ".join(f"(CASE WHEN {c} <> '' AND {_num(c)} IS NULL THEN 1 ELSE 0 END)"
                   for c in ["mileage", "price", "year", "doors"])} AS INTEGER) AS bad_numbers
FROM ({EXPORT_FIELDS_SQL})
"""

EXPORT_RECORDS_SQL = f"""
SELECT line_id, {", ".join(f"{_num(c)} AS {c}" if c in ("mileage", "price", "year", "doors")
                          else f"nullif({c}, '') AS {c}" for c in schema.EXPORT_FIELDS)}
FROM ({EXPORT_FIELDS_SQL})
WHERE {" AND ".join(f"NOT ({c} <> '' AND {_num(c)} IS NULL)" for c in ["mileage", "price", "year", "doors"])}
"""

LABEL_TRANSITIONS_SQL = f"""
SELECT p.deal AS previous_deal, g.deal AS current_deal, count(*) AS lines
FROM ({EXPORT_RECORDS_SQL}) p JOIN ({GRADED_ADS_GUARDED_SQL}) g ON p.unique_id = g.unique_id
GROUP BY 1, 2
"""

SAMPLED_PLAIN_INSIGHTS_SQL = f"""
SELECT unique_id AS uniqueId, car_type AS carType, city, color, country, date, doors, fuel, make,
       mileage, model, price, region, transmission, year, deal
FROM ({GRADED_ADS_PLAIN_SQL})
WHERE ('0x' || substr(md5(unique_id), 1, 8))::UBIGINT % 10000 < 100
"""
