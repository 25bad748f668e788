"""Batch loads of the JSON ad feed: parsing, typed loading with quarantine, load monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot import schema
from carlot.plans.batch import store_for
from carlot.sources import feed
from carlot.sources.tables import read_table, spread


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    # Parsing JSON is the costly per-row step, so a feed stored in few splits is
    # spread over all cores first.
    return spread(read_table(spark, source_dir, "ad_messages"))


def parse_ad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message with the values of the right kind bound to the ad columns."""
    return feed.parse_messages(_messages(spark, source_dir))


def load_ads_typed(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Load the feed into typed ad versions; refused messages go to the quarantine table.

    Both outputs come from one stored pass over the feed.
    """
    store = store_for(spark, source_dir, output_root)
    typed = store.stage(feed.typed_messages(_messages(spark, source_dir)), "feed_typed")
    store.write(feed.rejected_messages(typed), "feed_quarantine")
    return store.write(feed.accepted_versions(typed), "feed_versions")


def quarantine_bad_messages(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The refused messages with the first reason that applies."""
    store = store_for(spark, source_dir, output_root)
    rejected = feed.rejected_messages(feed.typed_messages(_messages(spark, source_dir)))
    return store.write(rejected, "feed_refused")


def load_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and distinct keys per load outcome (accepted or a refusal reason), all four present."""
    typed = feed.typed_messages(_messages(spark, source_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    counts = typed.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_key").alias("distinct_keys")
    )
    outcomes = spark.createDataFrame([(o,) for o in feed.OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


def infer_feed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every top-level key of the object payloads with its inferred type."""
    return feed.member_kinds(_messages(spark, source_dir))


def load_ads_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payloads as records with columns and types inferred from the data, without the text members."""
    return feed.read_json_inferred(_messages(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named ``ad_messages``).


def _duck_field(col: str) -> tuple[str, str, str]:
    """(value, blank, wrong) SQL expressions for one mapped member."""
    key = schema.FEED_KEYS[col]
    t = dict(schema.AD_FIELDS)[col].simpleString()
    k = f"json_type(jp, '$.{key}')"
    s = f"json_extract_string(jp, '$.{key}')"
    blank = f"({k} = 'VARCHAR' AND regexp_matches({s}, '^[ \\t\\n\\r\\v\\f]*$'))"
    if t == "string":
        fits, value = f"({k} = 'VARCHAR')", s
    elif t == "int":
        fits = f"({k} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({s} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
        value = f"TRY_CAST({s} AS INTEGER)"
    elif t == "double":
        fits, value = f"({k} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))", f"TRY_CAST({s} AS DOUBLE)"
    else:
        fits = (f"({k} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({s}, '%Y-%m-%d') IS NOT NULL)")
        value = f"CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)"
    absent = f"({k} IS NULL OR {k} = 'NULL')"
    wrong = f"(NOT {absent} AND NOT {fits} AND NOT {blank})"
    return f"CASE WHEN {fits} THEN {value} END", blank, wrong


_IS_OBJECT = "coalesce(json_type(jp) = 'OBJECT', false)"

# The feed with each payload kept as JSON only when it is valid JSON.
_VALIDATED = "(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM ad_messages)"

PARSED_MESSAGES_SQL = "SELECT msg_id, " + ", ".join(
    f"CASE WHEN {_IS_OBJECT} THEN {_duck_field(c)[0]} END AS {c}" for c in schema.AD_COLUMNS
) + f" FROM {_VALIDATED}"


def _typed_sql() -> str:
    cols = []
    wrongs = []
    for c in schema.AD_COLUMNS:
        value, blank, wrong = _duck_field(c)
        v = f"CASE WHEN NOT {blank} THEN {value} END"
        if c in schema.BYTE_WIDTHS:
            w = schema.BYTE_WIDTHS[c]
            cuts = ", ".join(f"try(decode(encode({v})[1:{w - k}]))" for k in range(4))
            v = f"CASE WHEN strlen({v}) <= {w} THEN {v} ELSE coalesce({cuts}) END"
        cols.append(f"CASE WHEN {_IS_OBJECT} THEN {v} END AS {c}")
        wrongs.append(wrong)
    _, id_blank, _ = _duck_field(schema.ID)
    id_kind = "json_type(jp, '$.uniqueId')"
    reason = (f"CASE WHEN NOT {_IS_OBJECT} THEN 'malformed' "
              f"WHEN {id_kind} IS NULL OR {id_kind} = 'NULL' OR {id_blank} THEN 'missing_id' "
              f"WHEN {' OR '.join(wrongs)} THEN 'bad_value' END")
    return f"SELECT msg_id, received_at, msg_key, payload, {', '.join(cols)}, {reason} AS reason FROM {_VALIDATED}"


TYPED_MESSAGES_SQL = _typed_sql()

ACCEPTED_VERSIONS_SQL = f"SELECT msg_id, {', '.join(schema.AD_COLUMNS)} FROM ({TYPED_MESSAGES_SQL}) WHERE reason IS NULL"

REJECTED_MESSAGES_SQL = f"SELECT msg_id, received_at, reason, payload FROM ({TYPED_MESSAGES_SQL}) WHERE reason IS NOT NULL"

LOAD_OUTCOMES_SQL = f"""
SELECT o.outcome, coalesce(c.messages, 0) AS messages, coalesce(c.distinct_keys, 0) AS distinct_keys
FROM (VALUES ('accepted'), ('malformed'), ('missing_id'), ('bad_value')) o(outcome)
LEFT JOIN (
  SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys
  FROM ({TYPED_MESSAGES_SQL}) GROUP BY 1
) c ON o.outcome = c.outcome
"""

FEED_MEMBER_TYPES_SQL = """
WITH m AS (
  SELECT unnest(json_keys(jp)) AS field, jp FROM (
    SELECT CASE WHEN json_valid(payload) THEN payload END AS jp FROM ad_messages
  ) WHERE json_type(jp) = 'OBJECT'
), k AS (
  SELECT field, json_type(jp, '$."' || field || '"') AS k FROM m
)
SELECT field,
  CASE WHEN count(*) FILTER (WHERE k <> 'NULL') = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE k IN ('BIGINT', 'UBIGINT')) = count(*) FILTER (WHERE k <> 'NULL') THEN 'bigint'
       WHEN count(*) FILTER (WHERE k IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) = count(*) FILTER (WHERE k <> 'NULL') THEN 'double'
       WHEN count(*) FILTER (WHERE k = 'BOOLEAN') = count(*) FILTER (WHERE k <> 'NULL') THEN 'boolean'
       WHEN count(*) FILTER (WHERE k = 'OBJECT') = count(*) FILTER (WHERE k <> 'NULL') THEN 'struct'
       WHEN count(*) FILTER (WHERE k = 'ARRAY') = count(*) FILTER (WHERE k <> 'NULL') THEN 'array'
       ELSE 'string' END AS data_type,
  count(*) AS payloads
FROM k GROUP BY field
"""
