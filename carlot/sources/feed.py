"""The real-time ad feed: JSON payloads mapped onto ad columns by key name.

One message is one JSON object with camelCase keys. Three readings exist:
``parse_messages`` binds values of the right kind and nothing else;
``typed_messages`` is the load step (blanks to null, byte widths, and a reason
for every refused message); ``member_kinds`` describes the keys present.
Everything is column expressions over one VARIANT parse per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions import json_fields as jf
from carlot.functions.text import truncate_utf8

REASONS = ["malformed", "missing_id", "bad_value"]
OUTCOMES = ["accepted"] + REASONS


def _fields(v):
    types = dict(schema.AD_FIELDS)
    return {c: jf.read_field(v, schema.FEED_KEYS[c], types[c]) for c in schema.AD_COLUMNS}


def _with_members(messages: DataFrame, payload: str) -> DataFrame:
    jf.accept_repeated_names(messages.sparkSession)
    parsed = messages.withColumn("_v", jf.parse(F.col(payload)))
    return jf.with_members(parsed, F.col("_v"), [schema.FEED_KEYS[c] for c in schema.AD_COLUMNS])


def _helpers() -> list[str]:
    return ["_v"] + [n for c in schema.AD_COLUMNS for n in jf.member_columns(schema.FEED_KEYS[c])]


def parse_messages(messages: DataFrame, keep: list[str] | None = None, payload: str = "payload") -> DataFrame:
    """Bind each payload's members to the 18 ad columns, without cleaning.

    A value of another kind gives null for that column only; a payload that is
    not a JSON object gives nulls everywhere.
    """
    keep = keep if keep is not None else ["msg_id"]
    fields = _fields(F.col("_v"))
    return _with_members(messages, payload).select(*keep, *[fields[c].value.alias(c) for c in schema.AD_COLUMNS])


def typed_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Every message with its typed, cleaned ad columns and a ``reason`` (null when accepted).

    Cleaning: blank strings become null in every column, then strings are cut
    to their byte widths. The reason is the first that applies: ``malformed``
    (not a JSON object), ``missing_id`` (uniqueId absent, null or blank),
    ``bad_value`` (a member of the wrong kind).
    """
    v = F.col("_v")
    fields = _fields(v)
    step = _with_members(messages, payload)
    # Per column: the bound value, and whether it was blank or of the wrong kind.
    step = step.withColumns({
        **{f"_raw_{c}": F.when(~fields[c].blank, fields[c].value) for c in schema.AD_COLUMNS},
        **{f"_wrong_{c}": fields[c].wrong for c in schema.AD_COLUMNS},
        "_object": jf.is_object(v),
        "_no_id": fields[schema.ID].absent | fields[schema.ID].blank,
    })
    cleaned = {}
    for c in schema.AD_COLUMNS:
        value = F.col(f"_raw_{c}")
        if c in schema.BYTE_WIDTHS:
            value = truncate_utf8(value, schema.BYTE_WIDTHS[c])
        cleaned[f"_{c}"] = value
    any_wrong = F.lit(False)
    for c in schema.AD_COLUMNS:
        any_wrong = any_wrong | F.col(f"_wrong_{c}")
    reason = (
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(F.col("_no_id"), F.lit("missing_id"))
        .when(any_wrong, F.lit("bad_value"))
    )
    helpers = _helpers() + [f"_raw_{c}" for c in schema.AD_COLUMNS] + [f"_wrong_{c}" for c in schema.AD_COLUMNS]
    typed = step.withColumns({**cleaned, "reason": reason}).drop(*helpers, "_object", "_no_id")
    # Emit each row through a generator: a later filter on ``reason`` (accepted or
    # refused rows) then stays above it, instead of being pushed down and having
    # every helper column, and the JSON parse itself, inlined into the condition.
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def accepted_versions(typed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages as ad rows (``keep`` columns first, e.g. ``msg_id``)."""
    keep = keep if keep is not None else ["msg_id"]
    return typed.where(F.col("reason").isNull()).select(
        *keep, *[F.col(f"_{c}").alias(c) for c in schema.AD_COLUMNS]
    )


def rejected_messages(typed: DataFrame) -> DataFrame:
    """Refused messages with their reason and original payload."""
    return typed.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "reason", "payload")


def member_kinds(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per top-level member name over the object payloads: the inferred type and how many have it.

    The type fits all non-null values: ``bigint`` for 64-bit integers,
    ``double`` for numbers that are not all such integers, ``boolean``,
    ``struct``, ``array``; ``string`` for strings, mixed kinds, or only nulls.
    """
    jf.accept_repeated_names(messages.sparkSession)
    v = jf.parse(F.col(payload))
    members = (
        messages.select(v.alias("_v")).where(jf.is_object(F.col("_v")))
        .select(F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
        .select("field", F.schema_of_variant("value").alias("k"))
    )
    k = F.col("k")
    stats = members.groupBy("field").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(k != "VOID").alias("_nonnull"),
        F.count_if(k == "BIGINT").alias("_bigint"),
        F.count_if(jf.is_number_kind(k)).alias("_number"),
        F.count_if(k == "BOOLEAN").alias("_boolean"),
        F.count_if(k.startswith("OBJECT")).alias("_object"),
        F.count_if(k.startswith("ARRAY")).alias("_array"),
    )
    n = F.col("_nonnull")
    data_type = (
        F.when(n == 0, "string")
        .when(F.col("_bigint") == n, "bigint")
        .when(F.col("_number") == n, "double")
        .when(F.col("_boolean") == n, "boolean")
        .when(F.col("_object") == n, "struct")
        .when(F.col("_array") == n, "array")
        .otherwise("string")
    )
    return stats.select("field", data_type.alias("data_type"), "payloads")


def read_json_lines(spark, path: str) -> DataFrame:
    """Landed JSON Lines files (gzip or plain), one payload per line, with the file they came from."""
    return spark.read.text(path).select(
        F.col("value").alias("payload"), F.col("_metadata.file_path").alias("source_file")
    )


def load_json_ads(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed ads from JSON Lines files by the fixed key map, and the refused lines with their reason."""
    typed = typed_messages(read_json_lines(spark, path))
    ads = accepted_versions(typed, keep=[])
    refused = typed.where(F.col("reason").isNotNull()).select("source_file", "reason", "payload")
    return ads, refused


def read_json_inferred(messages: DataFrame, payload: str = "payload", drop: list[str] | None = None) -> DataFrame:
    """The payloads as records with one column per member found, typed to fit all its values.

    The free-text members are left out. Nested members are given as JSON text.
    Names that differ only in case get a number, as in ``Make`` and ``make_2``.
    A payload that is no JSON object gives nulls and is kept in ``_corrupt_record``.
    """
    drop = drop if drop is not None else [schema.FEED_KEYS[c] for c in schema.TEXT_COLUMNS]
    parsed = messages.select(payload, F.try_variant_get(jf.parse(F.col(payload)), "$", "map<string,variant>").alias("_members"))
    columns, taken = [], {"_corrupt_record"}
    for field, data_type, _ in sorted(member_kinds(messages, payload).collect()):
        if field in drop:
            continue
        name, number = field, 1
        while name.lower() in taken:
            number += 1
            name = f"{field}_{number}"
        taken.add(name.lower())
        kind = "string" if data_type in ("struct", "array") else data_type
        columns.append(F.try_variant_get(F.col("_members")[field], "$", kind).alias(name))
    return parsed.select(*columns, F.when(F.col("_members").isNull(), F.col(payload)).alias("_corrupt_record"))
