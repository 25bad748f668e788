"""Typed access to top-level JSON members through Spark's VARIANT type.

``try_parse_json`` parses a payload once; ``schema_of_variant`` then tells
the JSON kind of each member (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
``DOUBLE``, ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for JSON
null, and SQL null when the member is absent). This keeps the distinction
between ``123`` and ``"123"`` that a typed JSON reader would lose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.text import is_blank

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def accept_repeated_names(spark: SparkSession) -> None:
    """Let an object repeat a member name, as JSON allows; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(payload: Column) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows. In a list
    that ends with a mark of its own, the mark is second only if the payload is
    one value; a hash as mark keeps payloads from holding it by chance.
    """
    mark = F.xxhash64(payload)
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "long") == mark, F.try_variant_get(listed, "$[0]", "variant"))


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind of the value at ``path``: null when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number_kind(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL")


@dataclass
class Field:
    """One member read with a declared type.

    ``value``: the member when its kind fits the type (text as written);
    ``blank``: a string that is empty or whitespace only;
    ``absent``: missing or JSON null; ``wrong``: present, not null, not blank,
    and not of a fitting kind.
    """

    value: Column
    blank: Column
    absent: Column
    wrong: Column


def member_columns(key: str) -> tuple[str, str]:
    """Names of the helper columns holding a member's kind and its text."""
    return f"_kind_{key}", f"_text_{key}"


def with_members(df: DataFrame, v: Column, keys: list[str]) -> DataFrame:
    """Add, once per member, its JSON kind and its value as text.

    Later expressions refer to these columns by name, so every VARIANT lookup
    runs once per row instead of once per use.
    """
    cols = {}
    for key in keys:
        kind_col, text_col = member_columns(key)
        cols[kind_col] = kind(v, f"$.{key}")
        cols[text_col] = F.try_variant_get(v, f"$.{key}", "string")
    return df.withColumns(cols)


def read_field(v: Column, key: str, dtype: T.DataType) -> Field:
    """A member read with a declared type; needs the columns added by ``with_members``."""
    path = f"$.{key}"
    kind_col, text_col = member_columns(key)
    k, text = F.col(kind_col), F.col(text_col)
    is_string = F.coalesce(k == "STRING", F.lit(False))
    blank = is_string & F.coalesce(is_blank(text), F.lit(False))
    absent = k.isNull() | (k == "VOID")
    if isinstance(dtype, T.StringType):
        fits, value = is_string, text
    elif isinstance(dtype, T.IntegerType):
        as_int = F.try_variant_get(v, path, "int")
        fits, value = F.coalesce((k == "BIGINT") & as_int.isNotNull(), F.lit(False)), as_int
    elif isinstance(dtype, T.DoubleType):
        fits, value = F.coalesce(is_number_kind(k), F.lit(False)), F.try_variant_get(v, path, "double")
    elif isinstance(dtype, T.DateType):
        as_date = F.try_to_date(text, "yyyy-MM-dd")
        fits = is_string & F.coalesce(text.rlike(DATE_PATTERN) & as_date.isNotNull(), F.lit(False))
        value = as_date
    else:
        raise ValueError(f"unsupported type {dtype}")
    wrong = ~absent & ~fits & ~blank
    return Field(F.when(fits, value), blank, absent, wrong)
