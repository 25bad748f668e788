"""Load-time cleaning: blanks to null, byte widths, id checks, null markers, projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot import schema
from carlot.functions import text


def _string_columns(df: DataFrame, cols: list[str] | None) -> list[str]:
    if cols is not None:
        return cols
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace empty and whitespace-only strings by null (all string columns by default).

    Other values, surrounding spaces included, are kept. Idempotent.
    """
    targets = _string_columns(df, cols)
    return df.withColumns({c: text.blank_to_null(F.col(c)) for c in targets})


def truncate_to_width(df: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Cut strings longer than their declared UTF-8 byte width at a character boundary."""
    widths = schema.BYTE_WIDTHS if widths is None else widths
    present = {c: w for c, w in widths.items() if c in df.columns}
    return df.withColumns({c: text.truncate_utf8(F.col(c), w) for c, w in present.items()})


def maybe_blank(c: Column) -> Column:
    """A cheap, Parquet-pushable superset of "null or blank".

    Every whitespace character sorts at or below the space, so a blank string
    is below ``'!'``; row groups whose statistics rule this out are skipped,
    and the exact blank test runs only on what remains.
    """
    return c.isNull() | (c < F.lit("!"))


def split_by_id(df: DataFrame, key: str = schema.ID) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a usable id and those without (null or blank).

    The two frames hold every input row exactly once, values unchanged.
    """
    usable = F.col(key).isNotNull() & ~text.is_blank(F.col(key))
    refused = df.where(maybe_blank(F.col(key))).where(~usable | F.col(key).isNull())
    return df.where(usable), refused


def clean_ads(df: DataFrame, key: str = schema.ID,
              widths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The load step: blanks to null, cut to widths, then set aside rows without an id.

    Returns ``(clean, refused)``; refused rows are the cleaned rows whose id is null.
    """
    cleaned = truncate_to_width(blank_to_null(df), widths)
    refused = truncate_to_width(blank_to_null(df.where(maybe_blank(F.col(key)))), widths)
    return cleaned.where(F.col(key).isNotNull()), refused.where(F.col(key).isNull())


def _scrub(c: Column, dtype: T.DataType, marker: str) -> Column:
    if isinstance(dtype, T.StringType):
        return text.scrub_marker(c, marker)
    if isinstance(dtype, T.StructType):
        fields = [_scrub(c.getField(f.name), f.dataType, marker).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: _scrub(v, dtype.valueType, marker))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _scrub(x, dtype.elementType, marker))
    return c


def scrub_marker(df: DataFrame, marker: str = "", cols: list[str] | None = None) -> DataFrame:
    """Replace string values exactly equal to ``marker`` by null, at every nesting depth."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = cols if cols is not None else list(fields)
    return df.withColumns({c: _scrub(F.col(c), fields[c], marker) for c in targets})


def project_public(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Drop the free-text columns and put the public columns in their fixed order."""
    return df.select(*schema.PUBLIC_COLUMNS, *(extra or []))


def rename_fields(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to the feed's field names (``unique_id`` -> ``uniqueId`` ...).

    Only columns present are renamed; the column order is kept.
    """
    mapping = mapping if mapping is not None else {
        c: k for c, k in schema.FEED_KEYS.items() if c != k
    }
    return df.withColumnsRenamed({c: k for c, k in mapping.items() if c in df.columns})
