"""The headerless, backslash-escaped CSV dialect of the grading export.

Fields are joined by commas; inside a field a backslash precedes each comma,
backslash, double quote, single quote, carriage return and line feed; a null
is an empty field. Spark's CSV reader cannot split on unescaped commas only
(it splits ``\\,``), so lines are written and read as text and split with a
regular expression, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot import schema
from carlot.sources.csv_records import read_records

# One field: the comma before it (one is put before every line, so the first field starts the
# same way), then escaped characters or anything but a backslash or comma. Possessive, so that
# long fields need no backtracking; a backslash that ends the line stands for itself.
FIELD_PATTERN = r"(?s),((?:[^\\,]++|\\.|\\\z)*+)"
ESCAPED_CHAR = r"(?s)\\(.)"
NEEDS_ESCAPE = r"([,\\\"'\r\n])"

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

INT_FIELDS = ["mileage", "year", "doors"]
DOUBLE_FIELDS = ["price"]


def split_fields(line: Column) -> Column:
    """The line's fields, unescaped, as an array (an empty line gives one empty field)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.regexp_replace(f, ESCAPED_CHAR, "$1"))


def escape_field(c: Column) -> Column:
    return F.regexp_replace(c, NEEDS_ESCAPE, r"\\$1")


def plain_decimal(c: Column) -> Column:
    """A double as decimal text without an exponent that reads back to the same double.

    Moves the decimal point in the shortest text that identifies the double.
    """
    shortest = c.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, first, rest = (F.regexp_extract(shortest, parts, i) for i in (1, 2, 3))
    power = F.regexp_extract(shortest, parts, 4).try_cast("int")
    rest = F.when(rest == "0", "").otherwise(rest)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    large = F.concat(sign, first, F.rpad(F.substring(rest, F.lit(1), power), power, F.lit("0")),
                     F.when(F.length(rest) > power, F.concat(F.lit("."), F.substring(rest, power + 1, F.length(rest)))).otherwise(""))
    return (
        F.when(~shortest.contains("E"), F.regexp_replace(shortest, r"\.0$", ""))
        .when(power < 0, small).otherwise(large)
    )


def format_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return plain_decimal(c)
    return c.cast("string")


def to_lines(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One text line per row in the export dialect (column ``line``)."""
    fields = fields or schema.EXPORT_FIELDS
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(escape_field(format_value(F.col(c), types[c])), F.lit("")) for c in fields]
    return df.select(F.concat_ws(",", *parts).alias("line"))


def parse_lines(lines: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Split lines into named text fields; ``field_count`` tells whether the line fits.

    Fields keep their text exactly (an empty field stays empty); lines with
    another number of fields get nulls and their count.
    """
    fields = fields or schema.EXPORT_FIELDS
    keep = keep if keep is not None else ["line_id"]
    parts = lines.select(*keep, "line", split_fields(F.col("line")).alias("_f"))
    fits = F.size("_f") == len(fields)
    parsed = parts.select(
        *keep, "line", F.size("_f").alias("field_count"),
        *[F.when(fits, F.col("_f")[i]).alias(name) for i, name in enumerate(fields)],
    )
    # Emitted through a generator so later filters on the field count stay above
    # the split instead of repeating it inside their conditions.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def int_or_null(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def double_or_null(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def typed_numbers(parsed: DataFrame) -> dict[str, tuple[Column, Column]]:
    """For each numeric field: (typed value or null, whether a non-empty field failed)."""
    out = {}
    for c in INT_FIELDS + DOUBLE_FIELDS:
        value = int_or_null(F.col(c)) if c in INT_FIELDS else double_or_null(F.col(c))
        failed = (F.col(c) != "") & value.isNull()
        out[c] = (value, failed)
    return out


def typed_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed 16-field lines as typed records: empty fields null, numbers typed, ``reason`` for refusals.

    A line is refused (``field_count`` or ``bad_number``) when it has another
    number of fields or a non-empty number field that does not parse.
    """
    keep = keep if keep is not None else ["line_id"]
    numbers = typed_numbers(parsed)
    bad = F.lit(False)
    for _, failed in numbers.values():
        bad = bad | failed
    cols = []
    for c in schema.EXPORT_FIELDS:
        if c in numbers:
            cols.append(numbers[c][0].alias(c))
        else:
            cols.append(F.nullif(F.col(c), F.lit("")).alias(c))
    reason = (
        F.when(F.col("field_count") != len(schema.EXPORT_FIELDS), F.lit("field_count"))
        .when(bad, F.lit("bad_number"))
    )
    return parsed.select(*keep, "line", *cols, reason.alias("reason"))


def write_csv(df: DataFrame, path: str, dialect: str = "backslash", single_file: bool = True) -> None:
    """Write rows as headerless, gzipped CSV at ``path``, replacing it.

    ``backslash``: the export dialect above (no quoting, backslash escapes, null
    as an empty field). ``quoted``: Spark's CSV writer with double quotes; an
    empty string is written as ``""`` and a null as an empty field.
    ``single_file`` funnels the rows through one writer task after all earlier
    work has run in parallel.
    """
    if dialect == "backslash":
        out = to_lines(df, df.columns)
        (out.repartition(1) if single_file else out).write.mode("overwrite").option(
            "compression", "gzip").text(path)
    elif dialect == "quoted":
        out = df.repartition(1) if single_file else df
        (
            out.write.mode("overwrite").option("compression", "gzip").option("header", "false")
            .option("quote", '"').option("escape", '"').option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd").csv(path)
        )
    else:
        raise ValueError(f"unknown CSV dialect {dialect!r}")


def misfit_lines(spark, path: str, names: list[str]) -> DataFrame:
    """Records of a backslash-escaped file with another number of fields than ``names``."""
    parsed = parse_lines(read_records(spark, path), names, keep=[])
    return parsed.where(F.col("field_count") != len(names)).select("line", "field_count")


def read_csv(spark, path: str, names: list[str], dialect: str = "backslash", skip_misfits: bool = False) -> DataFrame:
    """Read headerless CSV (plain or gzipped) into named text columns.

    Values may hold line breaks. In the ``backslash`` dialect a record of
    another width stops the job, unless ``skip_misfits`` leaves such records
    out; ``misfit_lines`` returns them.

    With the ``quoted`` dialect quoted fields may hold commas and line breaks;
    Spark's CSV reader returns both an empty string and a missing value as null
    there, so only the ``backslash`` dialect tells them apart (an empty field is
    an empty string).
    """
    if dialect == "backslash":
        fits = F.col("field_count") == len(names)
        if not skip_misfits:
            wrong = F.concat(F.lit(f"expected {len(names)} fields, found "), "field_count", F.lit(": "), F.left("line", F.lit(200)))
            fits = F.when(fits, True).otherwise(F.raise_error(wrong).cast("boolean"))
        return parse_lines(read_records(spark, path), names, keep=[]).where(fits).select(*names)
    if dialect == "quoted":
        schema_ddl = ", ".join(f"`{n}` string" for n in names)
        return (
            spark.read.schema(schema_ddl).option("header", "false").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").option("mode", "DROPMALFORMED")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    raise ValueError(f"unknown CSV dialect {dialect!r}")


def write_json(df: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """Write UTF-8 JSON Lines at ``path`` (replacing it), with nulls written out or left out."""
    df.write.mode("overwrite").option("ignoreNullFields", str(not keep_nulls).lower()).json(path)
