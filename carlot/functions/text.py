"""String cleaning expressions: blanks, byte widths and null markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty, or only spaces, tabs, line feeds, carriage returns, vertical tabs or
# form feeds (Java's \s class without Unicode spaces).
BLANK_PATTERN = r"^[ \t\n\r\x0B\f]*\z"


def is_blank(c: Column) -> Column:
    """True for an empty or whitespace-only string, null for null.

    Every whitespace character sorts at or below the space, so a blank string
    is below ``'!'``; the cheap comparison spares the regular expression for
    almost every value.
    """
    return (c < F.lit("!")) & c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column) -> Column:
    """The value, or null when it is empty or whitespace only."""
    return F.when(~is_blank(c), c)


def truncate_utf8(c: Column, width: int) -> Column:
    """Cut a string to its longest whole-character prefix of at most ``width`` UTF-8 bytes.

    A UTF-8 character takes one to four bytes, so the longest valid prefix is
    the first of the cuts at ``width``, ``width - 1``, ``width - 2`` and
    ``width - 3`` bytes that is valid UTF-8 (a cut inside a character leaves an
    invalid tail). Values within the width are returned as they are.
    """
    raw = F.encode(c, "UTF-8")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string"))
        for k in range(4)
        if width - k >= 0
    ]
    return F.when(F.octet_length(c) <= F.lit(width), c).otherwise(F.coalesce(*cuts))


def scrub_marker(c: Column, marker: str) -> Column:
    """Null when the value equals ``marker`` exactly, else the value."""
    return F.nullif(c, F.lit(marker))
