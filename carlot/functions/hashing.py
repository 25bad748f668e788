"""Deterministic hashing expressions: row digests and repeatable sample buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*cols: str | Column) -> Column:
    """SHA-256 of a row's values, so whole-row identity can be shuffled in 32 bytes.

    Two rows get the same digest exactly when every value is equal (a null
    equal to a null): the JSON text of the row is an unambiguous encoding.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def md5_bucket(c: Column, buckets: int = 10000) -> Column:
    """The first 8 hex digits of MD5 over the UTF-8 bytes, as an unsigned integer, modulo ``buckets``."""
    prefix = F.substring(F.md5(c), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(buckets))


def stable_salt(c: Column, buckets: int) -> Column:
    """A salt in ``[0, buckets)`` derived from a column, identical on every recomputation."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")
