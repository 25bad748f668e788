"""Samples and previews: repeatable hash samples, random samples and ordered top-n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot import schema
from carlot.functions.hashing import md5_bucket


def sample_hashed(df: DataFrame, key: str = schema.ID, per_10000: int = 100) -> DataFrame:
    """Rows whose key falls in the first ``per_10000`` of 10,000 MD5 buckets.

    The sample depends only on the key, so every version of a sampled ad is
    kept and the same input gives the same sample under any partitioning.
    """
    return df.where(md5_bucket(F.col(key)) < per_10000)


def sample_random(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement; unseeded runs differ from each other."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def preview(df: DataFrame, n: int = 20, order_by: str = schema.ID) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (each task keeps its own top n before merging)."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
