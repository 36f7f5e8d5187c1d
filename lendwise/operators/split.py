"""Reproducible train / validation / test assignment.

The split is a pure function of the seed and the row key, so it does not
depend on partitioning, ordering or reruns, and every version of a listing
lands in the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.spec import DEFAULT_SEED, KEY, SPLIT_BOUNDS, SPLIT_BUCKETS

SPLITS = tuple(name for name, _ in SPLIT_BOUNDS)


def hash_bucket(key: str | Column = KEY, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number, mod 10000."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    unsigned = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (unsigned % F.lit(SPLIT_BUCKETS)).cast("int")


def split_of(bucket: Column) -> Column:
    """Split name for a bucket, by the cumulative bounds."""
    expr = None
    for name, upper in SPLIT_BOUNDS:
        cond = bucket < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def assign_split(df: DataFrame, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """Add ``bucket`` and ``split`` columns.  A null key is an error upstream
    (validation rejects it), so it never reaches here."""
    return df.withColumn("bucket", hash_bucket(key, seed)).withColumn("split", split_of(F.col("bucket")))


def random_split_column(df: DataFrame, weights=(0.8, 0.1, 0.1), seed: int = DEFAULT_SEED) -> DataFrame:
    """Keyless split: a seeded uniform draw per row, as ``randomSplit`` does.

    Unlike :func:`assign_split` the result depends on the input partitioning,
    so it is reproducible only for the same physical input.
    """
    total = float(sum(weights))
    u = F.rand(seed)
    expr = None
    cum = 0.0
    for name, w in zip(SPLITS, weights, strict=True):
        cum += w / total
        cond = u < F.lit(cum)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr.otherwise(F.lit(SPLITS[-1])))
