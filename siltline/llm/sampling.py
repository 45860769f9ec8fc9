"""Deterministic, bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, independent of partitioning.

    Most other rows are filtered out before the shuffle, since a plain top-n would send ``limit``
    rows from every task to a single one.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = (2 * limit + 64) / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(limit)
    )
