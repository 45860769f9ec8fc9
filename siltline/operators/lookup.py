"""Joins against manually maintained lookup tables and on differently named join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col
from siltline.lineage import ROW_ID
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.ranking import keep_latest
from siltline.operators.snapshots import latest_snapshot


def current_lookup(
    snapshots: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest snapshot of a lookup table, with one row per non-null key.

    Duplicate keys resolve to the highest row id, so a join against the result never fans out.
    """
    latest_df = latest_snapshot(snapshots).where(quoted_col(key).isNotNull())
    return broadcast_if_small(
        keep_latest(latest_df, [key], [ROW_ID]).select(key, *value_columns)
    )


def enrich(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``join_key`` to the lookup's first column and add the lookup's other columns."""
    keyed_df = lookup_df.withColumnRenamed(lookup_df.columns[0], "_lookup_key")
    return df.join(keyed_df, join_key == F.col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def standardise(
    df: DataFrame, name: Column, mapping_df: DataFrame, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the value of ``name`` in a two-column mapping, or to ``name``."""
    mapped_df = enrich(df, name, mapping_df.toDF("_spelling", "_standard"))
    return mapped_df.withColumn(output_column, F.coalesce("_standard", name)).drop(
        "_standard"
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Equi-join on pairs of left and right column names; the join keys keep their left names."""
    right_to_left = {right_key: left_key for left_key, right_key in keys.items()}
    return left.join(
        right.toDF(*(right_to_left.get(c, c) for c in right.columns)), list(keys), how
    )
