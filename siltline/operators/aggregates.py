"""Counts, rates and quantiles per group."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col
from siltline.functions.values import all_of

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Allow a quantile rank error of up to 0.1% to keep the sketches small.
QUANTILE_ACCURACY = 1000
_MERGE_BUCKETS = 256


def count_keys(
    df: DataFrame,
    group_cols: Sequence[str],
    complete: Mapping[str, Sequence[str]],
    with_nulls: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return ``row_count`` and exact distinct counts of several composite keys per group.

    Both mappings map an output column name to its key columns. ``complete`` keys exclude
    combinations containing a null; ``with_nulls`` keys treat null as a distinct value.
    """
    with_nulls = with_nulls or {}
    required_cols = dict.fromkeys(
        chain(group_cols, *complete.values(), *with_nulls.values())
    )
    key_counts = df.groupBy(*map(quoted_col, required_cols)).agg(
        F.count("*").alias("_rows")
    )

    def count_distinct_if(key: Sequence[str], condition: Column) -> Column:
        if set(required_cols) == {*group_cols, *key}:
            return F.count_if(condition)
        return F.count_distinct(F.when(condition, F.struct(*map(quoted_col, key))))

    return key_counts.groupBy(*map(quoted_col, group_cols)).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        *(
            count_distinct_if(
                key, all_of(quoted_col(column).isNotNull() for column in key)
            ).alias(name)
            for name, key in complete.items()
        ),
        *(
            count_distinct_if(key, F.lit(True)).alias(name)
            for name, key in with_nulls.items()
        ),
    )


def preaggregate_by_bucket(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> GroupedData:
    """Pre-aggregate by group and bucket of partitions, then regroup for the final merge.

    Every task produces a sketch of several kilobytes. On a large table, merging them all at once
    would overload the single task that runs a group's final aggregation.
    """
    bucket = F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("_lot")
    partial_aggs = (
        df.select("*", bucket)
        .groupBy(*map(quoted_col, group_cols), "_lot")
        .agg(*agg_exprs)
    )
    return partial_aggs.groupBy(*map(quoted_col, group_cols))


def distinct_sketch(*columns: Column) -> Column:
    """Aggregate value combinations into a HyperLogLog sketch, skipping any that contain a null."""
    key_hash = F.when(
        all_of(column.isNotNull() for column in columns), F.xxhash64(*columns)
    )
    return F.hll_sketch_agg(key_hash, _SKETCH_BITS)


def distinct_estimate(sketches: Column) -> Column:
    """Merge HyperLogLog sketches into an approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def approx_count_distinct_keys(
    df: DataFrame, group_cols: Sequence[str], complete: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Approximate :func:`count_keys` with HyperLogLog sketches to avoid shuffling the keys."""
    sketches = [
        distinct_sketch(*map(quoted_col, key)).alias(name)
        for name, key in complete.items()
    ]
    return preaggregate_by_bucket(
        df, group_cols, F.count("*").alias("_rows"), *sketches
    ).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        *(distinct_estimate(quoted_col(name)).alias(name) for name in complete),
    )


def rate_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    seconds: Column,
    quantity: Column,
    unit: str,
) -> DataFrame:
    """Compute ``total_seconds``, ``total_<unit>`` and ``<unit>_per_second`` for each group."""
    return df.groupBy(*map(quoted_col, group_cols)).agg(
        F.sum(seconds).alias("total_seconds"),
        F.sum(quantity).alias(f"total_{unit}"),
        F.try_divide(F.sum(quantity), F.sum(seconds)).alias(f"{unit}_per_second"),
    )


def cut_points(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Compute approximate quantiles that split a column into equal-frequency ranges, in one pass.

    Each row has ``cut_no``, ``cut_value`` and the exact ``value_count``. Nulls are excluded.
    """
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    quantiles_df = df.agg(
        F.percentile_approx(quoted_col(column), probabilities, QUANTILE_ACCURACY).alias(
            "cuts"
        ),
        F.count(quoted_col(column)).alias("value_count"),
    )
    return quantiles_df.select(
        F.posexplode("cuts").alias("place", "cut_value"), "value_count"
    ).select((F.col("place") + 1).alias("cut_no"), "cut_value", "value_count")
