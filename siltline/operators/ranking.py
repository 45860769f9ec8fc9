"""Skew-tolerant ranking, deduplication and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col
from siltline.functions.values import blank_to_null, composite_key, all_not_null
from siltline.session import materialize

_SLICES_PER_PARTITION = 4
_SLICE_BITS = 12
# Only rows in the lowest 1/64 of the hash range are cut point candidates.
_CANDIDATE_HASH_LIMIT = -(2**63) + 2**58


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_column``.

    For limits up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles
    at most ``limit`` rows for a hot key.
    """
    window = Window.partitionBy(*map(quoted_col, keys)).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= limit
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordering by ``version_columns`` descending with nulls last."""
    return keep_first(df, keys, [quoted_col(name).desc() for name in version_columns])


def keep_max_answer(
    df: DataFrame, keys: Sequence[str], answer_column: str, tiebreak: str
) -> DataFrame:
    """Keep the row with the lexicographically highest answer per key; null and ``''`` tie last."""
    return keep_first(
        df,
        keys,
        [blank_to_null(quoted_col(answer_column)).desc(), quoted_col(tiebreak).desc()],
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1, ascending with nulls first; empty keys mean one group.

    Equivalent to ``row_number``, but avoids sorting a large group in a single task. Uniformly
    sampled cut points range-partition each large group into a number of slices proportional to
    its size. Rows are numbered within their slice, then offset by the row count of the preceding
    slices. Sampling only affects load balancing; the row numbers are always exact.
    """
    group_key = F.struct(*map(quoted_col, keys)) if keys else F.lit(0)
    keyed_df = df.withColumns(
        {"_group": group_key, "_order": F.struct(*map(quoted_col, order_by))}
    )
    cut_points = _sample_cut_points(keyed_df)
    # The size of both broadcasts is bounded by the number of cut points.
    if keys:
        keyed_df = keyed_df.join(F.broadcast(cut_points), "_group", "left")
    else:
        keyed_df = keyed_df.withColumn("_cuts", cut_points.select("_cuts").scalar())
    sliced_df = keyed_df.withColumn(
        "_slice", _count_below(F.col("_cuts"), F.col("_order"))
    )
    with_offsets = sliced_df.join(
        F.broadcast(_slice_offsets(sliced_df)), ["_group", "_slice"], "left"
    )

    slice_window = Window.partitionBy(*map(quoted_col, keys), "_slice").orderBy(
        *map(quoted_col, order_by)
    )
    row_number = F.coalesce("_offset", F.lit(0)) + F.row_number().over(slice_window)
    return with_offsets.select(
        *map(quoted_col, df.columns), row_number.alias(output_column)
    )


def fill_surrogate_key(
    df: DataFrame, id_column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Fill null ids with the MD5 of the keys and the row's ordinal within its key group.

    Rows that already have an id count towards the ordinal, and a null key leaves the id null.
    The ids are deterministic as long as ``order_by`` has no ties.

    Rows with an existing id or a null key pass through unchanged. One extra pass materializes the
    key and sort columns, plus the full row where an id is needed. Only groups with a missing id
    are numbered.
    """
    needs_id = quoted_col(id_column).isNull() & all_not_null(keys)
    ranking_columns = map(quoted_col, dict.fromkeys([*keys, *order_by]))
    row_struct = F.when(needs_id, F.struct("*")).alias("_row")
    projected_df = materialize(
        df.where(all_not_null(keys)).select(*ranking_columns, row_struct)
    )
    keys_to_fill = (
        projected_df.where("_row IS NOT NULL").select(*map(quoted_col, keys)).distinct()
    )
    digest = F.md5(composite_key([*map(quoted_col, keys), F.col("_ordinal")]))
    filled_df = (
        number_rows(
            materialize(projected_df.join(keys_to_fill, list(keys))),
            keys,
            order_by,
            "_ordinal",
        )
        .where("_row IS NOT NULL")
        .select("_row.*", "_ordinal")
        .withColumn(id_column, digest)
    )
    return df.where(~needs_id).union(filled_df.drop("_ordinal"))


def _sample_cut_points(keyed_df: DataFrame) -> DataFrame:
    """Sample a few cut points per shuffle partition, skipping small groups sampled only once.

    Rows are bucketed by hash and the lowest hash in each bucket is selected. A global top-n would
    instead send n rows from every task to a single task.
    """
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_SLICES_PER_PARTITION * num_partitions, 2**_SLICE_BITS - 1)
    row_hash = F.xxhash64("_group", "_order")
    candidates = keyed_df.where(row_hash < _CANDIDATE_HASH_LIMIT).withColumn(
        "_lot", F.pmod(row_hash, num_buckets)
    )
    return (
        keep_first(candidates, ["_lot"], [row_hash, F.col("_group"), F.col("_order")])
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_order")).alias("_cuts"))
        .where(F.array_size("_cuts") > 1)
    )


def _count_below(cut_points: Column, value: Column) -> Column:
    """Count the sorted cut points below ``value`` by binary search; null if the array is null."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(cut_points, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = F.lit([2**bit for bit in reversed(range(_SLICE_BITS))])
    return F.when(cut_points.isNotNull(), F.aggregate(steps, F.lit(0), search_step))


def _slice_offsets(sliced_df: DataFrame) -> DataFrame:
    """Compute the offset of each slice in a split group: the row count of the preceding slices."""
    sizes = (
        sliced_df.where(F.col("_cuts").isNotNull()).groupBy("_group", "_slice").count()
    )
    groups = sizes.groupBy("_group").agg(
        F.collect_list(F.struct("_slice", "count")).alias("sizes")
    )
    preceding = F.filter("sizes", lambda size: size["_slice"] < F.col("_slice"))
    offset = F.aggregate(
        preceding, F.lit(0).cast("long"), lambda acc, size: acc + size["count"]
    )
    slices = groups.withColumn("_slice", F.explode("sizes._slice"))
    # Grouping tells the optimizer that slices are unique, so it can eliminate the join when the
    # row numbers are unused.
    return slices.groupBy("_group", "_slice").agg(F.max(offset).alias("_offset"))
