"""Compaction and clustering, which rewrite a table's files without changing its data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from siltline.functions.names import quoted_col
from siltline.lake.tables import Table
from siltline.operators.ranking import number_rows
from siltline.session import checkpoint

ROWS_PER_FILE = 1_000_000

_RUNS_PER_FILE = 1000
# Each clustering column is divided into at most 2**10 ranges of about equal size.
_RANK_BITS = 10
_SAMPLES_PER_RANGE = 8


def compact(table: Table, max_file_rows: int = ROWS_PER_FILE) -> None:
    """Compact a table into large files, at most twice as many as ``max_file_rows`` requires.

    Runs of consecutive rows are hash-partitioned by source file and offset. This balances output
    files regardless of input file sizes, preserves data locality and is deterministic on retry.
    """
    df = table.read()
    run_index = F.floor(
        F.col("_metadata.row_index") / math.ceil(max_file_rows / _RUNS_PER_FILE)
    )
    keyed_df = df.withColumn("_run", F.xxhash64("_metadata.file_path", run_index))
    repartitioned_df = keyed_df.repartition(
        _files_needed(df, max_file_rows), "_run"
    ).drop("_run")
    table.replace(repartitioned_df, max_file_rows)


def cluster_table(
    table: Table,
    columns: Sequence[str],
    min_files: int = 1,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Rewrite a table so that a filter on any of the columns can skip most of its files."""
    df = table.read()
    table.replace(
        cluster_rows(df, columns, max(min_files, _files_needed(df, rows_per_file)))
    )


def cluster_rows(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Range-partition rows evenly and sort them by one column, or by the Z-order of several.

    A row hash breaks ties, so a heavily skewed value is split across multiple files.
    """
    if not columns:
        raise ValueError("clustering needs at least one column")
    if len(columns) == 1:
        keyed_df = df.withColumn("_position", quoted_col(columns[0]))
    else:
        keyed_df = _with_z_position(df, columns)
    atomic_cols = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return (
        keyed_df.repartitionByRange(
            num_files, "_position", F.xxhash64(F.lit(0), *atomic_cols)
        )
        .sortWithinPartitions("_position")
        .drop("_position")
    )


def count_overlapping_file_pairs(df: DataFrame, column: str) -> Column:
    """Count pairs of data files whose min/max ranges for a column overlap beyond an endpoint.

    The count is 0 for a well-clustered table. No self-join is needed: with all endpoints sorted,
    n disjoint ranges start at positions 1, 3, 5 and so on, which sum to n**2, and each overlap
    moves one start a position earlier.
    """
    value = quoted_col(column)
    per_file = df.where(value.isNotNull()).groupBy("_metadata.file_path")
    ranges = checkpoint(
        per_file.agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    endpoints = ranges.select(
        "*", F.posexplode(F.array("low", "high")).alias("is_end", "value")
    )
    # For equal values, sort range ends first, then single-value ranges, then range starts.
    tiebreaker = F.when(F.col("low") == F.col("high"), 1).otherwise(
        2 - 2 * F.col("is_end")
    )
    order_by = ["value", "turn", "file_path", "is_end"]
    starts = number_rows(
        endpoints.withColumn("turn", tiebreaker), [], order_by, "place"
    ).where("is_end = 0")
    return starts.agg(
        F.count("*") * F.count("*") - F.coalesce(F.sum("place"), F.lit(0))
    ).scalar()


def _files_needed(df: DataFrame, rows_per_file: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_file))


def _with_z_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a Z-order key by interleaving rank bits. Unlike values, ranks are evenly distributed."""
    bits = min(_RANK_BITS, 63 // len(columns))
    rank_cols = [f"_rank{index}" for index in range(len(columns))]
    non_null_counts = df.agg(
        *(F.count(quoted_col(column)) for column in columns)
    ).first()
    ranked_df = df
    for column, count, rank_col in zip(columns, non_null_counts, rank_cols):
        fraction = min(1.0, (_SAMPLES_PER_RANGE << bits) / max(count, 1))
        boundaries = _range_boundaries(
            df.select(quoted_col(column)).sample(fraction, seed=0), bits
        )
        ranked_df = _with_rank(
            ranked_df, quoted_col(column), boundaries, rank_col, bits
        )
    z_order_sql = " + ".join(
        f"shiftleft(bigint(getbit({rank_col}, {bit})), {bit * len(rank_cols) + index})"
        for index, rank_col in enumerate(rank_cols)
        for bit in range(bits)
    )
    return ranked_df.withColumn("_position", F.expr(z_order_sql)).drop(*rank_cols)


def _range_boundaries(sample_df: DataFrame, bits: int) -> Column:
    """Return the lower bounds of ``2**bits`` quantile ranges from a few thousand sampled rows."""
    sorted_df = sample_df.agg(
        F.sort_array(F.collect_list(sample_df[0])).alias("values")
    )
    indices = F.sequence(F.lit(0), F.lit((1 << bits) - 1))
    boundaries = F.transform(
        indices,
        lambda index: F.get(
            "values", F.shiftright(index * F.array_size("values"), bits)
        ),
    )
    return sorted_df.select(boundaries).scalar()


def _with_rank(
    df: DataFrame, value: Column, boundaries: Column, rank_col: str, bits: int
) -> DataFrame:
    """Add each value's range index by binary search, which works for any type. Nulls rank first."""
    df = df.withColumns({"_starts": boundaries, rank_col: F.lit(0)})
    for bit in reversed(range(bits)):
        candidate = F.col(rank_col) + (1 << bit)
        meets_lower_bound = F.get("_starts", candidate) <= value
        df = df.withColumn(
            rank_col, F.when(meets_lower_bound, candidate).otherwise(F.col(rank_col))
        )
    return df.drop("_starts")
