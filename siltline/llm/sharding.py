"""Shuffle rows into shards reproducibly, using a Feistel permutation of the global row numbers.

Everything here is a Spark expression. Since the shuffle is a formula rather than a sort by random
keys, a row's shard and slot can be computed from its row number alone, and vice versa. This lets
an interrupted training run determine which row to resume from.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col, make_unique_name
from siltline.session import materialize

_ROUNDS = 6
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``, determined by ``seed``.

    The Feistel network permutes a domain of ``side * side`` integers. Out-of-range outputs are
    handled by cycle walking: the network is reapplied until the value is below ``size``. This takes
    no more steps than there are out-of-range values, so it always terminates.
    """

    size: int
    seed: int = 0

    @property
    def side(self) -> int:
        """The side length of the smallest square domain that covers ``size`` values."""
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(
            index, lambda value: self._rounds(value, 1, _ROUNDS, self._scramble)
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(
            position, lambda value: self._rounds(value, _ROUNDS, 1, self._restore)
        )

    def _walk(self, value: Column, network: Callable[[Column], Column]) -> Column:
        # Nested loops cover the worst-case cycle walk without putting a large array in the plan.
        iterations = F.array_repeat(
            F.lit(True), math.isqrt(self.side**2 - self.size) + 1
        )

        def repeat_until_in_range(
            start: Column, step: Callable[[Column], Column]
        ) -> Column:
            return F.aggregate(
                iterations,
                start,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(step(acc)),
            )

        permuted = network(value.cast("long"))
        cycle_walked = repeat_until_in_range(
            permuted, lambda acc: repeat_until_in_range(acc, network)
        )
        return F.when(permuted < self.size, permuted).otherwise(cycle_walked)

    def _rounds(
        self, value: Column, first_round: int, last_round: int, step: Callable
    ) -> Column:
        return F.aggregate(
            F.sequence(F.lit(first_round), F.lit(last_round)), value, step
        )

    def _scramble(self, value: Column, round_number: Column) -> Column:
        left, right = _divmod(value, self.side)
        return right * self.side + F.pmod(
            left + self._noise(right, round_number), self.side
        )

    def _restore(self, value: Column, round_number: Column) -> Column:
        right, mixed = _divmod(value, self.side)
        return (
            F.pmod(mixed - self._noise(right, round_number), self.side) * self.side
            + right
        )

    def _noise(self, half: Column, round_number: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_number, half), self.side
        )


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing input columns of those names.

    Rows are numbered from 0 in ``order_by`` order, nulls first, and the permuted numbers are
    assigned to shards round-robin. Shard sizes therefore differ by at most one, and slots are
    contiguous. The result depends only on the seed and the rows, not on files or partitioning.

    Every row is assigned, whatever its text and including duplicates. Rows that tie on ``order_by``
    are ordered arbitrarily; add a tie-breaker column to avoid this. Empty input gives empty output.
    The rows are materialized once, so drop unneeded columns first.
    """
    if num_shards < 1:
        raise ValueError("there must be one shard at least")
    numbered = _with_row_numbers(df, order_by)
    position = FeistelPermutation(numbered.count(), seed).forward(F.col("row_number"))
    slot, shard = _divmod(F.col("shard"), num_shards)
    return numbered.withColumn("shard", position).withColumns(
        {"shard": shard.cast("int"), "slot": slot}
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that :func:`assign_shards` maps to the given shard and slot."""
    return FeistelPermutation(num_rows, seed).backward(
        slot.cast("long") * num_shards + shard
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _with_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global ``row_number``: sort, number within each partition, and add its offset."""
    id_col = make_unique_name("tag", df.columns)
    # Break ties by input partition, so that many equal rows spread over several range partitions.
    with_partition_id = df.withColumn(id_col, F.spark_partition_id())
    ordered = with_partition_id.orderBy(*map(quoted_col, order_by), id_col)
    materialized = materialize(
        ordered.withColumn(id_col, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(id_col, _ROW_BITS)
    # One row per shuffle partition, which bounds the size of the window and the broadcast.
    partition_sizes = materialized.groupBy(partition_id.alias("range")).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("range")
    ) - F.col("count")
    offset_col = make_unique_name("shift", df.columns)
    offsets = partition_sizes.select(
        F.struct("range", preceding_rows.alias("before")).alias(offset_col)
    )
    return (
        materialized.join(
            F.broadcast(offsets), partition_id == F.col(offset_col)["range"]
        )
        .withColumn(
            "row_number", F.col(offset_col)["before"] + F.col(id_col) % 2**_ROW_BITS
        )
        .drop(id_col, offset_col)
    )


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    return F.call_function("div", value, F.lit(divisor).cast("long")), value % divisor
