"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm counts open sequences by remaining capacity (the gap) and places each piece to
minimize the sum of the squared counts. This fills sequences exactly where possible and otherwise
maintains a spread of gap sizes, so that later pieces can fit exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.llm.arrays import iter_sorted_groups
from siltline.llm.corpus import num_partitions_for
from siltline.llm.tokenizing import token_pieces

DOCUMENTS_PER_BUCKET = 2**13

_SEQUENCE_BITS = 32


class SumOfSquaresPacker:
    """Online bin packer that tracks only the sequences with remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence id and offset.

        A new sequence is opened only if no open one has room. Ties go to the tighter fit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        residuals = np.flatnonzero(self._counts[length:])
        if len(residuals):
            # The old gap's count drops by one; the new gap's rises unless the sequence is now full.
            added_cost = (2 * self._counts[residuals] + 1) * (residuals > 0)
            gap = length + int(
                residuals[
                    np.argmin(added_cost - (2 * self._counts[residuals + length] - 1))
                ]
            )
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize with :func:`~siltline.llm.tokenizing.token_pieces`, then :func:`pack_pieces`."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    return pack_pieces(pieces, capacity, num_buckets_for(docs))


def num_buckets_for(docs: DataFrame) -> int:
    """Return a bucket count that gives each bucket enough documents to fill its sequences."""
    return num_partitions_for(docs.count(), DOCUMENTS_PER_BUCKET)


def pack_pieces(pieces: DataFrame, capacity: int, lots: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into ``lots`` buckets, so each has the same length distribution
    regardless of source or document length. Each bucket is streamed through its own packer, longest
    pieces first, with ties broken by id and piece. Offsets are contiguous; sequence ids are not.

    Every row is packed, including duplicates and rows with a null id. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Empty input gives empty output.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in iter_sorted_groups(batches, "sequence_id"):
            packer = SumOfSquaresPacker(capacity)
            for batch in bucket_batches:
                sequence_ids, offsets = np.array(
                    [*map(packer.place, batch["length"].to_pylist())]
                ).T
                new_columns = [
                    pa.array(sequence_ids + (bucket << _SEQUENCE_BITS)),
                    pa.array(offsets),
                ]
                yield pa.record_batch(
                    [*batch.columns[:-2], *new_columns], batch.column_names
                )

    bucket = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(lots))
    bucketed = pieces.drop("sequence_id", "offset").withColumns(
        {"sequence_id": bucket, "offset": F.lit(0).cast("long")}
    )
    return (
        bucketed.repartition("sequence_id")
        .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, bucketed.schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
