"""Shared helpers for corpus operators. A corpus is a DataFrame with ``doc_id`` and ``text``.

Texts are passed to Python as UTF-8 bytes, so malformed text cannot fail a task. By default Spark
sends 10,000 rows per Arrow batch regardless of their size, and the buffers are off-heap.
:func:`select_texts` therefore caps the bytes per batch unless the session already sets a limit.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import siltline
from siltline.functions.names import quoted_col, make_unique_name
from siltline.llm.arrays import flatten_binary_array
from siltline.operators.ranking import top_per_group

# Serialise the operators with their tasks, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(siltline)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21

# For bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextBlock:
    """Rows and their concatenated texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def texts(self) -> list[bytes]:
        """Return the texts as a list, one per row."""
        return self.rows["text"].to_pylist()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def select_texts(docs: DataFrame, repaired: bool = False) -> DataFrame:
    """Select only ``doc_id`` and :func:`text_bytes`, so that other columns cannot interfere.

    If ``repaired`` is true, invalid UTF-8 bytes are replaced with U+FFFD.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    if repaired:
        docs = docs.select(
            "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
        )
    return docs.select(F.col("doc_id").cast("long"), text_bytes())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, for operators that compare documents and need unique ids.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, and
    the other columns break ties. The result is partitioned by id, so all joins to it in one query
    share a single shuffle of the texts.
    """
    valid_docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).where(
        "doc_id IS NOT NULL"
    )
    return first_row_per_id(valid_docs.repartition("doc_id"))


def first_row_per_id(docs: DataFrame, *order_by: Column) -> DataFrame:
    """Return the first row per id by ``order_by``, then by text and other columns descending."""
    tiebreakers = [
        quoted_col(name).desc()
        for name, dtype in docs.dtypes
        if name not in ("doc_id", "text")
        and "map<" not in dtype
        and "variant" not in dtype
    ]
    rank = make_unique_name("place", docs.columns)
    order = [*order_by, F.desc("text"), *tiebreakers]
    return top_per_group(docs, ["doc_id"], order, 1, rank).drop(rank)


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def num_partitions_for(total_size: float, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, at least 1."""
    return max(1, math.ceil(total_size / partition_size))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[TextBlock]:
    """Rebatch rows into blocks of up to ``max_bytes`` of text. A longer text gets its own block."""
    for batch in _coalesce_batches(batches, max_bytes):
        data, offsets = flatten_binary_array(batch["text"])
        start = 0
        while start < batch.num_rows:
            max_end = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = max(start + 1, int(max_end))
            yield TextBlock(
                batch.slice(start, end - start),
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            start = end


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
