"""Cluster near-duplicate documents by SimHash fingerprint.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are
bucketed into cells using the pigeonhole principle: if the bits are split into ``max_distance + 1``
blocks, two fingerprints within that Hamming distance match on at least one block. A cell that is
too large for one task is split recursively on the bits that still vary within it. Each cell is
searched with a Gray-order index and emits only a spanning forest of its edges. Connectivity is
preserved, and no cell is truncated.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col, make_unique_name
from siltline.llm import arrays
from siltline.llm.components import connected_components
from siltline.llm.corpus import (
    first_row_per_id,
    select_texts,
    iter_text_blocks,
    text_bytes,
)
from siltline.llm.hamming_index import GrayIndex
from siltline.llm.shingles import shingle_hashes
from siltline.operators.broadcast import broadcast_if_small
from siltline.session import materialize

MAX_CELL_SIZE = 2**13

_BLOCK_BYTES = 2**22
_SHINGLE_BATCH_SIZE = 2**15
_ENTRIES_PER_INDEX = 2**16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the strict bitwise majority of XXH64 shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(shingle_hashes(text, shingle_words), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` for each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            values = pa.array(
                [simhash(text, shingle_words) for text in block.texts()], pa.int64()
            )
            yield block.rows.drop_columns("text").append_column("fingerprint", values)

    if shingle_words < 1:
        raise ValueError("a shingle has one word at least")
    hashed = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the row's connected
    component. Two documents share an edge if the Hamming distance between their fingerprints is at
    most ``max_distance``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Shingles are weighted by
    frequency, and a text with fewer than ``shingle_words`` words forms a single shingle. Tied bits
    are set to zero. Null texts and texts without words get fingerprint zero and are clustered like
    any other.

    Every row is processed in full and returned, including duplicate rows and rows with a null id.
    ``component_id`` is null if all ids in the cluster are null. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words).drop("text_hash")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each cluster from :func:`cluster_near_duplicates`.

    Rows with a null id are dropped. If several cluster representatives share an id, only one is
    kept, with row content as the tie-breaker.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    hash_col = make_unique_name("text_hash", docs.columns)
    representatives = (
        cluster_fingerprints(fingerprints, max_distance)
        .where(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .agg(F.min("text_hash").alias(hash_col))
    )
    candidates = docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(
        representatives, "doc_id"
    )
    # Sort on the hash match: a filter would become part of the join key and reshuffle the texts.
    is_representative = F.xxhash64(text_bytes()) == F.col(hash_col)
    return first_row_per_id(candidates, is_representative.desc()).select(
        *map(quoted_col, docs.columns)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and a 64-bit ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance lies between 0 and 63 bits")
    min_doc_id = F.min("doc_id").alias("first_id")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(min_doc_id))
    cells = _cells(distinct.select("fingerprint"), max_distance, max_cell_size)
    roots = connected_components(_build_edges(cells, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    # Materialize so that both join sides are shuffled, which lets Spark split skewed fingerprints.
    clusters = materialize(
        with_roots.join(component_ids, "root").select("fingerprint", "component_id")
    )
    return fingerprints.join(clusters, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def _cells(fingerprints: DataFrame, max_distance: int, max_cell_size: int) -> DataFrame:
    """Bucket fingerprints so that any two within ``max_distance`` share at least one ``cell``."""
    num_blocks = max_distance + 1
    # Use a scalar subquery so the masks over all 64 bits are computed once instead of per row.
    masks = fingerprints.sparkSession.range(-1, 0).select(
        _block_masks(F.col("id"), num_blocks)
    )
    pending = fingerprints.withColumns({"cell": F.lit(0), "masks": masks.scalar()})
    completed = []
    while True:
        masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
        cells = pending.select(
            "fingerprint", "cell", F.explode("masks").alias("mask")
        ).select(F.xxhash64("cell", "mask", masked).alias("cell"), "fingerprint")
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        # A cell with fewer varying bits than blocks cannot be split, but is small anyway.
        oversized_cells = broadcast_if_small(
            cells.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits)
            .where(
                (F.col("size") > max_cell_size) & (F.bit_count("varying") >= num_blocks)
            )
            .select("cell", _block_masks(F.col("varying"), num_blocks).alias("masks"))
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed, cells)
        completed.append(cells.join(oversized_cells, "cell", "left_anti"))
        pending = materialize(cells.join(oversized_cells, "cell"))


def _block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _build_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Build edges from each fingerprint to the minimum fingerprint of its cluster within a cell."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            batches, "cell", "one", _ENTRIES_PER_INDEX
        ):
            unsigned = batch["fingerprint"].to_numpy().view(np.uint64)
            index = GrayIndex(batch["cell"].to_numpy(), unsigned)
            members = index.fingerprints.view(np.int64)
            labels = index.classes(max_distance)
            cluster_min = members.copy()
            np.minimum.at(cluster_min, labels, members)
            has_edge = members != cluster_min[labels]
            yield pa.record_batch(
                {"member": members[has_edge], "least": cluster_min[labels][has_edge]}
            )

    sorted_cells = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .withColumn("one", F.lit(1))
    )
    return sorted_cells.mapInArrow(find_edges, "member long, least long")
