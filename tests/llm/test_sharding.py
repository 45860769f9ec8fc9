"""Tests for shuffling rows into shards with a Feistel permutation."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltline.llm import queries
from siltline.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.plain import read_texts
from tests.support import assert_rows, get_physical_plan, override_spark_conf


def assert_shards_balanced(rows, n_shards):
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < n_shards for row in rows)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_well_distributed_and_round_trips_beyond_32_bits(spark):
    permutation = FeistelPermutation(10**15 + 3)
    permuted_df = spark.range(2000).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = permuted_df.select("*", permutation.backward(permuted_df.position)).collect()
    ids, positions, restored_ids = np.array(rows).T
    assert (restored_ids == ids).all() and abs(np.corrcoef(ids, positions)[0, 1]) < 0.1
    assert 0.45 < positions.mean() / 10**15 < 0.55


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    result = queries.shuffled_shards(spark, data_dir)
    assert_shards_balanced(result.collect(), 16)
    doc_bytes = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(data_dir).items()
    }
    expected = [
        (
            doc_id,
            len(doc_bytes[doc_id]) + 1,
            zlib.crc32(doc_bytes[doc_id]),
            "rows",
            None,
            row_number,
        )
        for row_number, doc_id in enumerate(sorted(doc_bytes))
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).select((F.col("id") ** 3).alias("doc_id"))
    baseline = assign_shards(df, 7).collect()
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": False}):
        result = assign_shards(df.repartition(11), 7)
        assert_rows(result, baseline)
    assert set(assign_shards(df, 7, seed=1).collect()) != set(baseline)
    assert result.where(
        row_number_at(result.shard, result.slot, 500, 7) != result.row_number
    ).isEmpty()


def test_handles_edge_case_rows(corpus, cluttered):
    rows = [(None, None), (None, "a"), (1, ""), (2, "x" * 10**6), *[(3, "same")] * 300]
    sharded_rows = assign_shards(cluttered(corpus(rows)), 16).collect()
    assert_shards_balanced(sharded_rows, 16)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(row.tag is None and row["range"] is None for row in sharded_rows)
    assert assign_shards(corpus([]), 16).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    assert [row.slot for row in written_rows] == list(range(30))
