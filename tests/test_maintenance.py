"""Tests for compaction, clustering, statistics and caching."""

import random
from datetime import datetime
from itertools import combinations

from pyspark.sql import functions as F

from siltline.maintenance.job import (
    MaintenanceTask,
    TableMaintenanceSpec,
    warm_cache,
    maintain,
)
from siltline.maintenance.layout import (
    cluster_table,
    compact,
    count_overlapping_file_pairs,
)
from siltline.maintenance.statistics import profile_columns
from tests.support import assert_rows, mean_file_range_coverage, get_logged_statuses


def row_counts_per_file(table) -> list[int]:
    return [
        row["count"]
        for row in table.read().groupBy(F.input_file_name()).count().collect()
    ]


def test_compaction_preserves_rows_and_respects_max_file_rows(spark, lake):
    table = lake.table("test.scattered")
    table.append(spark.range(50, numPartitions=20))
    table.append(spark.range(50, 250, numPartitions=1))
    compact(table, max_file_rows=100)
    assert (
        len(row_counts_per_file(table)) <= 6 and max(row_counts_per_file(table)) <= 100
    )
    assert_rows(table.read(), [(n,) for n in range(250)])


def test_clustering_splits_skewed_key_without_overlap(spark, lake):
    table = lake.table("test.hot")
    table.replace(
        spark.range(4000).withColumn("day", F.greatest(F.col("id") - 2000, F.lit(0)))
    )
    cluster_table(table, ["day"], rows_per_file=500)
    assert (
        len(row_counts_per_file(table)) == 8 and max(row_counts_per_file(table)) < 800
    )
    assert (
        spark.range(1)
        .select(count_overlapping_file_pairs(table.read(), "day"))
        .first()[0]
        == 0
    )


def test_clustering_supports_multiple_columns_of_mixed_types(spark, lake):
    df = spark.range(6000).select(
        F.when(F.rand(1) < 0.67, F.exp(F.rand(2) * 30)).otherwise(5.0).alias("skewed"),
        F.when(F.rand(3) < 0.9, F.md5(F.col("id").cast("string"))).alias("text"),
        F.lit(None).cast("date").alias("empty"),
        F.create_map("id", "id").alias("unhashable"),
    )
    table = lake.table("test.wide")
    before = table.append(df).collect()
    cluster_table(table, ["skewed", "text", "empty"], min_files=48)
    assert_rows(table.read(), before)
    for column in ("skewed", "text"):
        assert (
            mean_file_range_coverage(
                table.read().select(F.input_file_name(), column).collect()
            )
            < 0.4
        )


def test_overlapping_file_pair_count_matches_brute_force(spark, lake, frame):
    rng = random.Random(3)
    ranges = [sorted(rng.choices(range(6), k=2)) for _ in range(14)]
    rows = [
        (file_id, value)
        for file_id, bounds in enumerate([*ranges, [None]])
        for value in bounds
    ]
    frame("file int, v int", *rows).coalesce(1).write.partitionBy("file").parquet(
        lake.path("t")
    )
    count_df = spark.range(1).select(
        count_overlapping_file_pairs(spark.read.parquet(lake.path("t")), "v")
    )
    assert count_df.first()[0] == sum(
        a[0] < b[1] and b[0] < a[1] for a, b in combinations(ranges, 2)
    )


def test_profile_columns_supports_mixed_types(frame):
    df = frame(
        "text string, n int, bytes binary, list array<int>, empty timestamp_ntz",
        ("😀", 10, b"\x01", [1], None),
        ("", 9, None, [1], None),
    )
    expected = [
        ("text", 2, 0, "", "😀", 1, 2),
        ("n", 2, 0, "9", "10", None, 2),
        ("bytes", 2, 1, "01", "01", 1, 1),
        ("list", 2, 0, "[1]", "[1]", 3, 1),
        ("empty", 2, 2, None, None, None, 0),
    ]
    assert_rows(profile_columns(df), expected)


def test_failed_action_does_not_block_other_actions(spark, lake, frame):
    table = lake.table("test.rows")
    table.append(
        frame(
            "k int, list array<int>, at timestamp_ntz", (7, [1], datetime(2024, 1, 1))
        )
    )
    specs = [
        TableMaintenanceSpec("test.missing", compact=True),
        TableMaintenanceSpec(
            "test.rows", statistics=True, cluster_by=["no_such_column"], cache=True
        ),
    ]
    report = maintain(lake, MaintenanceTask("nightly", specs), datetime(2025, 1, 1))
    statuses = [
        [outcome.status for outcome in table_outcomes.values()]
        for table_outcomes in report.outcomes.values()
    ]
    assert statuses == [
        ["Skipped", "Failed", "Skipped"],
        ["Failed", "Skipped", "Completed"],
    ]
    assert dict(spark.sql(f"DESCRIBE EXTENDED {table.name} k").collect())["max"] == "7"
    assert report.to_cache == ["test.rows"] and get_logged_statuses(
        lake, "nightly"
    ) == ["Running", "Failed"]


def test_warm_cache_is_idempotent(spark, lake):
    table = lake.table("test.rows")
    table.replace(spark.range(3))
    for _ in range(2):
        outcomes = warm_cache(lake, ["test.missing", "test.rows"])
        assert [outcome.error for outcome in outcomes.values()] == [
            "no such table",
            None,
        ]
        assert spark.catalog.isCached(table.name)
    table.replace(spark.range(5))
    assert table.read().count() == 5
