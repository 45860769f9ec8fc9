"""Tests for the merge operator and for merges into stored tables."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from siltline.functions.times import time_literal
from siltline.lake.merging import (
    SEGMENT_ROWS_SETTING,
    MergeCounts,
    delete_missing_keys,
    merge_into,
)
from siltline.operators.broadcast import MAX_BYTES_SETTING
from siltline.operators.changes import compare_states
from siltline.operators.merge import MergeRules, mark_missing_keys, merge
from tests.support import assert_rows, get_physical_plan, override_spark_conf

KEY_VALUE_SCHEMA = "k int, v string"


def test_merge_labels_each_row_with_its_action(frame):
    target = frame(
        KEY_VALUE_SCHEMA, (1, "same"), (2, "old"), (3, "stays"), (None, "keyless")
    )
    batch = frame(
        KEY_VALUE_SCHEMA,
        (1, "same"),
        (2, None),
        (4, "new"),
        (None, "keyless"),
        (None, "keyless"),
    )
    expected = [
        (1, "same", "unchanged"),
        (2, None, "updated"),
        (3, "stays", "kept"),
        (4, "new", "inserted"),
        (None, "keyless", "kept"),
        *[(None, "keyless", "inserted")] * 2,
    ]
    assert_rows(merge(target, batch, MergeRules(["k"])), expected)


def test_audit_columns_are_set_only_on_matching_action(frame):
    target = frame(
        f"{KEY_VALUE_SCHEMA}, made string, was string",
        (1, "a", "t0", None),
        (2, "b", "t0", None),
    )
    batch = frame("K int, V string", (1, "a"), (2, "c"), (3, "d"))
    rules = MergeRules(
        ["k"], on_insert={"MADE": F.lit("t1")}, on_update={"was": F.col("target.v")}
    )
    expected = [
        (1, "a", "t0", None, "unchanged"),
        (2, "c", "t0", "b", "updated"),
        (3, "d", "t1", None, "inserted"),
    ]
    assert_rows(merge(target, batch, rules), expected)


def test_merge_handles_carried_ignored_and_generated_columns(frame):
    ddl = "k int, v int, carried int, ignored int, twice int"
    target = frame(ddl, (1, 1, 0, 0, 2), (2, 2, 0, 0, 4))
    batch = frame(ddl, (1, 1, 9, 9, 9), (2, 5, 9, 9, 9), (3, 3, 9, 9, 9))
    rules = MergeRules(
        ["k"],
        carried=["carried"],
        ignored=["ignored"],
        generated={"twice": F.col("v") * 2},
    )
    expected = [
        (1, 1, 0, 0, 2, "unchanged"),
        (2, 5, 9, 0, 10, "updated"),
        (3, 3, 9, 9, 6, "inserted"),
    ]
    assert_rows(merge(target, batch, rules), expected)


def test_merge_handles_schema_drift(frame):
    target = frame("k int, lost int", (1, 7))
    batch = frame("k int, gained int", (1, 8), (2, 9))
    evolved_df = merge(target, batch, MergeRules(["k"], add_missing=True))
    assert_rows(evolved_df, [(1, 7, 8, "updated"), (2, None, 9, "inserted")])
    assert_rows(
        merge(target, batch, MergeRules(["k"])),
        [(1, 7, "unchanged"), (2, None, "inserted")],
    )


def test_duplicate_merge_keys_require_ordering(frame):
    batch = frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"))
    with pytest.raises(Exception, match="repeated merge key"):
        merge(frame(KEY_VALUE_SCHEMA), batch, MergeRules(["k"])).collect()
    assert_rows(
        merge(frame(KEY_VALUE_SCHEMA), batch, MergeRules(["k"], ["v"])),
        [(1, "b", "inserted")],
    )


def test_merge_rules_require_keys():
    with pytest.raises(ValueError, match="key"):
        MergeRules([])


def test_change_detection_handles_nulls_nan_and_nested_types(frame):
    ddl = (
        "k int, n bigint, f double, b binary, t boolean, l array<int>, "
        "s struct<m: map<string, int>>"
    )
    nan = float("nan")
    nested = {"m": [("a", 1), ("b", None)]}
    old_df = frame(ddl, *((k, None, nan, None, None, [1, 2], nested) for k in range(4)))
    new_df = frame(
        ddl,
        (0, None, nan, None, None, [1, 2], {"m": [("b", None), ("a", 1)]}),
        (1, 0, nan, b"", False, [1, 2], nested),
        (2, None, nan, None, None, [2, 1], nested),
        (3, None, nan, None, None, [1, 2], {"m": [("a", 1), ("b", 0)]}),
    )
    expected = [
        (0, False, False, ""),
        (1, True, False, "n,b,t"),
        (2, True, True, "l"),
        (3, True, True, "s"),
    ]
    assert_rows(compare_states(old_df, new_df, ["k"]), expected)


def test_nulls_can_compare_equal_to_defaults(frame):
    rules = MergeRules(["k"], nulls_as_defaults=True)
    assert_rows(
        merge(
            frame(KEY_VALUE_SCHEMA, (1, None)), frame(KEY_VALUE_SCHEMA, (1, "")), rules
        ),
        [(1, None, "unchanged")],
    )


def test_each_join_side_is_shuffled_once(lake, frame):
    df = lake.table("test.rows").replace(frame(KEY_VALUE_SCHEMA, (1, "a")))
    plan = get_physical_plan(merge(df, df, MergeRules(["k"], ["v"])))
    assert plan.count("Exchange hashpartitioning") == 2 and "Partial" in plan


def test_merge_into_returns_counts_and_preserves_row_ids(lake, frame):
    table = lake.table("test.keyed")
    rules = MergeRules(["k"], delete_missing=True)
    merge_into(
        table, frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "b"), (3, "c")), rules, row_id="id"
    )
    row_ids = {row.k: row.id for row in table.read().collect()}
    batch = frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "B"), (4, "d"))
    assert merge_into(table, batch, rules, row_id="id") == MergeCounts(1, 1, 1, 0, 1)
    assert merge_into(table, batch, rules, row_id="id") == MergeCounts(0, 0, 3, 0, 0)
    assert_rows(
        table.read().where("k < 4"), [(1, "a", row_ids[1]), (2, "B", row_ids[2])]
    )
    assert merge_into(table, frame(KEY_VALUE_SCHEMA), rules) == MergeCounts(
        0, 0, 0, 0, 3
    )


def test_only_segments_with_a_matching_key_are_rewritten(lake, frame):
    table = lake.table("test.keyed")
    untouched = table.append(frame(KEY_VALUE_SCHEMA, (1, "a"))).inputFiles()
    rewritten = table.append(frame(KEY_VALUE_SCHEMA, (2, "b"), (3, "c"))).inputFiles()
    batch = frame(f"{KEY_VALUE_SCHEMA}, extra int", (2, "B", 0), (4, "d", 1))
    merge_into(table, batch, MergeRules(["k"], add_missing=True))
    assert set(table.read().inputFiles()) & {*untouched, *rewritten} == set(untouched)
    assert_rows(
        table.read(), [(1, "a", None), (2, "B", 0), (3, "c", None), (4, "d", 1)]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_segmented_merges_match_reference_dict(spark, lake, frame, broadcast_limit):
    rng = random.Random(1)
    table = lake.table("test.keyed")
    expected = {}
    for _ in range(2):
        table.append(frame(KEY_VALUE_SCHEMA, (None, "keyless")))
    with override_spark_conf(spark, {MAX_BYTES_SETTING: broadcast_limit}):
        for _ in range(3):
            batch = {rng.randrange(40): rng.choice(["a", "", None]) for _ in range(20)}
            merge_into(
                table, frame(KEY_VALUE_SCHEMA, *batch.items()), MergeRules(["k"])
            )
            expected |= batch
    assert_rows(table.read(), [*[(None, "keyless")] * 2, *expected.items()])


@pytest.mark.parametrize("delete_missing", [False, True])
def test_merge_rewrites_only_segments_with_changed_rows(spark, lake, delete_missing):
    table = lake.table("test.keyed")
    rules = MergeRules(["id"], delete_missing=delete_missing)
    df = spark.range(1000).withColumn("v", F.lit("old"))

    def get_segment_folders():
        return {path.rpartition("/")[0] for path in table.read().inputFiles()}

    with override_spark_conf(spark, {SEGMENT_ROWS_SETTING: 250}):
        merge_into(table, df, rules)
        initial_files = set(table.read().inputFiles())
        initial_folders = get_segment_folders()
        assert merge_into(table, df, rules) == MergeCounts(unchanged=1000)
        assert (
            set(table.read().inputFiles()) == initial_files
            and len(initial_folders) == 4
        )
        updated_df = df.withColumn(
            "v", F.when(F.col("id").isin(10, 11), "new").otherwise("old")
        )
        assert merge_into(table, updated_df, rules) == MergeCounts(
            updated=2, unchanged=998
        )
    assert (
        len(get_segment_folders() - initial_folders) == 1 and len(table.segments()) == 4
    )
    assert_rows(table.read(), updated_df.collect())


@pytest.mark.parametrize(
    ("key", "segment_rows", "segments"),
    [("id", 4_000_000, 1), ("id", 400_000, 2), ("nullif(id, id)", 4_000_000, 1)],
)
def test_large_new_segment_is_written_by_multiple_tasks(
    spark, lake, key, segment_rows, segments
):
    table = lake.table("test.keyed")
    row_count = 700_000
    df = spark.range(row_count).selectExpr(f"{key} AS k", "id AS v")
    with override_spark_conf(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        assert merge_into(table, df, MergeRules(["k"])) == MergeCounts(
            inserted=row_count
        )
    rows_per_file = dict(
        table.read().groupBy("_metadata.file_path").count().collect()
    ).values()
    assert max(rows_per_file) < 330_000 and sum(rows_per_file) == row_count
    assert len(table.segments()) == segments and df.exceptAll(table.read()).isEmpty()


@pytest.mark.parametrize(
    ("segment_rows", "broadcast_limit"), [(9, 2**20), (1, 2**20), (1, 0)]
)
def test_results_are_independent_of_size_limits(
    spark, lake, frame, segment_rows, broadcast_limit
):
    table = lake.table("test.keyed")
    rules = MergeRules(["k"], generated={"g": F.col("v") * 2})
    with override_spark_conf(
        spark, {SEGMENT_ROWS_SETTING: segment_rows, MAX_BYTES_SETTING: broadcast_limit}
    ):
        merge_into(
            table, frame("k int, v int", (1, 1), (2, 2), (3, 3)), MergeRules(["k"])
        )
        merge_counts = merge_into(table, frame("k int, v int", (1, 9)), rules)
        assert_rows(table.read(), [(1, 9, 18), (2, 2, 4), (3, 3, 6)])
        delete_counts = delete_missing_keys(
            table, frame("k int", (1,), (2,)), {"k": "k"}
        )
    assert (merge_counts, delete_counts) == (
        MergeCounts(updated=1, kept=2),
        MergeCounts(kept=2, deleted=1),
    )


def test_segment_pruning_uses_stored_key_type(spark, lake, frame):
    table = lake.table("test.keyed")
    with override_spark_conf(spark, {SEGMENT_ROWS_SETTING: 1}):
        merge_into(
            table, frame(KEY_VALUE_SCHEMA, (9, "old"), (10, "old")), MergeRules(["k"])
        )
        merge_into(
            table,
            frame("k string, v string", ("9", "a"), ("10", "b")),
            MergeRules(["k"]),
        )
    assert_rows(table.read(), [(9, "a"), (10, "b")])


def test_merge_adds_first_timestamp_column_to_nonempty_table(lake, frame):
    table = lake.table("test.keyed")
    noon = datetime(2025, 1, 15, 12)
    merge_into(table, frame(KEY_VALUE_SCHEMA, (1, "a")), MergeRules(["k"]))
    rules = MergeRules(["k"], on_insert={"made": time_literal(noon)})
    merge_into(table, frame(KEY_VALUE_SCHEMA, (2, "b")), rules)
    assert_rows(table.read(), [(1, "a", None), (2, "b", noon)])


def test_target_rows_with_duplicate_keys_are_merged_individually(lake, frame):
    table = lake.table("test.keyed")
    table.replace(frame(KEY_VALUE_SCHEMA, (1, "new"), (1, "old"), (2, "other")))
    counts = merge_into(table, frame(KEY_VALUE_SCHEMA, (1, "new")), MergeRules(["k"]))
    assert counts == MergeCounts(updated=1, unchanged=1, kept=1)
    assert_rows(table.read(), [(1, "new"), (1, "new"), (2, "other")])


def test_delete_missing_keys_removes_unmatched_rows(lake, frame):
    table = lake.table("test.rows")
    table.replace(frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "a"), (2, "b"), (None, "c")))
    source = frame("id int", (1,), (1,), (None,))
    assert delete_missing_keys(table, source, {"k": "id"}).deleted == 2
    assert_rows(table.read(), [(1, "a"), (1, "a")])
    assert delete_missing_keys(table, source.limit(0), {"k": "id"}).deleted == 2
    assert table.read().isEmpty()


def test_delete_missing_keys_does_not_rewrite_unaffected_segments(lake, frame):
    table = lake.table("test.rows")
    untouched = table.append(frame(KEY_VALUE_SCHEMA, (1, "a"))).inputFiles()
    table.append(frame(KEY_VALUE_SCHEMA, (2, "b"), (3, "c")))
    table.append(frame(KEY_VALUE_SCHEMA, (4, "d")))
    for expected in (2, 0):
        assert (
            delete_missing_keys(table, frame("k int", (1,), (2,)), {"k": "k"}).deleted
            == expected
        )
    assert (
        set(untouched) < set(table.read().inputFiles()) and len(table.segments()) == 2
    )
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_uses_skew_join_when_source_is_too_large_to_broadcast(spark):
    target = spark.range(60_000, numPartitions=8).withColumn(
        "k", F.greatest("id", F.lit(30_000))
    )
    skew_join_conf = {
        MAX_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with override_spark_conf(spark, skew_join_conf):
        marked_df = mark_missing_keys(target, spark.range(50_000), {"k": "id"})
        assert len(marked_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
            marked_df
        )
