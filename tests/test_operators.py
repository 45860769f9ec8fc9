"""Tests for the DataFrame operators other than merge."""

import hashlib
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.names import NameCollisionError
from siltline.operators import (
    aggregates,
    conform,
    graph,
    lookup,
    pivot,
    ranking,
    schema,
    snapshots,
)
from siltline.operators.broadcast import MAX_BYTES_SETTING, prepare_join_side
from siltline.operators.sql import run_sql, sql_string_literal
from tests.support import assert_rows, get_physical_plan, override_spark_conf


def test_keep_max_answer_prefers_nonblank_answers(frame):
    df = frame(
        "k int, answer string, id int",
        (1, "", 3),
        (1, "10", 2),
        (1, "9", 1),
        (2, "", 4),
        (2, None, 5),
    )
    assert_rows(
        ranking.keep_max_answer(df, ["k"], "answer", "id"), [(1, "9", 1), (2, None, 5)]
    )


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
def test_number_rows_matches_window_row_number(frame, keys):
    choice = random.Random(2).choice
    df = frame(
        "a int, b string, day string, id int",
        *(
            (choice([0, 0, None, i]), choice(["x", None]), choice(["", "d", None]), i)
            for i in range(600)
        ),
    )
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy(*keys).orderBy("day", "id"))
    )
    assert_rows(ranking.number_rows(df, keys, ["day", "id"], "n"), expected.collect())


def test_number_rows_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("k"), "id"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = ranking.number_rows(df, ["k"], ["id"], "n")
        partition_sizes = Counter(
            row[0] for row in numbered_df.select(F.spark_partition_id(), "n").collect()
        )
    assert max(partition_sizes.values()) < 10_000


def test_surrogate_key_numbering_includes_rows_with_existing_ids(frame):
    df = frame(
        "id string, k string, n int", ("own", "a", 1), (None, "a", 2), (None, None, 3)
    )
    filled_df = ranking.fill_surrogate_key(df, "id", ["k"], ["n"])
    assert_rows(
        filled_df.select("id"), [("own",), (hashlib.md5(b"a2").hexdigest(),), (None,)]
    )


def test_fill_surrogate_key_spreads_skewed_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("string(NULL) AS own", "'hot' AS k", "id")
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        filled_df = ranking.fill_surrogate_key(df, "own", ["k"], ["id"])
        rows = filled_df.select(
            F.spark_partition_id().alias("task"), "own", "id"
        ).collect()
    assert max(Counter(row.task for row in rows).values()) < 10_000
    assert all(
        row.own == hashlib.md5(b"hot%d" % (row.id + 1)).hexdigest() for row in rows
    )


def test_join_side_is_broadcast_only_within_size_limit(spark, frame):
    df = frame(
        "text string, list array<int>", ("x" * 600, None), (None, list(range(200)))
    )
    with override_spark_conf(spark, {MAX_BYTES_SETTING: 1000}):
        assert [prepare_join_side(df.limit(count))[1] for count in range(3)] == [
            True,
            True,
            False,
        ]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_selects_latest_snapshot_per_group_and_overall(spark, frame, broadcast_limit):
    latest_rows = [("a", "2"), ("a", "2"), ("b", "")]
    snapshots_df = frame(
        "g string, raw_fileloaddate string", *latest_rows, ("a", "10"), (None, "3")
    )
    with override_spark_conf(
        spark,
        {
            MAX_BYTES_SETTING: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        latest_df = snapshots.latest_snapshot_per_group(snapshots_df, ["g"])
        assert ("Broadcast" in get_physical_plan(latest_df)) == bool(broadcast_limit)
        assert_rows(latest_df, latest_rows)
    assert_rows(snapshots.latest_snapshot(snapshots_df), [(None, "3")])


def test_snapshot_as_of_returns_point_in_time_state(frame):
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    history_df = frame(
        "k int, v string, row_version int, committed_at timestamp_ntz, is_deleted boolean",
        (1, "first", 1, days[0], False),
        (1, "gone", 2, days[1], True),
        (1, "back", 3, days[2], False),
    )
    states = [
        [row.v for row in snapshots.snapshot_as_of(history_df, ["k"], day).collect()]
        for day in days
    ]
    assert states == [[], ["first"], [], ["back"]]


def test_standardise_applies_latest_mapping_without_chaining(frame):
    snapshots_df = frame(
        "name string, standard string, raw_pk string, raw_fileloaddate string",
        ("a", "loses", "1", "2"),
        ("a", "b", "2", "2"),
        ("b", "c", "3", "2"),
        ("n", None, "4", "2"),
        (None, "x", "5", "2"),
        ("old", "x", "6", "1"),
    )
    df = frame("name string", ("a",), ("n",), ("old",), (None,))
    mapping = lookup.current_lookup(snapshots_df, "name", ["standard"])
    standardised_df = lookup.standardise(df, F.col("name"), mapping, "study")
    assert_rows(standardised_df, [("a", "b"), ("n", "n"), ("old", "old"), (None, None)])


def test_sync_columns_drops_and_adds_columns_without_casting(frame):
    target_schema = StructType.fromDDL("study_pk int, B string, audited date")
    result = schema.sync_columns(
        frame("a string, b bigint", ("x", 34)), target_schema, ["AUDITED"]
    )
    assert (result.dropped, result.added) == (["a"], ["study_pk"])
    assert result.rows.dtypes == [("b", "bigint"), ("study_pk", "int")]


def test_cast_to_schema_casts_and_adds_columns_without_dropping(frame):
    df = frame("a string, b bigint, c bigint, extra int", ("x", 34, 2**40, 1))
    cast_df = schema.cast_to_schema(
        df, StructType.fromDDL("A int, B string, C int, d date")
    )
    assert_rows(cast_df, [(None, "34", None, 1, None)])


def test_union_sources_matches_columns_by_name_and_widens_types(frame):
    union_df = schema.union_sources(
        [
            frame("id int, s struct<a: int>", (1, {"a": 1})),
            frame("S struct<b: int, a: double>, ID string", ({"b": 2, "a": 0.5}, "x")),
            frame("other date", (None,)),
        ]
    )
    assert_rows(
        union_df, [("1", (1.0, None), None), ("x", (0.5, 2), None), (None, None, None)]
    )
    with pytest.raises(ValueError, match="at least one"):
        schema.union_sources([])


def test_conform_renames_and_drops_columns_and_rejects_collisions(frame):
    raw_df = frame(
        "ID int, TestName string, SysTemporalFrom int, temporalNote int, RAW_PK string, "
        "RAW_FILENAME string, RAW_RAW_FILELOADDATE string"
    )
    conformed_df = conform.conform(raw_df, {"test_name": "test", "absent": "x"})
    assert conformed_df.columns == ["id", "test", "temporal_note", "raw_table_id"]
    assert "sys_temporal_from" in conform.conform(raw_df, drop_temporal=False).columns
    with pytest.raises(NameCollisionError):
        conform.conform(raw_df, {"test_name": "id"})


def test_pivots_and_label_discovery(spark, frame):
    df = frame(
        "k int, label string, value string, version int",
        (1, "a.b", "old", 1),
        (1, "a.b", None, 2),
        (1, "c", "x", 1),
        (2, None, "y", 1),
    )
    label = F.col("label")
    columns = {"a.b": "ab", "c": "c"}
    latest_df = pivot.pivot_latest(df, ["k"], label, "value", "version", columns)
    assert_rows(latest_df, [(1, None, "x"), (2, None, None)])
    assert_rows(
        pivot.pivot_max(df, ["k"], label, "value", columns),
        [(1, "old", "x"), (2, None, None)],
    )
    assert_rows(
        pivot.pivot_latest(df, ["k"], label, "value", "version", {}), [(1,), (2,)]
    )
    assert pivot.discover_labels(df, label) == ["a.b", "c"]
    with override_spark_conf(spark, {pivot.MAX_LABELS_SETTING: 1}), pytest.raises(
        ValueError, match="than 1"
    ):
        pivot.discover_labels(df, label)


def test_counts_distinct_keys_with_and_without_nulls(frame):
    df = frame(
        "a string, b string",
        ("1", "23"),
        ("12", "3"),
        ("1", "23"),
        ("1", None),
        (None, None),
    )
    counts_df = aggregates.count_keys(
        df, [], {"a": ["a"], "ab": ["a", "b"]}, {"all": ["a", "b"]}
    )
    assert_rows(counts_df, [(5, 2, 2, 4)])
    assert_rows(
        aggregates.approx_count_distinct_keys(df, [], {"ab": ["a", "b"]}), [(5, 2)]
    )


def test_computes_rate_per_group(frame):
    df = frame(
        "pump int, seconds int, litres int",
        (1, 300, 30),
        (1, 500, 50),
        (2, 0, 5),
        (3, None, 1),
    )
    rates_df = aggregates.rate_per_group(
        df, ["pump"], F.col("seconds"), F.col("litres"), "litres"
    )
    assert_rows(rates_df, [(1, 800, 80, 0.1), (2, 0, 5, None), (3, None, 1, None)])


def test_cut_points_are_empty_for_all_null_column(frame):
    assert aggregates.cut_points(frame("v int", (None,)), "v", 4).isEmpty()


def test_resolve_chains_handles_long_chains_and_cycles(frame):
    chain_edges = [(f"n{i}", f"n{i + 1}") for i in range(21)]
    cycle_edges = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("into", "a"),
        ("x", "y"),
        ("y", "x"),
    ]
    edges_df = frame(
        "node string, successor string",
        *chain_edges,
        *cycle_edges,
        ("own", "own"),
        ("nil", None),
        ("to", "nil"),
    )
    expected = [
        *((f"n{i}", "n21", 21 - i) for i in range(21)),
        *((node, None, None) for node, _ in cycle_edges),
        *[("own", "own", 0), ("nil", "nil", 0), ("to", "nil", 1)],
    ]
    assert_rows(graph.resolve_chains(edges_df), expected)


def test_finds_shortest_distances_in_cyclic_graph(frame):
    edges_df = frame(
        "node int, successor int",
        (1, 2),
        (1, 2),
        (2, 3),
        (1, 3),
        (3, 4),
        (4, 1),
        (5, 5),
    )
    distances_df = graph.shortest_distances(frame("origin int", (1,), (5,)), edges_df)
    assert_rows(distances_df, [(1, 2, 1), (1, 3, 1), (1, 4, 2)])


def test_run_sql_binds_inputs_and_leaves_no_temp_views(spark, frame):
    special_chars = "it's {a} \\ ${env:HOME} text"
    query = f"WITH one AS (SELECT * FROM rows) SELECT k, {sql_string_literal(special_chars)} FROM one -- end;"
    assert_rows(
        run_sql(spark, query, {"rows": frame("k int", (1,))}), [(1, special_chars)]
    )
    assert not spark.catalog.tableExists("rows")
