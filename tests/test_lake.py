"""Tests for lakehouse tables, storage paths, and the run and watermark logs."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siltline import storage
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.mark_log import (
    WatermarkColumn,
    WatermarkState,
    get_current_watermarks,
)
from siltline.lake.run_log import get_latest_status
from siltline.session import get_shared_folder
from tests.support import assert_rows, get_logged_statuses

NOON = datetime(2025, 1, 15, 12)


def test_replace_supports_reading_from_target_table(lake, frame):
    table = lake.table("test.numbers")
    table.replace(frame("n int", (1,)))
    table.replace(table.read().select((F.col("n") + 1).alias("n")))
    table.replace(table.read().select(F.col("n").cast("string").alias("text")))
    assert_rows(lake.spark.sql(f"SELECT * FROM {table.name}"), [("2",)])
    assert lake.table_names("test") == ["numbers"]
    assert len(table.superseded_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("test.numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 5, "disk full").isNull())
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_table_recovers_from_interrupted_swap(spark, lake):
    table = lake.table("test.numbers")
    table.replace(spark.range(1))
    spark.sql(f"ALTER TABLE {table.name} RENAME TO {table.name}__previous")
    assert table.exists()
    assert_rows(table.read(), [(0,)])


def test_replace_rejects_managed_table(spark, lake):
    table = lake.table("test.managed")
    spark.range(1).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not external"):
        table.replace(spark.range(5))
    assert_rows(table.read(), [(0,)])


def test_schema_evolution_adds_columns_in_place_and_rewrites_to_widen_types(
    lake, frame
):
    table = lake.table("test.drifting")
    original_files = table.append(frame("a int", (1,))).inputFiles()
    table.evolve(frame("A smallint, b date").schema)
    assert table.read().inputFiles() == original_files
    table.evolve(frame("a double").schema)
    assert (
        table.read().dtypes == [("a", "double"), ("b", "date")] and table.is_segmented()
    )
    assert_rows(table.read(), [(1.0, None)])
    with pytest.raises(TypeError, match="cannot hold a:string"):
        table.evolve(frame("a string").schema)


@pytest.mark.parametrize("write", ["replace", "append"])
def test_add_column_inserts_at_position_without_rewrite(lake, frame, write):
    table = lake.table("test.forms")
    original_files = getattr(table, write)(
        frame("id int, test string", (1, "x"))
    ).inputFiles()
    assert table.add_column("score", "decimal(4,1)", comment="it's new", after="ID")
    assert table.add_column("lead", first=True)
    assert not table.add_column("TEST", "int")
    assert table.read().columns == ["lead", "id", "score", "test"]
    assert table.read().schema["score"].metadata["comment"] == "it's new"
    assert table.read().inputFiles() == original_files
    assert_rows(table.read(), [(None, 1, None, "x")])


def test_prepare_creates_only_missing_databases_and_tables(spark, lake):
    lake.marks.append(WatermarkColumn("shop", "orders", "id", "int"), "a", "1", NOON)
    control_tables = Lakehouse(spark, lake.root, lake.namespace).prepare()
    assert [table.read().count() for table in control_tables] == [1, 0]
    assert spark.catalog.databaseExists(f"{lake.namespace}reporting")


def test_root_path_supports_special_characters(spark, frame, tmp_path):
    table = Lakehouse(spark, f"{tmp_path}/it's a  lake 5%/", "awkward_").table(
        "test.rows"
    )
    table.append(frame("k int", (1,)))
    table.add_column("v", first=True)
    assert_rows(table.read(), [(None, 1)])
    assert table.superseded_folders() == []


@pytest.mark.parametrize("name", ["plain", "a.b.c", "a.b; DROP TABLE c", "../x.y"])
def test_invalid_table_names_are_rejected(lake, name):
    with pytest.raises(ValueError, match="layer.table"):
        lake.table(name)


@pytest.mark.parametrize("relative", ["../x", "a/../../x", "/etc/x"])
def test_path_traversal_is_rejected(relative):
    with pytest.raises(ValueError, match="outside"):
        storage.join("s3a://bucket/lake", relative)


def test_interrupted_write_does_not_expose_partial_file(tmp_path):
    with pytest.raises(OSError), storage.create_file(
        f"file://{tmp_path}/a.csv"
    ) as stream:
        stream.write(b"half")
        raise OSError("connection lost")
    assert not list(storage.list_folder(str(tmp_path)))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_log_records_status_and_error(lake, frame):
    with lake.run_log.run("load", NOON):
        pass
    with pytest.raises(KeyError), lake.run_log.run("load_more", NOON):
        raise KeyError("lost")
    assert get_logged_statuses(lake, "load") == ["Running", "Completed"]
    tasks_df = frame("task_path string", ("load",), ("load_more",), ("lo",))
    latest_df = get_latest_status(tasks_df, lake.run_log.read()).drop("log_name")
    expected = [
        ("load", "Completed", NOON, None),
        ("load_more", "Failed", NOON, "'lost'"),
        ("lo", "None", None, None),
    ]
    assert_rows(latest_df, expected)


def test_watermarks_are_compared_as_typed_values(lake):
    numeric_col = WatermarkColumn("shop", "orders", "RowNumber", "bigint")
    timestamp_col = WatermarkColumn("shop", "orders", "Stamp")
    assert lake.marks.position(numeric_col, "a") == WatermarkState(None, "", False)
    for column, watermark in [
        (numeric_col, "10"),
        (numeric_col, "9"),
        (numeric_col, "n/a"),
        (timestamp_col, "2024-02-30 00:00:00"),
    ]:
        lake.marks.append(column, "a", watermark, NOON)
    assert lake.marks.position(numeric_col, "a") == WatermarkState("10", "a", True)
    assert_rows(lake.marks.read().select("log_pk"), [(1,), (2,), (3,), (4,)])
    watermarks_df = get_current_watermarks(
        lake.marks.read(), F.col("incremental_column") == "Stamp"
    )
    assert_rows(watermarks_df.select("mark", "valid_marks"), [("10", 2), ("", 0)])


def test_watermark_lookup_reads_only_source_object_segment(lake):
    orders, items = (
        WatermarkColumn("shop", name, "id", "int") for name in ("orders", "items")
    )
    lake.marks.append(items, "a", "7", NOON)
    for path in lake.marks.read().inputFiles():
        # Corrupt the items segment so the orders lookup fails if it scans those files.
        Path(storage.split_uri(path)[2]).write_text("not Parquet")
    for watermark in "123":
        lake.marks.append(orders, "a", watermark, NOON)
    assert (
        lake.marks.position(orders, "a").mark == "3"
        and len(lake.marks.table.segments()) == 2
    )
    assert_rows(lake.marks.entries_of(orders).select("log_pk"), [(2,), (3,), (4,)])
