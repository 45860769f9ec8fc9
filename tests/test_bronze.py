"""Tests for the bronze loader. All invalid files are synthetic test data."""

import io
from dataclasses import replace
from datetime import datetime
from itertools import batched
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltline.bronze import loader
from siltline.bronze.loader import load_bronze, quarantine_invalid_files
from siltline.bronze.task import BronzeTask
from siltline.lake.ledger import FileLedger
from siltline.lineage import LINEAGE_COLUMNS
from siltline.maintenance.layout import compact
from siltline.sources.batch import InvalidFileError
from tests.support import assert_rows, get_logged_statuses

MONDAY = datetime(2025, 1, 13)
TUESDAY = datetime(2025, 1, 14)
APPEND_TASK = BronzeTask("stack", "raw/unprocessed", "csv", "bronze.rows")
INCREMENTAL_TASK = BronzeTask(
    "keyed", "raw/unprocessed", "parquet", "bronze.rows", "incremental", keys=["id"]
)


def parquet(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def read_bronze(lake, *columns):
    return lake.table("bronze.rows").read().select(*columns)


def test_load_adds_lineage_and_ingests_each_file_once(lake, put):
    source_file = put("raw/unprocessed/S_20240301.CSV", "a b\n1\n1\n")
    for name in ("s_empty.csv", "other.csv", "s_1.csv.bak"):
        put(f"raw/unprocessed/{name}", "")
    task = replace(APPEND_TASK, prefix="s_")
    assert [load_bronze(lake, task, day).files for day in (MONDAY, TUESDAY)] == [2, 0]

    bronze_df = read_bronze(lake, "*")
    assert bronze_df.columns == ["A_B", *LINEAGE_COLUMNS]
    assert_rows(
        bronze_df.drop("raw_pk"),
        [("1", source_file.name, "20240301", MONDAY, None, "I")] * 2,
    )
    assert bronze_df.select("raw_pk").distinct().count() == 2
    expected_entries = [
        (f"raw/processed/2025/01/13/{source_file.name}", 2),
        ("raw/processed/2025/01/13/s_empty.csv", 0),
    ]
    assert_rows(
        lake.ledger.entries().select("processed_path", "row_count"), expected_entries
    )
    assert (
        source_file.exists()
        and get_logged_statuses(lake, "stack") == ["Running", "Completed"] * 2
    )


def test_redelivered_file_replaces_only_its_own_rows(lake, put):
    for name in ("corrected's", "cleared", "blank", "untouched"):
        put(f"raw/unprocessed/{name}.csv", f"a\n{name}")
    load_bronze(lake, APPEND_TASK, MONDAY)
    before = (
        read_bronze(lake, "a", "raw_pk").where("a IN ('blank', 'untouched')").collect()
    )
    for name, content in {
        "corrected's": "b\nnew",
        "cleared": "a\n",
        "blank": "",
    }.items():
        put(f"raw/unprocessed/{name}.csv", content)
    assert load_bronze(lake, APPEND_TASK, TUESDAY).files == 3
    expected = [
        ("blank", None, MONDAY),
        ("untouched", None, MONDAY),
        (None, "new", TUESDAY),
    ]
    assert_rows(read_bronze(lake, "a", "b", "raw_ingestiondtc"), expected)
    assert_rows(read_bronze(lake, "a", "raw_pk").where("a IS NOT NULL"), before)


def test_append_does_not_rewrite_existing_data_files(lake, put):
    put("raw/unprocessed/1.csv", "a\n1")
    load_bronze(lake, APPEND_TASK, MONDAY)
    existing_files = set(read_bronze(lake, "a").inputFiles())
    put("raw/unprocessed/2.csv", "a,b\n2,3")
    load_bronze(lake, APPEND_TASK, TUESDAY)
    assert existing_files < set(read_bronze(lake, "a").inputFiles())


def test_new_json_is_cast_to_existing_types_or_rejected(lake, put):
    task = replace(APPEND_TASK, extension="json")
    put("raw/unprocessed/1.json", '{"n": 1, "f": 0.5, "r": "many", "s": {"w": 1}}')
    load_bronze(lake, task, MONDAY)
    put(
        "raw/unprocessed/2.json",
        '{"n": 9007199254740993, "f": 2, "r": 3, "s": {"W": 5, "h": 2}}',
    )
    put("raw/unprocessed/3.json", '{"n": null, "f": null}')
    put("raw/unprocessed/4.json", '{"n": 1.5}')
    with pytest.raises(
        InvalidFileError, match="4.json: a value does not fit the column n"
    ):
        load_bronze(lake, task, TUESDAY)
    expected = [(1, 0.5, "many", 1, None), (2**53 + 1, 2, "3", 5, 2), (None,) * 5]
    assert_rows(read_bronze(lake, "n", "f", "r", "s.w", "s.h"), expected)


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_json_schema_is_inferred_across_all_batches(lake, put, files_per_batch):
    for i, line in enumerate(
        ['{"v": 3, "n": null}', '{"v": 1.5, "n": 1}', '{"v": "x"}']
    ):
        put(f"raw/unprocessed/{i}.json", line)
    load_bronze(
        lake,
        replace(APPEND_TASK, extension="json", max_batch_files=files_per_batch),
        MONDAY,
    )
    assert_rows(read_bronze(lake, "v", "n"), [("3", None), ("1.5", 1), ("x", None)])


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_json_fields_differing_only_in_case_fail_the_run(lake, put, files_per_batch):
    for name in ("a", "A"):
        put(f"raw/unprocessed/{ord(name)}.json", f'{{"{name}": 1}}')
    with pytest.raises(ValueError, match="collide"):
        load_bronze(
            lake,
            replace(APPEND_TASK, extension="json", max_batch_files=files_per_batch),
            MONDAY,
        )


@pytest.mark.parametrize(
    ("files_per_run", "files_per_batch"), [(1, 10), (7, 2), (7, 10)]
)
def test_schema_drift_result_is_independent_of_batching(
    lake, put, files_per_run, files_per_batch
):
    files = [
        parquet(id=[1], n=pa.array([1], pa.int32())),
        parquet(id=[2.0], n=["+02.0"]),
        parquet(id=[3], n=["3000000000"], late=[True]),
        parquet(id=["01"], n=[3_000_000_000], late=["text"]),
        parquet(id=[4.5]),
        parquet(id=[5], n=["3000000000"], late=[7]),
        parquet(id=[6], n=pa.array([None], pa.bool_())),
    ]
    task = replace(
        INCREMENTAL_TASK, skip_faulty_files=True, max_batch_files=files_per_batch
    )
    for run_files in batched(enumerate(files), files_per_run):
        for i, content in run_files:
            put(f"raw/unprocessed/{i}.parquet", content)
        load_bronze(lake, task, MONDAY)
    bronze_df = read_bronze(lake, "id", "n", "late", "raw_changestatus")
    assert bronze_df.dtypes[:3] == [
        ("id", "bigint"),
        ("n", "bigint"),
        ("late", "string"),
    ]
    expected = [
        (1, 3 * 10**9, "text", "U"),
        (2, 2, None, "I"),
        (5, 3 * 10**9, "7", "I"),
    ]
    assert_rows(bronze_df, [*expected, (6, None, None, "I")])
    quarantined_df = lake.ledger.entries("set_aside").selectExpr(
        "file_name", "split_part(error, ' ', -1)"
    )
    assert_rows(quarantined_df, [("2.parquet", "n"), ("4.parquet", "id")])


@pytest.mark.parametrize("count", [32, 33])
def test_same_named_files_in_subfolders_do_not_drop_columns(lake, put, count):
    for i in range(count):
        put(f"raw/unprocessed/c{i}.parquet", parquet(id=[i], name=[f"n{i}"]))
    put("raw/unprocessed/archive/c0.parquet", parquet(id=[0]))
    put("raw/unprocessed/archive/c1.parquet", "not Parquet")
    load_bronze(lake, INCREMENTAL_TASK, MONDAY)
    assert_rows(read_bronze(lake, "id", "name"), [(i, f"n{i}") for i in range(count)])


def test_files_are_identified_by_path_relative_to_landing_folder(lake, put):
    put("raw/unprocessed/scores.csv", "a\ntop")
    load_bronze(lake, APPEND_TASK, MONDAY)
    for site in ("s1", "s2"):
        put(f"raw/unprocessed/{site}/scores.csv", f"a\n{site}")
    load_bronze(lake, replace(APPEND_TASK, recursive=True), MONDAY)
    put("raw/unprocessed/s1/scores.csv", "a\ncorrected")
    load_bronze(lake, replace(APPEND_TASK, recursive=True), TUESDAY)
    expected = [(value, "scores.csv") for value in ("top", "corrected", "s2")]
    assert_rows(read_bronze(lake, "a", "raw_filename"), expected)


def test_task_accepts_single_file_path(lake, put):
    for name in ("one", "other"):
        put(f"raw/unprocessed/{name}.csv", f"a\n{name}")
    task = replace(APPEND_TASK, folder="raw/unprocessed/one.csv")
    assert [load_bronze(lake, task, day).files for day in (MONDAY, TUESDAY)] == [1, 0]
    assert_rows(read_bronze(lake, "a"), [("one",)])
    assert (
        lake.ledger.entries().first().processed_path
        == "raw/processed/2025/01/13/one.csv"
    )


def test_run_lists_files_once_and_writes_one_ledger_segment(lake, put):
    for i in range(3):
        put(f"raw/unprocessed/{i}.csv", "a\n1")
    with patch.object(loader, "list_files", wraps=loader.list_files) as list_files_spy:
        assert (
            load_bronze(lake, replace(APPEND_TASK, max_batch_files=1), MONDAY).files
            == 3
        )
    assert list_files_spy.call_count == len(lake.ledger.table.segments()) == 1
    compact(lake.ledger.table)
    assert load_bronze(lake, APPEND_TASK, TUESDAY).files == 0


@pytest.mark.parametrize("header", ["a b,A/B", "a,Raw_PK"])
def test_invalid_file_blocks_load_until_quarantined(lake, put, header):
    put("raw/unprocessed/z_20240101.csv", "a\n1")
    put("raw/unprocessed/y_20240102.csv", f"{header}\n2,2")
    put("raw/unprocessed/x_20240103.csv", "a\n3")
    with pytest.raises(InvalidFileError, match="y_20240102.csv: column names collide"):
        load_bronze(lake, APPEND_TASK, MONDAY)
    assert_rows(read_bronze(lake, "a"), [("1",)])
    quarantine_invalid_files(lake, APPEND_TASK, TUESDAY)
    assert load_bronze(lake, APPEND_TASK, TUESDAY).files == 1
    assert_rows(read_bronze(lake, "a"), [("1",), ("3",)])
    assert lake.ledger.entries().count() == 2
    assert get_logged_statuses(lake, "stack") == [
        "Running",
        "Failed",
        "Running",
        "Completed",
    ]


@pytest.mark.parametrize(
    ("load_type", "segments"), [("full", 0), ("incremental", 0), ("incremental", 2)]
)
def test_retry_after_failed_ledger_write_creates_no_duplicates(
    lake, put, load_type, segments
):
    task = replace(INCREMENTAL_TASK, load_type=load_type)
    for i in range(segments):
        put(f"raw/unprocessed/0{i}.parquet", parquet(id=[-i], v=["earlier"]))
        load_bronze(lake, replace(task, load_type="full"), MONDAY)
    put("raw/unprocessed/1.parquet", parquet(id=[1, None, None], v=["a", "b", "b"]))
    with patch.object(FileLedger, "mark_processed", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_bronze(lake, task, MONDAY)
    assert load_bronze(lake, task, TUESDAY).files == 1
    existing_rows = [(-i, "earlier") for i in range(segments)]
    assert_rows(
        read_bronze(lake, "id", "v"),
        [*existing_rows, (1, "a"), (None, "b"), (None, "b")],
    )


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_batch_merge_matches_sequential_merge(lake, put, files_per_batch):
    put(
        "raw/unprocessed/0.parquet",
        parquet(id=[1, 2, 3], v=["a", "a", "a"], w=[None, None, 7]),
    )
    load_bronze(lake, INCREMENTAL_TASK, MONDAY)
    original_ids = read_bronze(lake, "id", "raw_pk").collect()
    put(
        "raw/unprocessed/1.parquet",
        parquet(V=["b", "x", "a", "a", "a", "a"], ID=[1, 2, 2, 3, 4, 5]),
    )
    put(
        "raw/unprocessed/2.parquet",
        parquet(id=[1, 2, 3, 4, 5], v=["a", "a", "a", "a", "b"]),
    )
    load_bronze(
        lake, replace(INCREMENTAL_TASK, max_batch_files=files_per_batch), TUESDAY
    )
    expected = [
        (1, "a", None, "2.parquet", MONDAY, TUESDAY, "U"),
        (2, "a", None, "0.parquet", MONDAY, None, "I"),
        (3, "a", None, "1.parquet", MONDAY, TUESDAY, "U"),
        (4, "a", None, "1.parquet", TUESDAY, None, "I"),
        (5, "b", None, "2.parquet", TUESDAY, TUESDAY, "U"),
    ]
    assert_rows(read_bronze(lake, "*").drop("raw_pk", "raw_fileloaddate"), expected)
    assert_rows(read_bronze(lake, "id", "raw_pk").where("id <= 3"), original_ids)


def test_csv_merge_uses_ordering_column_and_rejects_null_keys(lake, put):
    put("raw/unprocessed/1.csv", "id,seq,v\n1,2,late\n1,1,early\n,3,keyless")
    task = replace(
        INCREMENTAL_TASK,
        extension="csv",
        latest_by=["seq"],
        reject_table="bronze.rejects",
    )
    load_bronze(lake, task, MONDAY)
    assert_rows(read_bronze(lake, "v"), [("late",)])
    assert_rows(
        lake.table("bronze.rejects").read().select("v", "raw_filename"),
        [("keyless", "1.csv")],
    )
    assert lake.ledger.entries().first().row_count == 3


def test_missing_folder_loads_nothing(lake):
    assert load_bronze(lake, APPEND_TASK, MONDAY).files == 0
    assert not lake.table("bronze.rows").exists()


@pytest.mark.parametrize(
    "fault",
    [
        {"load_type": "append"},
        {"keys": []},
        {"extension": "pdf"},
        {"table_name": "rows"},
        {"delimiters": [""]},
    ],
)
def test_invalid_task_config_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(INCREMENTAL_TASK, **fault)
