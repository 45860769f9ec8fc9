"""Tasks that read many small files build the file number lookup only once.

All files here are synthetic test data.
"""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltline.bronze import queries as bronze
from siltline.plans import queries as plans
from siltline.sources import queries as sources
from siltline.sources.batch import FileBatch
from tests.support import assert_rows, get_physical_plan, override_spark_conf, make_zip

NUMBERS = range(10, 34)
SCORES = {f"raw/scores/unprocessed/scores_{n}.csv": f"Subject No\n{n}" for n in NUMBERS}
DEVICES = {
    f"raw/devices/unprocessed/{n}.json": f'{{"Session Id": {n}}}' for n in NUMBERS
}


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Return a helper that runs a query on files and asserts no scan repeats its join per split."""
    original_scan, scan_plans = FileBatch.scan, []

    def scan_and_record_plan(*args):
        df = original_scan(*args)
        scan_plans.append(get_physical_plan(df))
        return df

    def run_query(query, files: dict[str, str | bytes], table_name: str = "lake_files"):
        columns = {
            "file_path": list(files),
            "modified_at": [
                datetime(2024, 1 + index % 12, 1) for index in range(len(files))
            ],
            "file_bytes": pa.array(files.values(), pa.binary()),
        }
        pq.write_table(pa.table(columns), tmp_path / f"{table_name}.parquet")
        with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            df = query(spark, str(tmp_path))
        assert any("Join" in plan for plan in scan_plans)
        for plan in scan_plans:
            _, per_split_plan = plan.split("Coalesce")
            assert "Join" not in per_split_plan
        return df

    monkeypatch.setattr(FileBatch, "scan", scan_and_record_plan)
    return run_query


def parquet_row(**values) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist([values]), buffer)
    return buffer.getvalue().to_pybytes()


def test_delimited_load_builds_lookup_once(run_on):
    df = run_on(bronze.load_bronze_delimited, SCORES)
    expected = [(f"{n}", f"scores_{n}.csv") for n in NUMBERS]
    assert_rows(df.select("subject_no", "raw_filename"), expected)


def test_redelivery_load_builds_lookup_once(run_on):
    resent = {
        f"raw/scores/resent/scores_{n}.csv": f"Subject No\n-{n}"
        for n in NUMBERS
        if n % 2
    }
    df = run_on(bronze.load_bronze_redelivery, SCORES | resent)
    expected = [(f"{-n if n % 2 else n}", f"scores_{n}.csv") for n in NUMBERS]
    assert_rows(df.select("subject_no", "raw_filename"), expected)


def test_configured_task_builds_lookup_once(run_on):
    task_yaml = """
        enabled: true
        source: {file_format: csv, file_path: raw/scores/unprocessed}
        target: {table_name: bronze.scores, load_type: full}
    """
    df = run_on(
        plans.run_bronze_tasks, SCORES | {"config/bronze/scores.yml": task_yaml}
    )
    assert_rows(df, [("config/bronze/scores.yml", "Completed", 24, 24, 24)])


def test_delimiter_detection_builds_lookup_once(run_on):
    files = {f"raw/scores/unprocessed/{n}.csv": "a;b" + "\n1;2" * n for n in NUMBERS}
    expected = [(f"{n}.csv", "semicolon", 2, n) for n in NUMBERS]
    assert_rows(run_on(sources.detect_delimiters, files), expected)


def test_archive_load_builds_lookup_once(run_on):
    files = {
        f"library/archives/{n}.zip": make_zip({"a.csv": f"Subject No\n{n}"})
        for n in NUMBERS
    }
    df = run_on(plans.archives_to_bronze, files)
    expected = [(f"{n}", f"{n}_a.csv") for n in NUMBERS]
    assert_rows(df.select("subject_no", "raw_filename"), expected)


def test_json_load_with_inferred_schema_builds_lookup_once(run_on):
    df = run_on(bronze.load_bronze_json_inferred, DEVICES)
    assert_rows(
        df.select("session_id", "raw_filename"), [(n, f"{n}.json") for n in NUMBERS]
    )


def test_load_with_type_casting_builds_lookup_once(run_on):
    files = {
        f"raw/stock/unprocessed/{n}.parquet": parquet_row(ItemID=n, Quantity=n / 2)
        for n in NUMBERS
    }
    df = run_on(bronze.load_bronze_retyped, files, "stock_files")
    expected = [(n, n // 2, f"{n}.parquet") for n in NUMBERS if n % 2 == 0]
    assert_rows(df.select("itemid", "quantity", "raw_filename"), expected)


def test_upsert_load_builds_lookup_once(run_on):
    stem = "raw/shop/unprocessed/shop.customer"
    files = {
        f"{stem}_{n}.parquet": parquet_row(CustomerID=n % 2, Email=f"{n}")
        for n in NUMBERS
    }
    df = run_on(bronze.load_bronze_upsert, files)
    expected = [
        (n % 2, f"{n}", f"shop.customer_{n}.parquet", "U") for n in NUMBERS[-2:]
    ]
    assert_rows(
        df.select("customerid", "email", "raw_filename", "raw_changestatus"), expected
    )


def test_schema_evolution_builds_lookup_once(run_on):
    files = {
        f"raw/scores/unprocessed/scores_{day}_b{n}.csv": text
        for day, text in (("20240101", "a\n1"), ("20241001", "a,b\n1,2"))
        for n in NUMBERS
    }
    expected = [
        ("A", 1, "scores_20240101_b10.csv", 48, 0),
        ("B", 2, "scores_20241001_b10.csv", 24, 24),
    ]
    assert_rows(run_on(bronze.evolve_schema, files), expected)


def test_json_load_with_declared_schema_builds_lookup_once(run_on):
    df = run_on(bronze.load_bronze_json_declared, DEVICES)
    assert_rows(
        df.select("session_id", "raw_filename"), [(n, f"{n}.json") for n in NUMBERS]
    )


def test_processed_file_ledger_builds_lookup_once(run_on):
    files = {f"raw/scores/unprocessed/scores_{n}.csv": "a" + "\n1" * n for n in NUMBERS}
    df = run_on(bronze.build_processed_file_ledger, files)
    assert_rows(
        df.select("file_name", "row_count"), [(f"scores_{n}.csv", n) for n in NUMBERS]
    )
