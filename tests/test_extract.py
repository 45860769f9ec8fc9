"""Tests for extraction from tables, databases, documents and document libraries."""

import os
import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from siltline.bronze.loader import load_bronze
from siltline.bronze.task import BronzeTask
from siltline.extract.library import (
    ArchiveTask,
    LibraryTask,
    extract_library_archives,
    fetch_library,
)
from siltline.session import create_local_df
from tests.support import assert_rows, make_zip

MONDAY = datetime(2025, 1, 13)
TUESDAY = datetime(2025, 1, 14)
ORDERS = [(n, datetime(2021, 12, 20 + n, 1, 2, 3, 45000)) for n in range(1, 9)] + [
    (None, None)
]


def read_landed(lake):
    return lake.spark.read.parquet(
        lake.path("raw/unprocessed"), recursiveFileLookup=True
    )


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM. No port is opened."""
    log_path = tmp_path_factory.mktemp("database") / "errors.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    create_local_df(spark, ORDERS, "ID int, STAMP timestamp_ntz").coalesce(
        1
    ).write.jdbc(url, "ORDERS")
    return url


def test_fetch_library_skips_processed_files(lake, put):
    for path in (
        "library/new.csv",
        "library/old.csv",
        "library/Case.csv",
        "library/sub/x.csv",
    ):
        put(path, "a\n1")
    put("raw/processed/2024/01/01/old.csv", "")
    put("raw/processed/2024/01/01/case.csv", "")
    task = LibraryTask("fetch", "library", "raw/unprocessed")
    assert fetch_library(lake, task, MONDAY) == 2
    load_bronze(
        lake, BronzeTask("load", "raw/unprocessed", "csv", "bronze.rows"), MONDAY
    )
    assert fetch_library(lake, task, TUESDAY) == 0
    assert fetch_library(lake, replace(task, load_type="all_files"), TUESDAY) == 3


def test_rerun_extracts_only_changed_archive_members(lake, put):
    task = ArchiveTask("unpack", "library", "raw/unprocessed")
    put("library/a.zip", make_zip({"same.csv": "1", "changed.csv": "2"}))
    assert extract_library_archives(lake, task, MONDAY) == 2
    put("library/a.zip", make_zip({"same.csv": "1", "changed.csv": "3"}))
    put("library/b.zip", "made up to look like a cut-off archive")
    assert extract_library_archives(lake, task, TUESDAY) == 1
    assert extract_library_archives(lake, task, datetime(2025, 1, 15)) == 0
    unreadable_df = lake.table("control.unreadable_archives").read()
    assert_rows(unreadable_df.select("archive_name", "run_time"), [("b.zip", TUESDAY)])


def test_rerun_skips_archives_with_unchanged_size_and_mtime(lake, put):
    task = ArchiveTask("unpack", "library", "raw/unprocessed")
    archive = put("library/a.zip", make_zip({"m.csv": "1"}))
    extract_library_archives(lake, task, MONDAY)
    # Corrupt the archive but keep its size and mtime, so only opening it would reveal the change.
    original_stat = archive.stat()
    archive.write_bytes(bytes(original_stat.st_size))
    os.utime(archive, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert extract_library_archives(lake, task, TUESDAY) == 0
    assert not lake.table("control.unreadable_archives").exists()


def test_archive_members_with_colliding_output_names_are_all_loaded(lake, put):
    members = {
        "a.zip": "b_c.csv",
        "a_b.zip": "c.csv",
        "s.v1.zip": "m.csv",
        "s.v2.zip": "m.csv",
    }
    for archive, member in members.items():
        put(f"library/{archive}", make_zip({member: f"origin\n{archive}"}))
    extract_library_archives(
        lake, ArchiveTask("unpack", "library", "raw/unprocessed", "append"), MONDAY
    )
    task = BronzeTask("load", "raw/unprocessed", "csv", "bronze.t", recursive=True)
    load_bronze(lake, task, MONDAY)
    expected = zip(members, ["a_b_c.csv", "a_b_c.csv", "s_m.csv", "s_m.csv"])
    assert_rows(
        lake.table("bronze.t").read().select("origin", "raw_filename"), expected
    )
