"""Fetch files and archives from a document library into a landing folder."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.times import time_literal
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.ledger import get_processed_folder
from siltline.session import materialize
from siltline.sources import archives
from siltline.sources.listing import is_selected, list_files
from siltline.sources.transfer import copy_files

log = logging.getLogger(__name__)

NEW_FILES = "new_files"
ALL_FILES = "all_files"

UNREADABLE_ARCHIVES = "control.unreadable_archives"


@dataclass(frozen=True)
class LibraryTask:
    """Config for copying a library's ``all_files``, or only ``new_files`` (unprocessed names)."""

    task_path: str
    library_folder: str
    landing_folder: str
    load_type: str = NEW_FILES

    def __post_init__(self) -> None:
        if self.load_type not in (NEW_FILES, ALL_FILES):
            raise ValueError(f"unknown load type {self.load_type!r}")


@dataclass(frozen=True)
class ArchiveTask:
    """Config for extracting zip files; see :func:`siltline.sources.archives.assign_output_paths`."""

    task_path: str
    library_folder: str
    landing_folder: str
    naming: str = archives.AS_IS
    member_extension: str = ""


def fetch_library(
    lake: Lakehouse, task: LibraryTask, clock: datetime, history_of: str | None = None
) -> int:
    """Copy a library's files and return the number copied. The library is not modified.

    ``history_of`` is the landing folder whose history is used to skip already processed files.
    It defaults to the task's landing folder.
    """
    with lake.run_log.run(task.task_path, clock):
        files = list_files(lake.spark, lake.path(task.library_folder)).where(
            "first_part IS NULL"
        )
        if task.load_type == NEW_FILES:
            processed_names = _get_processed_names(
                lake, history_of or task.landing_folder
            )
            files = files.join(processed_names, "file_name", "left_anti")
        return copy_files(files, lake.path(task.landing_folder))


def extract_library_archives(
    lake: Lakehouse, task: ArchiveTask, clock: datetime
) -> int:
    """Extract a library's archives and return the number of files written.

    The ledger identifies archives by path, size and timestamp, so only new or changed ones are
    opened. For a changed archive, only the members that differ are rewritten.
    """
    with lake.run_log.run(task.task_path, clock):
        ledger_key = f"{task.landing_folder}#{task.naming}.{task.member_extension}"
        pending = materialize(
            lake.ledger.unprocessed(
                ledger_key, _list_zip_files(lake, task.library_folder)
            )
        )
        contents = _read_archives_and_log_errors(
            lake, task.library_folder, pending, clock
        )
        members = archives.assign_output_paths(
            contents.members, task.naming, task.member_extension
        )
        target_dir = lake.path(task.landing_folder)
        written_count = archives.unpack_members(
            archives.disambiguate_output_paths(members), target_dir
        )
        outcomes = pending.join(contents.unreadable, "path", "left")
        if not pending.isEmpty():
            lake.ledger.record_outcomes(
                ledger_key, task.library_folder, outcomes, clock
            )
        return written_count


def read_archive_members(
    lake: Lakehouse, library_folder: str, clock: datetime
) -> DataFrame:
    """Read the members of a library's zip files. Corrupt archives are logged and skipped."""
    return _read_archives_and_log_errors(
        lake, library_folder, _list_zip_files(lake, library_folder), clock
    ).members


def _list_zip_files(lake: Lakehouse, library_folder: str) -> DataFrame:
    return list_files(
        lake.spark, lake.path(library_folder), wanted=is_selected("", "zip")
    )


def _read_archives_and_log_errors(
    lake: Lakehouse, library_folder: str, zip_files: DataFrame, clock: datetime
) -> archives.ArchiveContents:
    contents = archives.read_archives(zip_files)
    if not contents.unreadable.isEmpty():
        audit_cols = {
            "library_folder": F.lit(library_folder),
            "run_time": time_literal(clock),
        }
        lake.table(UNREADABLE_ARCHIVES).append(
            contents.unreadable.drop("path").withColumns(audit_cols)
        )
        log.warning(
            "%s has unreadable archives; see %s", library_folder, UNREADABLE_ARCHIVES
        )
    return contents


def _get_processed_names(lake: Lakehouse, landing_folder: str) -> DataFrame:
    """Return file names from the ledger and the processed folder, which covers pre-ledger files."""
    processed_files = list_files(
        lake.spark, lake.path(get_processed_folder(landing_folder)), recursive=True
    )
    ledger_entries = lake.ledger.entries().where(F.col("folder") == landing_folder)
    return processed_files.select("file_name").union(ledger_entries.select("file_name"))
