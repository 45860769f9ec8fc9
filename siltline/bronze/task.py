"""Configuration for a bronze load."""

from collections.abc import Sequence
from dataclasses import dataclass

from siltline.functions.names import lowercase_names
from siltline.lake.lakehouse import split_table_name
from siltline.sources.batch import MAX_BATCH_FILES, FileFormat
from siltline.sources.delimited import DEFAULT_DELIMITERS, DelimitedFormat
from siltline.sources.json_lines import JsonLinesFormat
from siltline.sources.parquet import ParquetFormat
from siltline.sources.sas import SasFormat
from siltline.sources.workbooks import WorkbookFormat

FULL = "full"
INCREMENTAL = "incremental"


@dataclass(frozen=True)
class BronzeTask:
    """Source files, target table and options for a bronze load, validated on construction.

    Attributes:
        task_path: The task's name in the run log.
        folder: The landing folder, or a single file.
        extension: Selects the files and their format: csv, txt, json, parquet, xlsx or sas7bdat.
        table_name: The target table, as ``layer.table``.
        load_type: ``full`` appends each file's rows as a snapshot. ``incremental`` upserts them
            on ``keys``.
        prefix: The file name prefix to match.
        recursive: Whether to include files in subfolders.
        delimiters: Candidate delimiters for text files, in order of preference.
        schema: The columns to read from JSON or Parquet files, as DDL. Defaults to all columns.
        stamp_names: Whether to add the run date to recorded file names.
        keep_row_order: Whether a full load stores each row's order within its file.
        keys: The merge keys for an incremental load.
        latest_by: Ordering columns for deduplicating by key within a file. By default the last
            row is kept.
        uncompared: Columns excluded from change detection.
        reject_table: The table for rows with a null key. If unset, they go into the target table.
        fixed_types: Whether to disable type widening for existing columns.
        skip_faulty_files: Whether to quarantine invalid files instead of failing the run.
        max_batch_files: The maximum number of files per Spark job. Does not affect results.
    """

    task_path: str
    folder: str
    extension: str
    table_name: str
    load_type: str = FULL
    prefix: str = ""
    recursive: bool = False
    delimiters: Sequence[str] = DEFAULT_DELIMITERS
    schema: str | None = None
    stamp_names: bool = False
    keep_row_order: bool = False
    keys: Sequence[str] = ()
    latest_by: Sequence[str] = ()
    uncompared: Sequence[str] = ()
    reject_table: str | None = None
    fixed_types: bool = False
    skip_faulty_files: bool = False
    max_batch_files: int = MAX_BATCH_FILES

    def __post_init__(self) -> None:
        if self.load_type not in (FULL, INCREMENTAL):
            raise ValueError(f"unknown load type {self.load_type!r}")
        if self.load_type == INCREMENTAL and not self.keys:
            raise ValueError("an incremental load needs key columns")
        if not self.delimiters or not all(self.delimiters):
            raise ValueError("delimiters must not be empty")
        if self.max_batch_files < 1:
            raise ValueError("a batch holds at least one file")
        split_table_name(self.table_name)
        self.file_format()

    def may_widen(self, column: str) -> bool:
        """Return whether an existing column's type may be widened. Keys are never widened."""
        return not self.fixed_types and column.lower() not in lowercase_names(self.keys)

    def file_format(self) -> FileFormat:
        """Return the reader for the task's file extension."""
        match self.extension.lower():
            case "csv" | "txt":
                return DelimitedFormat(self.delimiters)
            case "json":
                return JsonLinesFormat(self.schema)
            case "parquet":
                return ParquetFormat(self.schema)
            case "xlsx":
                return WorkbookFormat()
            case "sas7bdat":
                return SasFormat()
        raise ValueError(f"unknown file format {self.extension!r}")
