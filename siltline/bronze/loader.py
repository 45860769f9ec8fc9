"""Bronze ingestion: load files from a landing folder into a table with lineage columns."""

import logging
import posixpath
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline import storage
from siltline.bronze.fitting import SchemaPlan, plan_batch_schema
from siltline.bronze.keyed import upsert_files
from siltline.bronze.stack import replace_files
from siltline.bronze.task import FULL, BronzeTask
from siltline.functions.file_names import add_date_suffix
from siltline.functions.values import all_not_null
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.merging import MergeCounts
from siltline.lake.tables import Table
from siltline.lineage import (
    FILE_DATE,
    FILE_NAME,
    LINEAGE_COLUMNS,
    ROW_ORDER,
    SUBFOLDER,
    file_lineage,
)
from siltline.operators.sql import is_one_of, sql_string_literal
from siltline.session import materialize
from siltline.sources.batch import FILE_NO, FileBatch, iter_batches
from siltline.sources.listing import is_selected, list_files
from siltline.sources.parquet import ParquetFormat

log = logging.getLogger(__name__)

_LOAD_ORDER = (FILE_DATE, FILE_NAME, "path")
_MAX_RESCANNED_FILES = 32


@dataclass(frozen=True)
class LoadReport:
    """A run's processed file count, merged row counts, and errors for quarantined files."""

    files: int
    rows: MergeCounts
    set_aside: dict[str, str] = field(default_factory=dict)


def load_bronze(lake: Lakehouse, task: BronzeTask, clock: datetime) -> LoadReport:
    """Load a task's unprocessed files in file date order.

    Files are marked processed only after their rows are written, and reloading a file adds no
    duplicates, so an interrupted run is safe to retry. Unless the task skips invalid files, the
    first one fails the run after the preceding files are loaded, as later files may depend on it.
    """
    with lake.run_log.run(task.task_path, clock):
        file_count, row_counts, errors = 0, MergeCounts(), {}
        for batch, plan in _iter_planned_batches(
            lake, task, clock, task.skip_faulty_files
        ):
            valid_batch = batch.where(lambda file: file["error"] is None)
            if valid_batch.files:
                row_counts += _load_batch(lake, task, valid_batch, plan, clock)
                file_count += len(valid_batch.files)
            if not task.skip_faulty_files:
                batch.require_sound()
            errors |= _quarantine_files(lake, task, batch, clock)
        log.info("%s: %d files, %s", task.task_path, file_count, row_counts)
        return LoadReport(file_count, row_counts, errors)


def list_unprocessed_files(
    lake: Lakehouse, task: BronzeTask, clock: datetime
) -> DataFrame:
    """List the files that a run at ``clock`` would load, with the file names it would record."""
    source = lake.path(task.folder)
    file_filter = is_selected(task.prefix, task.extension)
    listing_df = list_files(lake.spark, source, task.recursive, file_filter)
    files_df = lake.ledger.unprocessed(task.table_name, listing_df)
    if task.stamp_names:
        files_df = files_df.withColumn(
            "file_name", add_date_suffix(F.col("file_name"), clock)
        )
    subfolder = F.regexp_extract(
        F.substr("path", F.lit(len(source) + 2)), "(?s)^.*/", 0
    )
    return files_df.withColumns(
        {**file_lineage(F.col("file_name")), SUBFOLDER: subfolder}
    )


def quarantine_invalid_files(
    lake: Lakehouse, task: BronzeTask, clock: datetime
) -> None:
    """Quarantine invalid files so the next run skips them, recording their errors in the ledger."""
    for batch, _ in _iter_planned_batches(lake, task, clock, past_faults=True):
        _quarantine_files(lake, task, batch, clock)


def _iter_planned_batches(
    lake: Lakehouse, task: BronzeTask, clock: datetime, past_faults: bool
) -> Iterator[tuple[FileBatch, SchemaPlan]]:
    """List unprocessed files once and yield them in ordered batches, each with its schema plan.

    A batch ends with its first invalid file unless ``past_faults`` is set. When it is set, files
    are also read in full up front if that is the only way to detect corruption.
    """
    manifest = materialize(list_unprocessed_files(lake, task, clock))
    limit = task.max_batch_files
    batches = partial(
        iter_batches, manifest, task.file_format(), limit, _LOAD_ORDER, past_faults
    )
    first = next(batches())

    def iter_all_batches() -> Iterator[FileBatch]:
        return chain(
            [first], batches(after=first.files[-1]) if len(first.files) == limit else ()
        )

    table = lake.table(task.table_name)
    schema = StructType()
    if table.exists():
        schema = table.read().drop(*LINEAGE_COLUMNS, ROW_ORDER, SUBFOLDER).schema
    file_format = task.file_format().settled(iter_all_batches(), schema)
    for batch in iter_all_batches():
        readable = batch.with_data().where(lambda file: file["error"] is None)
        scans = file_format.read_alike(readable) if readable.files else []
        pending = batch.files
        while pending:
            plan = plan_batch_schema(
                pending, scans, schema, task.may_widen, past_faults
            )
            yield batch.only(plan.files), plan
            schema = plan.schema
            pending = pending[len(plan.files) :]


def _quarantine_files(
    lake: Lakehouse, task: BronzeTask, batch: FileBatch, clock: datetime
) -> dict[str, str]:
    invalid = batch.where(lambda file: file["error"] is not None)
    if errors := {file["path"]: file["error"] for file in invalid.files}:
        lake.ledger.set_aside(
            task.table_name, _get_landing_folder(lake, task), invalid.frame, clock
        )
        log.warning("%s set aside %s", task.task_path, errors)
    return errors


def _load_batch(
    lake: Lakehouse,
    task: BronzeTask,
    batch: FileBatch,
    plan: SchemaPlan,
    clock: datetime,
) -> MergeCounts:
    non_empty_batch = batch.with_data()
    rows_per_file = Counter()
    counts = MergeCounts()
    if non_empty_batch.files:
        write_batch = _write_snapshots if task.load_type == FULL else _upsert_increments
        rows_per_file, counts = write_batch(lake, task, non_empty_batch, plan, clock)
    file_stats = batch.counted(rows_per_file)
    lake.ledger.mark_processed(
        task.table_name, _get_landing_folder(lake, task), file_stats, clock
    )
    return counts


def _write_snapshots(
    lake: Lakehouse,
    task: BronzeTask,
    batch: FileBatch,
    plan: SchemaPlan,
    clock: datetime,
) -> tuple[Counter[int], MergeCounts]:
    # Date suffixes can make file names collide within a folder; keep the last file for each name.
    batch = batch.only(
        {(file[SUBFOLDER], file[FILE_NAME]): file for file in batch.files}.values()
    )
    lineage_columns = _get_lineage_columns(task)
    table = lake.table(task.table_name)
    rows = batch.attach(plan.rows(batch.files), *lineage_columns).drop(FILE_NO)
    if not task.keep_row_order:
        rows = rows.drop(ROW_ORDER)
    written_df = replace_files(table, rows, _is_from_batch(batch, table), clock)
    file_numbers_df = F.broadcast(batch.frame.select(*lineage_columns, FILE_NO))
    rows_per_file = _count_rows_per_file(
        written_df.join(file_numbers_df, lineage_columns)
    )
    return rows_per_file, MergeCounts(inserted=rows_per_file.total())


def _upsert_increments(
    lake: Lakehouse,
    task: BronzeTask,
    batch: FileBatch,
    plan: SchemaPlan,
    clock: datetime,
) -> tuple[Counter[int], MergeCounts]:
    rows = batch.attach(plan.rows(batch.files), *_get_lineage_columns(task))
    table = lake.table(task.table_name)
    if (
        not isinstance(task.file_format(), ParquetFormat)
        or len(batch.files) > _MAX_RESCANNED_FILES
    ):
        # The merge runs an extra key-only scan, which is cheap only for a few columnar files.
        rows = materialize(rows)
    rows_per_file = _count_rows_per_file(rows)
    if task.reject_table:
        has_key = all_not_null(task.keys)
        reject_table = lake.table(task.reject_table)
        rejected_df = rows.where(~has_key).drop(FILE_NO, ROW_ORDER)
        rows = rows.where(has_key)
        replace_files(
            reject_table, rejected_df, _is_from_batch(batch, reject_table), clock
        )
    is_redelivered = _is_from_batch(batch, table)
    return rows_per_file, upsert_files(
        table, rows, len(rows_per_file), task, is_redelivered, clock
    )


def _count_rows_per_file(rows: DataFrame) -> Counter[int]:
    """Count rows by file number. The batch size limit bounds what is collected to the driver."""
    return Counter(dict(rows.groupBy(FILE_NO).count().collect()))


def _get_lineage_columns(task: BronzeTask) -> list[str]:
    return (
        [SUBFOLDER, FILE_NAME, FILE_DATE] if task.recursive else [FILE_NAME, FILE_DATE]
    )


def _is_from_batch(batch: FileBatch, table: Table) -> Column:
    """Build a predicate matching existing rows loaded from any of the batch's file paths.

    The separate file name filter enables Parquet data skipping.
    """
    has_subfolders = table.exists() and SUBFOLDER in table.read().columns
    path_expr = (
        f"concat_ws('', {SUBFOLDER}, {FILE_NAME})" if has_subfolders else FILE_NAME
    )
    paths = ", ".join(
        sql_string_literal(file[SUBFOLDER] + file[FILE_NAME]) for file in batch.files
    )
    name_matches = is_one_of(FILE_NAME, (file[FILE_NAME] for file in batch.files))
    return name_matches & F.expr(f"{path_expr} IN ({paths})")


def _get_landing_folder(lake: Lakehouse, task: BronzeTask) -> str:
    is_file = storage.get_file_info(lake.path(task.folder)).is_file
    return posixpath.dirname(task.folder) if is_file else task.folder
