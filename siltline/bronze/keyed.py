"""Upserts into keyed bronze tables, which hold the current version of each source row."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from siltline.bronze.task import BronzeTask
from siltline.functions.names import lowercase_names, quoted_col
from siltline.functions.times import time_literal
from siltline.functions.values import all_not_null
from siltline.lake.merging import MergeCounts, merge_into
from siltline.lake.tables import Table
from siltline.lineage import (
    CHANGE_STATUS,
    FILE_DATE,
    FILE_NAME,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    ROW_ID,
    ROW_ORDER,
    STATUS_INSERTED,
    STATUS_UPDATED,
    SUBFOLDER,
    UPDATED_AT,
    add_row_lineage,
)
from siltline.operators.changes import rows_differ
from siltline.operators.merge import MergeRules
from siltline.operators.ranking import keep_latest
from siltline.operators.schema import add_missing_columns
from siltline.sources.batch import FILE_NO

# True for a row that changed within the batch, regardless of the target table's contents.
_IS_UPDATED = "_revised"


def upsert_files(
    table: Table,
    rows: DataFrame,
    non_empty_file_count: int,
    task: BronzeTask,
    is_redelivered: Column,
    run_time: datetime,
) -> MergeCounts:
    """Upsert a batch of files in one merge, with the same result as merging them sequentially.

    Columns missing from a file are filled with nulls. Rows with a null key are inserted, replacing
    existing null-key rows that match ``is_redelivered``, so reloading a file adds no duplicates.
    """
    schema = table.evolve(
        add_row_lineage(rows.drop(FILE_NO, ROW_ORDER), run_time).schema
    )
    if not non_empty_file_count:
        return MergeCounts()
    data_fields = [field for field in schema if field.name not in LINEAGE_COLUMNS]
    ignored_columns = lowercase_names([*task.keys, *task.uncompared, SUBFOLDER])
    compared = [
        field for field in data_fields if field.name.lower() not in ignored_columns
    ]
    order_by = [*task.latest_by, ROW_ORDER]
    deduplicate = partial(
        _get_latest_changes, keys=task.keys, order=order_by, compared=compared
    )

    now = time_literal(run_time)
    is_updated = F.col("batch")[_IS_UPDATED]
    rules = MergeRules(
        task.keys,
        latest_by=order_by,
        collapse=deduplicate if non_empty_file_count > 1 else None,
        on_insert={
            INGESTED_AT: now,
            UPDATED_AT: F.when(is_updated, now),
            CHANGE_STATUS: F.when(is_updated, STATUS_UPDATED).otherwise(
                STATUS_INSERTED
            ),
        },
        on_update={UPDATED_AT: now, CHANGE_STATUS: F.lit(STATUS_UPDATED)},
        carried=[FILE_NAME, FILE_DATE, SUBFOLDER, *task.uncompared],
        update_if=lambda has_changed: has_changed | is_updated,
    )
    batch_df = add_missing_columns(rows, data_fields).withColumn(
        _IS_UPDATED, F.lit(False)
    )
    delete_condition = is_redelivered & ~all_not_null(task.keys)
    return merge_into(table, batch_df, rules, row_id=ROW_ID, discard=delete_condition)


def _get_latest_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compared: Sequence[StructField],
) -> DataFrame:
    """Return each key's row from the last file that introduced or changed it.

    Each file is first deduplicated by key, so the number of versions per key is bounded by the
    number of files in the batch.
    """
    versions_df = keep_latest(rows, [*keys, FILE_NO], order)
    current = F.struct(FILE_NO, *(quoted_col(field.name) for field in compared))
    key_window = Window.partitionBy(*map(quoted_col, keys)).orderBy(FILE_NO)
    previous = F.col("_previous")
    changes_df = (
        versions_df.withColumn("_previous", F.lag(current).over(key_window))
        .where(previous.isNull() | rows_differ(previous, current, compared))
        .withColumn(_IS_UPDATED, previous.isNotNull())
    )
    return keep_latest(changes_df.drop("_previous"), keys, [FILE_NO])
