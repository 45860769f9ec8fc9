"""Mirror raw tables into transformed tables that contain exactly the same keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.times import time_literal
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.merging import MergeCounts, merge_into
from siltline.lineage import RAW_ROW_ID, STATUS_INSERTED, STATUS_UPDATED
from siltline.operators.conform import PRODUCT_COLUMN, conform, conform_products
from siltline.operators.merge import MergeRules
from siltline.operators.schema import sync_columns

AUDIT_COLUMNS = ("change_status", "ingestion_dtc", "update_dtc")


@dataclass(frozen=True)
class MirrorSpec:
    """Configuration for mirroring raw rows into a transformed table.

    Attributes:
        table_name: The target table, as ``layer.table``.
        schema: DDL schema used to create the table. If omitted, it is taken from the first source.
        keys: The merge key columns, using their conformed names.
        renames: Mapping from conformed column names to target column names.
        drop_temporal: Whether to drop the source's temporal validity columns.
    """

    table_name: str
    schema: str | None = None
    keys: Sequence[str] = ("id",)
    renames: Mapping[str, str] = field(default_factory=dict)
    drop_temporal: bool = True


def build_audited_merge_rules(
    keys: Sequence[str], run_time: datetime, **merge_options
) -> MergeRules:
    """Build merge rules that record when each row was inserted and last updated."""
    status_column, inserted_at_column, updated_at_column = AUDIT_COLUMNS
    return MergeRules(
        keys,
        on_insert={
            status_column: F.lit(STATUS_INSERTED),
            inserted_at_column: time_literal(run_time),
        },
        on_update={
            status_column: F.lit(STATUS_UPDATED),
            updated_at_column: time_literal(run_time),
        },
        **merge_options,
    )


def mirror_raw_table(
    lake: Lakehouse, spec: MirrorSpec, raw_df: DataFrame, run_time: datetime
) -> MergeCounts:
    """Sync the target with the raw rows, applying inserts, updates and deletes in one join."""
    conformed_df = conform(raw_df, spec.renames, spec.drop_temporal)
    return _sync_table(lake, spec, conformed_df, spec.keys, run_time)


def mirror_products(
    lake: Lakehouse,
    spec: MirrorSpec,
    raw_tables: Mapping[str, DataFrame],
    run_time: datetime,
) -> MergeCounts:
    """Mirror several products' tables into one, adding the product to the merge key."""
    conformed_df = conform_products(raw_tables, spec.renames, spec.drop_temporal)
    keys = list(dict.fromkeys([*spec.keys, PRODUCT_COLUMN]))
    return _sync_table(lake, spec, conformed_df, keys, run_time)


def _sync_table(
    lake: Lakehouse,
    spec: MirrorSpec,
    source_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> MergeCounts:
    table = lake.table(spec.table_name)
    if spec.schema:
        table.create(StructType.fromDDL(spec.schema), segmented=True)
    if table.exists():
        target_schema = StructType(
            [*table.read().drop(RAW_ROW_ID).schema, source_df.schema[RAW_ROW_ID]]
        )
        source_df = sync_columns(source_df, target_schema, AUDIT_COLUMNS).rows
    rules = build_audited_merge_rules(
        keys,
        run_time,
        latest_by=[RAW_ROW_ID],
        carried=[RAW_ROW_ID],
        delete_missing=True,
    )
    return merge_into(table, source_df, rules)
