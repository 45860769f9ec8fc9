"""Copy-on-write merges that rewrite as little of the target table as possible.

A merge first computes and materializes the changed rows, then rewrites only the segments that
contain their old versions. Inserted rows are range-partitioned by key into new segments, so changes
to adjacent keys affect few segments and scans that filter on keys can skip the rest.

The merged rows and counts are independent of the table's partitioning and of broadcast decisions.
"""

import logging
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from siltline.functions.names import quoted_col
from siltline.functions.values import any_of, row_uuid
from siltline.lake.tables import SEGMENT, Table, in_segments
from siltline.operators.broadcast import prepare_join_side
from siltline.operators.changes import values_differ
from siltline.operators.merge import (
    ACTION,
    ACTIONS,
    DELETED,
    INSERTED,
    KEPT,
    UNCHANGED,
    UPDATED,
    MergeRules,
    action_counts,
    mark_missing_keys,
    merge,
)
from siltline.operators.schema import missing_fields, add_missing_columns, widen_to
from siltline.session import materialize, run_concurrently

log = logging.getLogger(__name__)

# Spark config key and default for the target row count of a new segment.
SEGMENT_ROWS_SETTING = "spark.siltline.segmentRows"
DEFAULT_SEGMENT_ROWS = 4_000_000
# Spark sorts all rows a task writes to a partitioned table, so split large segments across tasks.
_ROWS_PER_TASK = 250_000

_CHANGE_ACTIONS = (INSERTED, UPDATED, DELETED)
# A row's physical location. Unlike its key, this is always unique and non-null.
_ROW_LOCATION_COLUMNS = [SEGMENT, "_file", "_row"]
# Placeholder segment ID for all rows of an unsegmented table.
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts by merge action. ``kept`` counts retained target rows not matched by the batch."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    kept: int = 0
    deleted: int = 0

    def __add__(self, other: Self) -> Self:
        return type(self)(*map(sum, zip(astuple(self), astuple(other))))


@dataclass(frozen=True)
class _ChangeSet:
    """The inserted, updated and deleted rows, and the segments that have to be rewritten."""

    rows: DataFrame
    counts: MergeCounts
    segments: Collection[str]

    @classmethod
    def of(cls, merged_df: DataFrame, noted: Sequence[str] = _CHANGE_ACTIONS) -> Self:
        """Materialize rows whose action is in ``noted``, counting all actions in the same pass."""
        action_col = F.col(ACTION)
        observation = Observation()
        affected_segments = F.collect_set(
            F.when(action_col.isin(*_CHANGE_ACTIONS), F.col(SEGMENT))
        ).alias("segments")
        observed_df = merged_df.observe(
            observation, affected_segments, *action_counts()
        )
        changes_df = materialize(observed_df.where(action_col.isin(*noted)))
        metrics = observation.get
        return cls(
            changes_df,
            MergeCounts(*(metrics[action] for action in ACTIONS)),
            metrics["segments"],
        )

    def within(self, table_row_count: int, stale_segments: Collection[str]) -> Self:
        """Return a copy with ``kept`` recomputed for the full table and stale segments added."""
        matched_count = (
            self.counts.updated + self.counts.unchanged + self.counts.deleted
        )
        counts = replace(self.counts, kept=table_row_count - matched_count)
        return replace(self, counts=counts, segments={*self.segments, *stale_segments})


def merge_into(
    table: Table,
    batch_df: DataFrame,
    rules: MergeRules,
    row_id: str | None = None,
    discard: Column | None = None,
) -> MergeCounts:
    """Merge a batch into a table, creating the table if it does not exist.

    Generated columns are refreshed for all rows, including those not matched by the batch.

    Args:
        row_id: Column that is assigned a random UUID on insert and preserved on update.
        discard: Condition selecting existing rows to drop before the merge.
    """
    return _merge(table, batch_df, rules, row_id, discard).counts


def merge_with_actions(
    table: Table, batch_df: DataFrame, rules: MergeRules
) -> DataFrame:
    """:func:`merge_into` a table with unique keys; return its rows with their ``merge_action``."""
    keys = list(rules.keys)
    changes = _merge(table, batch_df, rules, noted=(*_CHANGE_ACTIONS, UNCHANGED))
    table_df = table.read()
    actions_df = changes.rows.select(*map(quoted_col, keys), ACTION)
    joined_df = table_df.join(actions_df, keys, "left").fillna(KEPT, ACTION)
    return joined_df.select(*map(quoted_col, table_df.columns), ACTION)


def delete_missing_keys(
    table: Table, source_df: DataFrame, keys: Mapping[str, str]
) -> MergeCounts:
    """Delete rows whose key is not in the source. ``keys`` maps table columns to source columns."""
    existing_df = _read_with_row_location(table)
    existing_keys_df = existing_df.select(
        *_ROW_LOCATION_COLUMNS, *map(quoted_col, keys)
    )
    changes = _ChangeSet.of(mark_missing_keys(existing_keys_df, source_df, keys))
    _write_changes(
        table, existing_df, changes, list(keys), table.segments(), lambda df: df
    )
    return changes.counts


def _merge(
    table: Table,
    batch_df: DataFrame,
    rules: MergeRules,
    row_id: str | None = None,
    discard: Column | None = None,
    noted: Sequence[str] = _CHANGE_ACTIONS,
) -> _ChangeSet:
    table.create(batch_df.schema, segmented=True)
    existing_df, segments = _read_with_row_location(table), table.segments()
    is_discarded = F.lit(False) if discard is None else discard.eqNullSafe(True)
    should_prune = len(segments) > 1 and not rules.delete_missing
    target_df = (
        _prune_by_batch_keys(batch_df, existing_df, rules.keys)
        if should_prune
        else existing_df
    )
    merged_df = merge(target_df.where(~is_discarded), batch_df, rules)
    merged_df = add_missing_columns(
        merged_df, [StructField(row_id, StringType())] if row_id else []
    )
    new_fields = missing_fields(existing_df, merged_df.drop(ACTION).schema)
    existing_df = add_missing_columns(existing_df, new_fields)
    types = {field.name.lower(): field.dataType for field in existing_df.schema}
    generated_cols = {
        name: expr.cast(types[name.lower()]) for name, expr in rules.generated.items()
    }

    jobs = [partial(_ChangeSet.of, merged_df, noted)]
    if should_prune or generated_cols or discard is not None:
        stale_checks = (
            values_differ(quoted_col(name), generated_cols[name], types[name.lower()])
            for name in generated_cols
        )
        stale_segment = F.when(any_of([is_discarded, *stale_checks]), F.col(SEGMENT))
        jobs.append(
            existing_df.agg(
                F.count_if(~is_discarded), F.collect_set(stale_segment)
            ).first
        )
    changes, *table_stats = run_concurrently(table.spark, jobs)
    if table_stats:
        changes = changes.within(*table_stats[0])

    def add_generated_columns(df: DataFrame) -> DataFrame:
        if row_id:
            is_new = F.col(ACTION) == INSERTED
            df = df.withColumn(
                row_id, F.coalesce(quoted_col(row_id), F.when(is_new, row_uuid()))
            )
        return df.withColumns(generated_cols)

    if new_fields:
        table.evolve(StructType(new_fields))
    _write_changes(
        table,
        existing_df.where(~is_discarded),
        changes,
        rules.keys,
        segments,
        add_generated_columns,
    )
    return changes


def _read_with_row_location(table: Table) -> DataFrame:
    df = table.read_with_segments()
    return df.withColumns(
        {
            SEGMENT: F.col(SEGMENT) if SEGMENT in df.columns else F.lit(_WHOLE_TABLE),
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    )


def _prune_by_batch_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that match the batch, to avoid shuffling the rest.

    The batch's key range is pushed down to the scan, as are the keys if they can be broadcast.
    """
    widened_keys_df = widen_to(
        batch_df, existing_df.select(*map(quoted_col, keys)).schema
    )
    batch_keys_df, can_broadcast = prepare_join_side(widened_keys_df.distinct())
    first_key = quoted_col(keys[0])
    min_key, max_key = (
        batch_keys_df.agg(agg_fn(first_key)).scalar() for agg_fn in (F.min, F.max)
    )
    in_range_df = existing_df.where(first_key.between(min_key, max_key))
    return (
        in_range_df.join(batch_keys_df, list(keys), "left_semi")
        if can_broadcast
        else in_range_df
    )


def _write_changes(
    table: Table,
    existing_df: DataFrame,
    changes: _ChangeSet,
    keys: Sequence[str],
    segments: list[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite affected segments and add new ones. Unchanged rows are copied without a shuffle."""
    counts = changes.counts
    affected_segments = changes.segments
    is_segmented = table.is_segmented()
    log.info("%s: %s", table.name, counts)
    if not affected_segments and not counts.inserted:
        return
    rows_per_segment = int(
        table.spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
    row_count = counts.inserted + counts.updated + counts.unchanged + counts.kept
    # Insert into a table's only segment until it is full, so small loads don't create tiny ones.
    fits_in_segment = len(segments) == 1 and row_count <= rows_per_segment
    if fits_in_segment or not is_segmented:
        affected_segments = segments or [_WHOLE_TABLE]

    replaced_df = changes.rows.where(F.col(ACTION) != INSERTED).select(
        *_ROW_LOCATION_COLUMNS
    )
    copied_df = existing_df.where(in_segments(affected_segments)).join(
        replaced_df, _ROW_LOCATION_COLUMNS, "left_anti"
    )
    upserts_df = changes.rows.where(F.col(ACTION) != DELETED)
    is_new = F.col(SEGMENT).isNull()
    if fits_in_segment:
        upserts_df = upserts_df.withColumn(SEGMENT, F.lit(segments[0]))
    elif is_segmented:
        inserts_df = _assign_new_segments(
            upserts_df.where(is_new), keys, counts.inserted, rows_per_segment
        )
        upserts_df = (
            inserts_df.union(upserts_df.where(~is_new).hint("rebalance", SEGMENT))
            if affected_segments
            else inserts_df
        )
    combined_df = upserts_df.unionByName(copied_df, allowMissingColumns=True)
    if not is_segmented:
        combined_df = _assign_new_segments(
            combined_df, keys, row_count, rows_per_segment
        )
    output_df = transform(combined_df).select(
        *map(quoted_col, existing_df.drop(*_ROW_LOCATION_COLUMNS).columns), SEGMENT
    )
    if is_segmented:
        table.append(output_df, replacing=affected_segments)
    else:
        table.replace_with_segments(output_df)


def _assign_new_segments(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_segment: int
) -> DataFrame:
    """Range-partition rows by key into even segments, salting skewed keys (e.g. null) by hash."""
    atomic_cols = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    segment_count = max(math.ceil(row_count / rows_per_segment), 1)
    tasks_per_segment = max(math.ceil(row_count / segment_count / _ROWS_PER_TASK), 1)
    partitioned_df = df.repartitionByRange(
        segment_count * tasks_per_segment,
        *map(quoted_col, keys),
        F.xxhash64(*atomic_cols),
    )
    segment_id = F.concat_ws(
        "-",
        F.lit(uuid.uuid4().hex),
        F.floor(F.spark_partition_id() / tasks_per_segment),
    )
    return partitioned_df.withColumn(SEGMENT, segment_id)
