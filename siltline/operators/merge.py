"""Upsert a batch into a keyed table, computing the table's new state with a single join."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from siltline.functions.names import lowercase_names, quoted_col
from siltline.functions.values import all_not_null
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.changes import rows_differ
from siltline.operators.lookup import join_on
from siltline.operators.ranking import keep_latest, top_per_group
from siltline.operators.schema import add_missing_columns, widen_to

ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
DELETED = "deleted"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, KEPT, DELETED)


@dataclass(frozen=True)
class MergeRules:
    """Configuration for merging a batch into a table. Column names are case-insensitive.

    Change detection compares every column that is present on both sides and not named in a rule
    below. A matched row is updated only if one of those columns differs.

    Attributes:
        keys: Merge key columns. A row with a null in any of them never matches.
        latest_by: Columns used to deduplicate the batch, keeping the highest values per key.
            If neither this nor ``collapse`` is set, a duplicate key fails the merge.
        collapse: Custom deduplication to one row per key, for when ``latest_by`` is not enough.
        on_insert: Audit values for inserted rows. They may reference ``batch.<column>``.
        on_update: Audit values for updated rows. They may also reference ``target.<column>``.
        carried: Columns excluded from change detection, but overwritten when a row is updated.
        ignored: Insert-only columns, which are never compared or updated.
        generated: Columns computed from the merged row and never taken from the batch.
        add_missing: Whether to evolve the target schema by adding the batch's new columns.
        delete_missing: Whether to delete target rows whose key is not in the batch.
        nulls_as_defaults: Whether null compares equal to 0, ``''``, empty binary and false.
        update_if: Builds the update condition from the change detection predicate.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    collapse: Callable[[DataFrame], DataFrame] | None = None
    on_insert: Mapping[str, Column] = field(default_factory=dict)
    on_update: Mapping[str, Column] = field(default_factory=dict)
    carried: Sequence[str] = ()
    ignored: Sequence[str] = ()
    generated: Mapping[str, Column] = field(default_factory=dict)
    add_missing: bool = False
    delete_missing: bool = False
    nulls_as_defaults: bool = False
    update_if: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a merge needs at least one key column")

    @property
    def computed(self) -> set[str]:
        """The columns whose values come from expressions rather than from the batch."""
        return lowercase_names([*self.on_insert, *self.on_update, *self.generated])


def merge(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Upsert the batch into the target and return every row tagged with its ``merge_action``.

    Deleted rows stay in the result so they can be counted. A column missing from the batch keeps
    its value on update and is null on insert. The batch is cast to the target's types.

    Each side is shuffled once. Duplicate keys are reduced before the shuffle and rows with a null
    key bypass it, so neither causes skew.
    """
    if rules.add_missing:
        target = add_missing_columns(target, batch.drop(*rules.ignored).schema)
    target_fields = {
        column.name.lower(): column for column in target.schema.toNullable()
    }
    batch = widen_to(
        batch, StructType([target_fields.get(c.name.lower(), c) for c in batch.schema])
    )
    batch_columns = lowercase_names(batch.columns) - rules.computed
    joined_df = _join_target_and_batch(target, batch, rules).withColumn(
        ACTION, _merge_action(target, batch_columns, rules)
    )
    merged_df = joined_df.select(*_merged_columns(target, batch_columns, rules), ACTION)
    if not rules.generated:
        return merged_df
    merged_df = merged_df.withColumns(dict(rules.generated))
    return merged_df.select(
        *(quoted_col(name) for name in merged_df.columns if name != ACTION), ACTION
    )


def action_counts() -> list[Column]:
    """Return one row count aggregate per merge action, aliased to the action name."""
    return [F.count_if(F.col(ACTION) == action).alias(action) for action in ACTIONS]


def mark_missing_keys(
    target: DataFrame, source: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Tag each target row as ``kept`` if its key exists in the source, or ``deleted`` if not.

    ``keys`` maps target columns to source columns. Both sides may contain duplicate keys; null
    keys never match.
    """
    source_keys = broadcast_if_small(
        source.select(*map(quoted_col, keys.values())).distinct()
    )
    return join_on(
        target, source_keys.withColumn(ACTION, F.lit(KEPT)), keys, "left"
    ).select(
        *map(quoted_col, target.columns),
        F.coalesce(ACTION, F.lit(DELETED)).alias(ACTION),
    )


def _join_target_and_batch(
    target: DataFrame, batch: DataFrame, rules: MergeRules
) -> DataFrame:
    """Full outer join into ``target`` and ``batch`` structs; the side missing the key is null."""
    key_names = [f"_key{i}" for i in range(len(rules.keys))]
    keys = [quoted_col(key).alias(name) for key, name in zip(rules.keys, key_names)]
    has_key = all_not_null(rules.keys)
    target_struct = F.struct("*").alias("target")
    batch_struct = F.struct("*").alias("batch")
    deduped_batch = _ensure_unique_keys(batch.where(has_key), rules).select(
        *keys, batch_struct
    )
    return (
        target.where(has_key)
        .select(*keys, target_struct)
        .join(deduped_batch, key_names, "full")
        .select("target", "batch")
        .unionByName(
            target.where(~has_key).select(target_struct), allowMissingColumns=True
        )
        .unionByName(
            batch.where(~has_key).select(batch_struct), allowMissingColumns=True
        )
    )


def _ensure_unique_keys(batch: DataFrame, rules: MergeRules) -> DataFrame:
    if rules.collapse:
        return rules.collapse(batch)
    if rules.latest_by:
        return keep_latest(batch, rules.keys, rules.latest_by)
    keys = [quoted_col(key) for key in rules.keys]
    duplicate_key_error = F.raise_error(
        F.concat(
            F.lit("repeated merge key and no order to choose by: "),
            F.to_json(F.struct(keys)),
        )
    )
    return (
        top_per_group(batch, rules.keys, keys, 2, "_copy")
        .where(F.when(F.col("_copy") == 1, True).otherwise(duplicate_key_error))
        .drop("_copy")
    )


def _merge_action(
    target: DataFrame, batch_columns: set[str], rules: MergeRules
) -> Column:
    old, new = F.col("target"), F.col("batch")
    compare_columns = batch_columns - lowercase_names(
        [*rules.keys, *rules.carried, *rules.ignored]
    )
    fields = [
        column for column in target.schema if column.name.lower() in compare_columns
    ]
    should_update = rows_differ(old, new, fields, rules.nulls_as_defaults)
    if rules.update_if:
        should_update = rules.update_if(should_update)
    return (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED if rules.delete_missing else KEPT)
        .when(should_update, UPDATED)
        .otherwise(UNCHANGED)
    )


def _merged_columns(
    target: DataFrame, batch_columns: set[str], rules: MergeRules
) -> list[Column]:
    """Build expressions for the merged target columns, followed by any missing audit columns."""
    old = F.col("target")
    new = F.col("batch")
    null = F.lit(None)
    is_insert = F.col(ACTION) == INSERTED
    is_update = F.col(ACTION) == UPDATED
    is_upsert = is_insert | is_update
    insert_only = lowercase_names(rules.ignored)
    on_insert = {name.lower(): value for name, value in rules.on_insert.items()}
    on_update = {name.lower(): value for name, value in rules.on_update.items()}
    audit_names = {name.lower(): name for name in [*rules.on_insert, *rules.on_update]}

    def build_audit_column(name: str, current: Column) -> Column:
        insert_value = on_insert.get(name, null)
        update_value = on_update.get(name, current)
        return (
            F.when(is_insert, insert_value)
            .when(is_update, update_value)
            .otherwise(current)
        )

    def merge_column(column: StructField) -> Column:
        name = column.name.lower()
        value = old[column.name]
        if name in audit_names:
            value = build_audit_column(name, value).cast(column.dataType)
        elif name in batch_columns:
            value = F.when(
                is_insert if name in insert_only else is_upsert, new[name]
            ).otherwise(value)
        return value.alias(column.name, metadata=column.metadata or None)

    target_columns = lowercase_names(target.columns)
    new_audit_columns = [
        build_audit_column(key, null).alias(audit_names[key])
        for key in audit_names
        if key not in target_columns
    ]
    return [*map(merge_column, target.schema.toNullable()), *new_audit_columns]
