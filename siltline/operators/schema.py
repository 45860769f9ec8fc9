"""Align DataFrames with a target schema."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siltline.functions.casts import merge_schemas, parse_as, widen
from siltline.functions.names import lowercase_names, quoted_col, require_distinct


@dataclass(frozen=True)
class ColumnSyncResult:
    """A DataFrame aligned with a target schema, and the names of the dropped and added columns."""

    rows: DataFrame
    dropped: list[str]
    added: list[str]


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``, raising if the new names collide."""
    return df.toDF(*require_distinct(map(rename_fn, df.columns)))


def missing_fields(df: DataFrame, schema: Iterable[StructField]) -> list[StructField]:
    """Return the schema fields missing from the DataFrame, ignoring case."""
    existing_columns = lowercase_names(df.columns)
    return [field for field in schema if field.name.lower() not in existing_columns]


def add_missing_columns(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Append any missing schema fields as typed null columns."""
    return df.select("*", *map(_typed_null, missing_fields(df, schema)))


def with_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Lowercase column names and add null string columns for ``names`` not yet in any load."""
    expected_fields = [StructField(name, StringType()) for name in names]
    return add_missing_columns(rename_columns(df, str.lower), expected_fields)


def sync_columns(
    df: DataFrame, target_schema: StructType, audit_columns: Collection[str] = ()
) -> ColumnSyncResult:
    """Drop columns that are not in the target schema and append missing ones as typed nulls.

    Nothing is cast or reordered. Audit columns are not added because the merge populates them.
    """
    target_names = lowercase_names(target_schema.names)
    audit_names = lowercase_names(audit_columns)
    dropped = [name for name in df.columns if name.lower() not in target_names]
    added = [
        field
        for field in missing_fields(df, target_schema)
        if field.name.lower() not in audit_names
    ]
    synced_df = add_missing_columns(df.drop(*dropped), added)
    return ColumnSyncResult(synced_df, dropped, [field.name for field in added])


def cast_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns to the target types, adding missing columns and keeping extra ones.

    Values that cannot be cast become null instead of failing the job.
    """
    target_types = {field.name.lower(): field.dataType for field in target_schema}

    def cast_column(field: StructField) -> Column:
        value = quoted_col(field.name)
        data_type = target_types.get(field.name.lower(), field.dataType)
        if data_type == field.dataType:
            return value
        if isinstance(field.dataType, StringType):
            return parse_as(value, data_type).alias(field.name)
        return value.try_cast(data_type).alias(field.name)

    return add_missing_columns(df.select(*map(cast_column, df.schema)), target_schema)


def widen_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Project the DataFrame onto ``schema``, which must be at least as wide as its own."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def widen_column(field: StructField) -> Column:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            return _typed_null(field)
        return widen(
            quoted_col(source_field.name), source_field.dataType, field.dataType
        ).alias(field.name)

    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*map(widen_column, schema))


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union all sources by column name, filling missing columns with nulls.

    Columns whose types differ between sources are widened to a common type.
    """
    sources = list(sources)
    if not sources:
        raise ValueError("at least one source is needed")
    if len(sources) == 1:
        return sources[0]
    middle = len(sources) // 2
    left = union_sources(sources[:middle])
    right = union_sources(sources[middle:])
    schema = merge_schemas(left.schema, right.schema)
    return widen_to(left, schema).union(widen_to(right, schema))


def _typed_null(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)
