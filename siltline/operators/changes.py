"""Row-level and column-level change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from siltline.functions.names import quoted_col
from siltline.functions.values import any_of


def values_differ(
    old: Column, new: Column, data_type: DataType, nulls_as_defaults: bool = False
) -> Column:
    """Return true if two values differ. Null-safe; NaN equals NaN and array order matters.

    With ``nulls_as_defaults``, a null numeric, string, binary or boolean value equals its type's
    zero value. Use this for sources that treat the two as interchangeable.
    """
    default = _default_value(data_type) if nulls_as_defaults else None
    if default is not None:
        old = F.coalesce(old, default)
        new = F.coalesce(new, default)
    return ~_to_comparable(old, data_type).eqNullSafe(_to_comparable(new, data_type))


def rows_differ(
    old: Column,
    new: Column,
    fields: Sequence[StructField],
    nulls_as_defaults: bool = False,
) -> Column:
    """Return true if two row structs differ in any of the given fields."""
    return any_of(
        values_differ(
            old[field.name], new[field.name], field.dataType, nulls_as_defaults
        )
        for field in fields
    )


def join_states(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two snapshots by key into ``old`` and ``new`` structs. An unmatched side is null."""

    def pack_non_key_columns(df: DataFrame, name: str) -> DataFrame:
        non_key_cols = df.drop(*keys).columns
        return df.select(
            *map(quoted_col, keys), F.struct(*map(quoted_col, non_key_cols)).alias(name)
        )

    return pack_non_key_columns(old_df, "old").join(
        pack_non_key_columns(new_df, "new"), list(keys), how
    )


def compare_states(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return change flags and changed column names for each key present in both snapshots."""
    fields = old_df.drop(*keys).schema.fields
    before, after = F.col("old"), F.col("new")
    changed_names = [
        F.when(
            values_differ(before[field.name], after[field.name], field.dataType),
            field.name,
        )
        for field in fields
    ]
    return join_states(old_df, new_df, keys, "inner").select(
        *map(quoted_col, keys),
        rows_differ(before, after, fields).alias("changed"),
        rows_differ(before, after, fields, nulls_as_defaults=True).alias(
            "changed_with_defaults"
        ),
        F.concat_ws(",", *changed_names).alias("changed_columns"),
    )


def _default_value(data_type: DataType) -> Column | None:
    if isinstance(data_type, (NumericType, BooleanType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.lit("").cast(data_type)
    return None


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays, since Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: _to_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _to_comparable(item, data_type.elementType)
        )
    fields = [
        _to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
