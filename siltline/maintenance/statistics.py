"""Column statistics for Spark's cost-based optimiser and for data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from siltline.functions.names import quoted_col, quote_identifier
from siltline.functions.times import format_time
from siltline.lake.tables import Table
from siltline.operators.aggregates import (
    distinct_estimate,
    distinct_sketch,
    preaggregate_by_bucket,
)

_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)


def analyze(table: Table) -> None:
    """Compute and store a table's size, row count and statistics for all non-nested columns."""
    schema = table.read().schema
    columns = [
        quote_identifier(field.name)
        for field in schema
        if not isinstance(field.dataType, _NESTED_TYPES)
    ]
    columns_clause = f"FOR COLUMNS {', '.join(columns)}" if columns else ""
    table.spark.sql(f"ANALYZE TABLE {table.name} COMPUTE STATISTICS {columns_clause}")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null count, min/max, max length and estimated distinct count.

    The table is scanned once. Nested values are profiled as JSON strings.
    """
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    flat_df = df.withColumns(
        {name: F.to_json(quoted_col(name)) for name in nested_cols}
    )
    partial_stats = preaggregate_by_bucket(
        flat_df, [], *map(_partial_column_stats, flat_df.schema)
    )
    profiles = partial_stats.agg(
        F.array(*map(_merge_column_stats, flat_df.schema)).alias("columns")
    )
    return profiles.select(F.inline("columns"))


def _partial_column_stats(field: StructField) -> Column:
    value = quoted_col(field.name)
    has_length = isinstance(field.dataType, (StringType, BinaryType))
    return F.struct(
        F.count("*").alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        (F.max(F.length(value)) if has_length else F.lit(None).cast("int")).alias(
            "longest"
        ),
        distinct_sketch(value).alias("sketch"),
    ).alias(field.name)


def _merge_column_stats(field: StructField) -> Column:
    partial_stats = quoted_col(field.name)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.coalesce(F.sum(partial_stats["rows"]), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(partial_stats["nulls"]), F.lit(0)).alias("null_count"),
        _as_text(F.min(partial_stats["least"]), field.dataType).alias("min_value"),
        _as_text(F.max(partial_stats["greatest"]), field.dataType).alias("max_value"),
        F.max(partial_stats["longest"]).alias("max_length"),
        distinct_estimate(partial_stats["sketch"]).alias("distinct_estimate"),
    )


def _as_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return format_time(value)
    return F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")
