"""Pivot long-format (entity, label, value) rows to wide format, with one column per label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col

MAX_LABELS_SETTING = "spark.sql.pivotMaxValues"


def discover_labels(df: DataFrame, label: Column) -> list[str]:
    """Return the sorted distinct non-null labels, raising if they exceed Spark's pivot limit."""
    limit = int(df.sparkSession.conf.get(MAX_LABELS_SETTING))
    label_rows = (
        df.select(label.alias("label")).dropna().distinct().limit(limit + 1).collect()
    )
    if len(label_rows) > limit:
        raise ValueError(
            f"more than {limit} labels each need a column; see {MAX_LABELS_SETTING}"
        )
    return sorted(row.label for row in label_rows)


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    value_column: str,
    latest_by: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, taking each label's latest value according to ``latest_by``.

    ``columns`` maps labels to output column names. The latest row is used even if its value is
    null, and a key with only unmapped labels still appears in the output.
    """
    latest = F.max(
        F.struct(
            quoted_col(latest_by).alias("version"),
            quoted_col(value_column).alias("value"),
        )
    )
    wide_df = _pivot(df, keys, label, latest, columns)
    return wide_df.withColumns(
        {name: quoted_col(name)["value"] for name in columns.values()}
    )


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    value_column: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with each label's maximum value, named according to ``columns``."""
    return _pivot(df, keys, label, F.max(quoted_col(value_column)), columns)


def _pivot(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    agg_expr: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    if not columns:
        return df.select(*map(quoted_col, keys)).distinct()
    grouped = df.withColumn("_label", label).groupBy(*map(quoted_col, keys))
    return (
        grouped.pivot("_label", list(columns))
        .agg(agg_expr)
        .toDF(*keys, *columns.values())
    )
