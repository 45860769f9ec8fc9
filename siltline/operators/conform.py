"""Conform raw tables to the schema conventions of the transformed layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import snake_case
from siltline.lineage import LINEAGE_COLUMNS, RAW_ROW_ID, ROW_ID, ROW_ORDER, SUBFOLDER
from siltline.operators.schema import rename_columns, union_sources

PRODUCT_COLUMN = "healthcare_product_name"

# Substring that identifies the validity-period columns of system-versioned source tables.
_TEMPORAL = "Temporal"
# File date column present when the source is itself an export of a raw table.
_REEXPORTED_FILE_DATE = "raw_raw_fileloaddate"


def product_from_table_name(table_name: Column) -> Column:
    """Extract the product from a raw table name: the prefix before the first underscore."""
    return F.substring_index(table_name, "_", 1)


def conform(
    raw_df: DataFrame,
    renames: Mapping[str, str] | None = None,
    drop_temporal: bool = True,
) -> DataFrame:
    """Drop lineage and temporal columns, and rename the rest to snake case.

    The row ID is kept as ``raw_table_id``. ``renames`` applies to the snake-case names; entries for
    missing columns are ignored, so sources with different schemas can share one mapping.
    """
    renames = {ROW_ID: RAW_ROW_ID, **(renames or {})}
    lineage_cols = [name for name in LINEAGE_COLUMNS if name != ROW_ID]
    pruned_df = raw_df.drop(*lineage_cols, ROW_ORDER, SUBFOLDER, _REEXPORTED_FILE_DATE)
    if drop_temporal:
        pruned_df = pruned_df.drop(
            *(name for name in pruned_df.columns if _TEMPORAL in name)
        )
    return rename_columns(
        rename_columns(pruned_df, snake_case), lambda name: renames.get(name, name)
    )


def conform_products(
    raw_tables: Mapping[str, DataFrame],
    renames: Mapping[str, str] | None = None,
    drop_temporal: bool = True,
) -> DataFrame:
    """Conform each product's table, add the product column and union the results by name."""
    return union_sources(
        conform(raw_df, renames, drop_temporal).withColumn(
            PRODUCT_COLUMN, product_from_table_name(F.lit(name))
        )
        for name, raw_df in raw_tables.items()
    )
