"""Lineage columns that record the source of a row and when it last changed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.file_names import extract_file_date
from siltline.functions.names import quoted_col
from siltline.functions.times import time_literal
from siltline.functions.values import row_uuid

ROW_ID = "raw_pk"
FILE_NAME = "raw_filename"
FILE_DATE = "raw_fileloaddate"
INGESTED_AT = "raw_ingestiondtc"
UPDATED_AT = "raw_updatedtc"
CHANGE_STATUS = "raw_changestatus"
LINEAGE_COLUMNS = (ROW_ID, FILE_NAME, FILE_DATE, INGESTED_AT, UPDATED_AT, CHANGE_STATUS)

# Row order within a source file. Only stored when a task requests it.
ROW_ORDER = "raw_roworder"

# Folder path relative to the landing folder, with a trailing slash. Distinguishes files with the
# same name. Only stored by recursive loads.
SUBFOLDER = "raw_subfolder"

# Foreign key that downstream layers use to reference a bronze row.
RAW_ROW_ID = "raw_table_id"

STATUS_INSERTED = "I"
STATUS_UPDATED = "U"


def file_lineage(file_name: Column) -> dict[str, Column]:
    """Derive lineage columns from a file name. Compute them per file, then join to the rows."""
    return {FILE_NAME: file_name, FILE_DATE: extract_file_date(file_name)}


def add_row_lineage(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add row-level lineage to new rows that already have the :func:`file_lineage` columns."""
    lineage_df = df.withColumns(
        {
            ROW_ID: row_uuid(),
            INGESTED_AT: time_literal(ingested_at),
            UPDATED_AT: time_literal(None),
            CHANGE_STATUS: F.lit(STATUS_INSERTED),
        }
    )
    data_columns = [
        quoted_col(name) for name in df.columns if name not in LINEAGE_COLUMNS
    ]
    return lineage_df.select(*data_columns, *LINEAGE_COLUMNS)
