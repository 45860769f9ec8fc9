"""Preview sample rows from every table in a layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import ROW_ID
from siltline.session import create_local_df

_PREVIEW_SCHEMA = f"table_name string, row_no int, {ROW_ID} string, row_json string"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def preview_layer(lake: Lakehouse, layer: str, rows_per_table: int = 20) -> DataFrame:
    """Return sample rows from each table in a layer as JSON, with the row ID where available.

    Rows are collected eagerly: ``take`` stops scanning as soon as it has enough rows, whereas a
    limit inside a larger query plan would open every file.
    """
    preview_rows = []
    for name in lake.table_names(layer):
        df = lake.table(f"{layer}.{name}").read()
        row_id = F.col(ROW_ID) if ROW_ID in df.columns else F.lit(None)
        sample_rows = df.select(
            row_id, F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS)
        ).take(rows_per_table)
        preview_rows += [
            (name, row_number, *row) for row_number, row in enumerate(sample_rows, 1)
        ]
    return create_local_df(lake.spark, preview_rows, _PREVIEW_SCHEMA)
