"""Schema drift reporting for bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.file_names import extract_file_date
from siltline.functions.names import quoted_col
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import LINEAGE_COLUMNS, ROW_ORDER
from siltline.session import create_local_df

_COLUMN_LINEAGE_SCHEMA = "column_name string, column_no int, first_file string, file_count bigint, null_rows bigint"


def get_column_lineage(lake: Lakehouse, table_name: str) -> DataFrame:
    """Return each source column's position, originating file, file count and null count.

    File statistics come from the headers recorded in the ledger, so they include zero-row files.
    """
    table = lake.table(table_name)
    if not table.exists():
        return create_local_df(lake.spark, [], _COLUMN_LINEAGE_SCHEMA)
    df = table.read().drop(*LINEAGE_COLUMNS, ROW_ORDER)
    stats_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count_if(quoted_col(name).isNull()).alias("null_rows"),
        )
        for position, name in enumerate(df.columns, 1)
    ]
    column_stats_df = df.agg(F.array(stats_exprs).alias("columns")).select(
        F.inline("columns")
    )

    name = F.col("file_name")
    file_stats_df = (
        lake.ledger.entries()
        .where(F.col("table_name") == table_name)
        .select(name, "run_time", F.explode("columns").alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.min_by(name, F.struct("run_time", extract_file_date(name), name)).alias(
                "first_file"
            ),
            F.count("*").alias("file_count"),
        )
    )
    return column_stats_df.join(file_stats_df, "column_name", "left").select(
        "column_name", "column_no", "first_file", "file_count", "null_rows"
    )
