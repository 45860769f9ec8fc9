"""Bronze snapshot history tables, which retain the rows of every ingested file."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from siltline.lake.tables import Table, in_segments, collect_segments
from siltline.lineage import add_row_lineage
from siltline.operators.schema import widen_to


def replace_files(
    table: Table, df: DataFrame, is_redelivered: Column, run_time: datetime
) -> DataFrame:
    """Append rows with lineage columns, replacing existing rows that match ``is_redelivered``.

    New files only append segments. Reloading a file rewrites just the segments that contain it,
    without a shuffle; other rows in those segments keep their lineage.

    Returns the rows that were written.
    """
    output_df = add_row_lineage(df, run_time)
    is_new_table = not table.exists()
    output_df = widen_to(output_df, table.evolve(output_df.schema))
    existing_df = table.read_with_segments()
    affected_segments = (
        [] if is_new_table else collect_segments(existing_df.where(is_redelivered))
    )
    if affected_segments:
        retained_df = existing_df.where(
            in_segments(affected_segments) & ~is_redelivered
        )
        output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
    return table.append(output_df, replacing=affected_segments)
