"""Idempotent table sinks for streaming queries.

Spark replays a micro-batch if the query stopped before committing it to the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from siltline.lake.lakehouse import Lakehouse
from siltline.lake.tables import Table
from siltline.operators.schema import widen_to


def run_available_now(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all data available since the named stream's last checkpoint, then stop.

    ``write_batch`` receives each micro-batch with a unique label that is stable across replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{query_id}_{batch_id}")

    (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"control/streams/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )


def append_idempotent(table: Table, df: DataFrame, label: str) -> None:
    """Append a micro-batch, replacing any rows written by a previous attempt at the same batch.

    Attempts are identified by segment name, so resume a stopped stream before compacting its table.
    """
    df = widen_to(df, table.evolve(df.schema))
    previous_segments = [
        segment for segment in table.segments() if segment.startswith(f"{label}-")
    ]
    table.append(df, replacing=previous_segments, label=label)
