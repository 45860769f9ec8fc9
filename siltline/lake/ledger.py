"""Ledger that tracks which landed files have been processed or quarantined.

Files are never moved from the landing folder. Each is identified by its path, size and modification
time, so a file redelivered under the same name is treated as new.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.times import time_literal
from siltline.lake.tables import Table, in_segments, collect_segments
from siltline.operators.schema import widen_to

PROCESSED = "processed"
QUARANTINED = "set_aside"

DELIVERY_KEY = ["path", "size_bytes", "modified_ns"]
LEDGER_SCHEMA = (
    "table_name string, folder string, path string, size_bytes bigint, modified_ns bigint, "
    "file_name string, state string, run_time timestamp_ntz, processed_path string, "
    "columns array<string>, row_count bigint, error string"
)


def get_processed_folder(landing_folder: str) -> str:
    """Return the ``processed`` folder that corresponds to a landing folder."""
    folder = landing_folder.replace("unprocessed", "processed").replace(
        "Unprocessed", "Processed"
    )
    return folder if folder != landing_folder else f"{landing_folder}/processed"


class FileLedger:
    """Tracks processed and quarantined files, with one segment per target table."""

    def __init__(self, table: Table) -> None:
        self.table = table
        self.schema = StructType.fromDDL(LEDGER_SCHEMA)
        table.create(self.schema, segmented=True)

    def entries(self, state: str = PROCESSED) -> DataFrame:
        """Return the ledger entries in the given state."""
        return self.table.read().where(F.col("state") == state)

    def unprocessed(self, table_name: str, files_df: DataFrame) -> DataFrame:
        """Return the given files that have been neither loaded into the table nor quarantined."""
        ledger_df = self.table.read_owned(table_name).where(
            F.col("table_name") == table_name
        )
        return files_df.join(ledger_df, DELIVERY_KEY, "left_anti")

    def mark_processed(
        self, table_name: str, folder: str, files_df: DataFrame, run_time: datetime
    ) -> None:
        """Record loaded files as processed, with a ``processed_path`` based on the run date."""
        day_folder = F.lit(f"{get_processed_folder(folder)}/{run_time:%Y/%m/%d}/")
        processed_df = files_df.withColumn(
            "processed_path", F.concat(day_folder, "file_name")
        )
        self._record(table_name, folder, processed_df, PROCESSED, run_time)

    def set_aside(
        self, table_name: str, folder: str, files_df: DataFrame, run_time: datetime
    ) -> None:
        """Quarantine files so that later loads skip them. A corrected file is picked up again."""
        self._record(
            table_name, folder, files_df.hint("rebalance"), QUARANTINED, run_time
        )

    def record_outcomes(
        self, table_name: str, folder: str, files_df: DataFrame, run_time: datetime
    ) -> None:
        """Record files with no processed path, such as archives. Quarantine any with an error."""
        state = F.when(F.col("error").isNull(), PROCESSED).otherwise(QUARANTINED)
        self._record(table_name, folder, files_df.hint("rebalance"), state, run_time)

    def reopen(self, condition: Column) -> None:
        """Delete the matching entries so that the next load reprocesses their files."""
        ledger_df = self.table.read_with_segments()
        affected_segments = collect_segments(ledger_df.where(condition))
        retained_df = ledger_df.where(
            in_segments(affected_segments) & ~condition.eqNullSafe(True)
        )
        self.table.append(retained_df, replacing=affected_segments)

    def _record(
        self,
        table_name: str,
        folder: str,
        files_df: DataFrame,
        state: str | Column,
        run_time: datetime,
    ) -> None:
        entries_df = files_df.withColumns(
            {
                "table_name": F.lit(table_name),
                "folder": F.lit(folder),
                "state": F.lit(state),
                "run_time": time_literal(run_time),
            }
        )
        self.table.append_owned(table_name, widen_to(entries_df, self.schema))
