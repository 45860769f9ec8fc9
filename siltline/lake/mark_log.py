"""Append-only log of the high watermarks that incremental extracts resume from.

Watermarks are stored as strings because one log serves columns of all types. They are always
compared in their column's data type rather than lexicographically, so 10 is greater than 9.
"""

import threading
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from siltline import storage
from siltline.functions.casts import parse_as
from siltline.functions.times import (
    TIMESTAMP,
    format_time,
    parse_logged_time,
    time_literal,
)
from siltline.functions.values import all_of
from siltline.lake.tables import Table
from siltline.operators.ranking import number_rows
from siltline.operators.schema import widen_to
from siltline.session import create_local_df, materialize

DATETIME = "datetime"
WATERMARK_KEY = ("source_system", "object_name", "incremental_column")
WATERMARK_LOG_SCHEMA = (
    "log_pk bigint, source_system string, incremental_column string, object_name string, "
    "file_name string, incremental_value string, ingestion_dtc timestamp_ntz"
)


@dataclass(frozen=True)
class WatermarkColumn:
    """A source column whose increasing values identify new records.

    ``data_type`` is ``datetime`` for dates and timestamps, or otherwise a Spark SQL type name.
    """

    source_system: str
    object_name: str
    incremental_column: str
    data_type: str = DATETIME

    def parse(self, text: Column) -> Column:
        """Parse a logged watermark string, returning null if it is invalid."""
        if self.data_type == DATETIME:
            return parse_logged_time(text)
        return parse_as(text, DataType.fromDDL(self.data_type))

    def typed(self, value: Column) -> Column:
        """Cast a source value to the watermark's data type. Invalid timestamps become null."""
        if self.data_type == DATETIME:
            return value.try_cast(TIMESTAMP)
        return value.cast(self.data_type)

    def greatest(self, value: Column) -> Column:
        """Aggregate to the maximum value as a watermark string, or null if there are no values."""
        max_value = F.max(self.typed(value))
        return (
            format_time(max_value)
            if self.data_type == DATETIME
            else max_value.cast("string")
        )

    @property
    def owner(self) -> str:
        """The source object's identifier, used to store its entries in one segment."""
        return f"{self.source_system}/{self.object_name}"

    def key(self) -> dict[str, Column]:
        """Return the key literals that identify this column's log entries."""
        return {
            name: F.lit(value)
            for name, value in asdict(self).items()
            if name in WATERMARK_KEY
        }


@dataclass(frozen=True)
class WatermarkState:
    """A column's high watermark, its latest logged file, and whether a given file is logged."""

    mark: str | None
    latest_landing: str
    is_logged: bool


def get_current_watermarks(entries_df: DataFrame, is_timestamp: Column) -> DataFrame:
    """Return the highest valid watermark for each logged column, or ``''`` if it has none.

    ``is_timestamp`` distinguishes timestamp entries from integer entries.
    """
    raw_value = F.col("incremental_value")
    parsed_df = entries_df.select(
        *WATERMARK_KEY,
        F.when(is_timestamp, parse_logged_time(raw_value)).alias("time"),
        F.when(~is_timestamp, parse_as(raw_value, LongType())).alias("number"),
    )
    watermark = F.coalesce(
        format_time(F.max("time")), F.max("number").cast("string"), F.lit("")
    )
    return parsed_df.groupBy(*WATERMARK_KEY).agg(
        watermark.alias("mark"),
        (F.count("time") + F.count("number")).alias("valid_marks"),
    )


class WatermarkLog:
    """Persistent watermark log, with one segment per source object.

    The last allocated ID is stored in a sidecar file, so appending an entry does not scan the log.
    An interrupted job can therefore leave a gap in the ID sequence.
    """

    # Serialises ID allocation across concurrent extracts in the same application.
    _numbering = threading.Lock()

    def __init__(self, table: Table) -> None:
        self.table = table
        self._counter = f"{table.folder}.last_log_pk"
        table.create(StructType.fromDDL(WATERMARK_LOG_SCHEMA), segmented=True)

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self.table.read()

    def entries_of(self, column: WatermarkColumn) -> DataFrame:
        """Return the log entries for one watermark column."""
        matches_key = all_of(
            F.col(name) == value for name, value in column.key().items()
        )
        return self.table.read_owned(column.owner).where(matches_key)

    def adopt(self, entries_df: DataFrame) -> None:
        """Import entries from another log, preserving their IDs."""
        with self._numbering:
            self.table.append(entries_df.select(self.read().columns))
            self._note_last_identity(self._greatest_identity())

    def position(self, column: WatermarkColumn, file_name: str) -> WatermarkState:
        """Return the column's watermark state, including whether ``file_name`` is logged."""
        watermark = column.greatest(column.parse(F.col("incremental_value")))
        latest_landing = F.coalesce(F.max("file_name"), F.lit(""))
        is_logged = F.count_if(F.col("file_name") == file_name) > 0
        return WatermarkState(
            *self.entries_of(column).agg(watermark, latest_landing, is_logged).first()
        )

    def append(
        self,
        column: WatermarkColumn,
        file_name: str,
        watermark: str,
        run_time: datetime,
    ) -> None:
        """Log the watermark for one landed file."""
        ddl = "place bigint, file_name string, incremental_value string"
        self._append(
            column,
            create_local_df(self.table.spark, [(1, file_name, watermark)], ddl),
            1,
            run_time,
        )

    def append_per_file(
        self, column: WatermarkColumn, landed_df: DataFrame, run_time: datetime
    ) -> None:
        """Log the maximum ``value`` for each ``file_name``, skipping files that have none."""
        watermarks_df = materialize(
            landed_df.groupBy("file_name")
            .agg(column.greatest(F.col("value")).alias("incremental_value"))
            .dropna()
        )
        self._append(
            column,
            number_rows(watermarks_df, [], ["file_name"], "place"),
            watermarks_df.count(),
            run_time,
        )

    def _append(
        self,
        column: WatermarkColumn,
        watermarks_df: DataFrame,
        count: int,
        run_time: datetime,
    ) -> None:
        log_pk = F.col("place") + self._reserve_identities(count)
        metadata_cols = {
            "log_pk": log_pk,
            "ingestion_dtc": time_literal(run_time),
            **column.key(),
        }
        entries_df = widen_to(
            watermarks_df.withColumns(metadata_cols), self.read().schema
        )
        self.table.append_owned(column.owner, entries_df)

    def _reserve_identities(self, count: int) -> int:
        """Reserve ``count`` consecutive IDs and return the ID just before that range."""
        with self._numbering:
            if storage.exists(self._counter):
                with storage.open_file(self._counter) as counter_file:
                    last_id = int(counter_file.read())
            else:
                last_id = self._greatest_identity()
            self._note_last_identity(last_id + count)
        return last_id

    def _greatest_identity(self) -> int:
        return self.read().agg(F.max("log_pk")).first()[0] or 0

    def _note_last_identity(self, last_id: int) -> None:
        with storage.create_file(self._counter) as counter_file:
            counter_file.write(str(last_id).encode())
