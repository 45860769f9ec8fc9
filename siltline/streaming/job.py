"""Streaming load task. Each run processes the files that arrived since the previous run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import StructType

from siltline.lake.lakehouse import Lakehouse
from siltline.streaming.loads import (
    LandingStream,
    stream_json_lines,
    stream_row_versions,
)


@dataclass(frozen=True)
class StreamTask:
    """A task that appends JSON Lines, or upserts Parquet rows given ``keys`` and ``version``."""

    task_path: str
    landing: LandingStream
    schema: str
    keys: Sequence[str] = ()
    version: str | None = None

    def __post_init__(self) -> None:
        if bool(self.keys) != bool(self.version):
            raise ValueError(
                "a merging stream needs both key columns and a version column"
            )


def run_stream(lake: Lakehouse, task: StreamTask, clock: datetime) -> None:
    """Load new files from the task's landing folder into its table."""
    with lake.run_log.run(task.task_path, clock):
        if task.keys:
            schema = StructType.fromDDL(task.schema)
            stream_row_versions(lake, task.landing, schema, task.keys, task.version)
        else:
            stream_json_lines(lake, task.landing, task.schema, clock)
