"""Log of task runs and their statuses."""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import storage
from siltline.operators.ranking import keep_latest
from siltline.session import create_local_df

log = logging.getLogger(__name__)

RUNNING = "Running"
COMPLETED = "Completed"
FAILED = "Failed"
NEVER_RUN = "None"

RUN_LOG_SCHEMA = (
    "log_name string, task_path string, created_at timestamp_ntz, run_date timestamp_ntz, "
    "run_status string, error_message string"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_latest_status(tasks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join each task to its latest log entry by exact path. Tasks never run get status ``None``."""
    latest_df = keep_latest(runs_df, ["task_path"], ["created_at", "log_name"])
    never_run = F.col("log_name").isNull()
    return tasks_df.join(latest_df, "task_path", "left").select(
        *tasks_df.columns,
        "log_name",
        F.when(never_run, NEVER_RUN).otherwise(F.col("run_status")).alias("run_status"),
        "run_date",
        "error_message",
    )


class RunLog:
    """Task run log, stored as one small JSON file per entry.

    Entries are written from the driver, so failures are recorded even if no executor is available.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @contextmanager
    def run(self, task_path: str, run_date: datetime) -> Iterator[None]:
        """Log ``Running`` on entry, then ``Completed`` on success or ``Failed`` with the error."""
        self.write(task_path, run_date, RUNNING)
        try:
            yield
        except Exception as error:
            self.write(task_path, run_date, FAILED, str(error))
            raise
        self.write(task_path, run_date, COMPLETED)

    def write(
        self, task_path: str, run_date: datetime, status: str, error: str | None = None
    ) -> None:
        """Write one log entry."""
        file_name = f"{time.time_ns()}-{uuid.uuid4().hex}.json"
        entry = {
            "log_name": file_name,
            "task_path": task_path,
            "created_at": utc_now().isoformat(),
            "run_date": run_date.isoformat(),
            "run_status": status,
            "error_message": error,
        }
        with storage.create_file(f"{self._day_folder(run_date)}/{file_name}") as stream:
            stream.write(json.dumps(entry).encode())
        log.log(
            logging.ERROR if error else logging.INFO,
            "%s: %s",
            task_path,
            error or status,
        )

    def read(self, run_date: datetime | None = None) -> DataFrame:
        """Return all log entries, or only those for the given run date."""
        folder = self._day_folder(run_date) if run_date else self.folder
        if not storage.exists(folder):
            return create_local_df(self.spark, [], RUN_LOG_SCHEMA)
        return self.spark.read.json(folder, RUN_LOG_SCHEMA, recursiveFileLookup=True)

    def _day_folder(self, run_date: datetime) -> str:
        return f"{self.folder}/{run_date:%Y-%m-%d}"
