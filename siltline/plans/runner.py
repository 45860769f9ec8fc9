"""Run tasks defined in YAML files. Scheduling is left to an orchestrator."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

import yaml

from siltline import storage
from siltline.bronze.loader import load_bronze
from siltline.bronze.task import BronzeTask
from siltline.extract.job import ExtractTask, extract
from siltline.extract.library import (
    ArchiveTask,
    LibraryTask,
    extract_library_archives,
    fetch_library,
)
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.run_log import COMPLETED, FAILED, RUNNING
from siltline.maintenance.job import MaintenanceReport, MaintenanceTask, maintain
from siltline.plans.settings import Task, parse_task
from siltline.plans.table_tasks import (
    CheckTask,
    MirrorTask,
    ReportTask,
    run_checks,
    run_mirror,
    run_reports,
)
from siltline.plans.transformation import TransformationTask, run_transformation
from siltline.session import run_concurrently
from siltline.streaming.job import StreamTask, run_stream

DISABLED = "Disabled"

_JOBS = {
    ArchiveTask: extract_library_archives,
    BronzeTask: load_bronze,
    CheckTask: run_checks,
    ExtractTask: extract,
    LibraryTask: fetch_library,
    MaintenanceTask: maintain,
    MirrorTask: run_mirror,
    ReportTask: run_reports,
    StreamTask: run_stream,
    TransformationTask: run_transformation,
}


@dataclass(frozen=True)
class TaskRun:
    """The outcome of a task run. ``task`` is None if it was disabled or had invalid settings."""

    task_path: str
    status: str
    task: Task | None = None
    result: Any = None
    error: str | None = None


def run_task(lake: Lakehouse, task_path: str, clock: datetime) -> TaskRun:
    """Validate and run one task file. Failures are logged and returned instead of raised."""
    try:
        with storage.open_file(lake.path(task_path)) as file:
            settings = yaml.safe_load(file.read()) or {}
        if settings.get("enabled") is not True:
            return TaskRun(task_path, DISABLED)
        task = parse_task(task_path, settings)
    except Exception as error:
        lake.run_log.write(task_path, clock, RUNNING)
        lake.run_log.write(task_path, clock, FAILED, str(error))
        return TaskRun(task_path, FAILED, error=str(error))
    try:
        result = _JOBS[type(task)](lake, task, clock)
    except Exception as error:
        return TaskRun(task_path, FAILED, task, error=str(error))
    if isinstance(result, MaintenanceReport) and result.errors():
        return TaskRun(task_path, FAILED, task, result, "\n".join(result.errors()))
    return TaskRun(task_path, COMPLETED, task, result)


def run_folder(lake: Lakehouse, folder: str, clock: datetime) -> list[TaskRun]:
    """Run a folder's task files concurrently (non-recursive). A failure does not stop other tasks.

    The tasks must not depend on each other or write to the same table.
    """
    entries = storage.list_folder(lake.path(folder))
    file_names = sorted(
        info.base_name for _, info in entries if info.extension in ("yml", "yaml")
    )
    jobs = [
        partial(run_task, lake, f"{folder.rstrip('/')}/{name}", clock)
        for name in file_names
    ]
    return run_concurrently(lake.spark, jobs)
