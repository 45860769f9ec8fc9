"""Table maintenance job. A failure on one table does not block the others."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from siltline.lake.lakehouse import Lakehouse
from siltline.lake.run_log import COMPLETED, FAILED, RUNNING
from siltline.lake.tables import Table
from siltline.maintenance.layout import cluster_table, compact
from siltline.maintenance.statistics import analyze
from siltline.session import run_concurrently

log = logging.getLogger(__name__)

SKIPPED = "Skipped"


@dataclass(frozen=True)
class TableMaintenanceSpec:
    """Maintenance actions to run on one table. Clustering also compacts the table."""

    table_name: str
    statistics: bool = False
    cluster_by: Sequence[str] = ()
    compact: bool = False
    cache: bool = False


@dataclass(frozen=True)
class MaintenanceTask:
    """The tables to maintain."""

    task_path: str
    tables: Sequence[TableMaintenanceSpec]


@dataclass(frozen=True)
class ActionResult:
    """An action's status (``Skipped``, ``Completed`` or ``Failed``) and error message, if any."""

    status: str
    error: str | None = None


@dataclass(frozen=True)
class MaintenanceReport:
    """Results by table and action, and the tables that the serving session should cache."""

    outcomes: dict[str, dict[str, ActionResult]]
    to_cache: list[str]

    def errors(self) -> list[str]:
        """Return one error message per failed action."""
        return [
            f"{action} of {table_name}: {result.error}"
            for table_name, action_results in self.outcomes.items()
            for action, result in action_results.items()
            if result.status == FAILED
        ]


def maintain(
    lake: Lakehouse, task: MaintenanceTask, clock: datetime
) -> MaintenanceReport:
    """Maintain all listed tables. The run is logged as failed if any action failed."""
    lake.run_log.write(task.task_path, clock, RUNNING)
    results = run_concurrently(
        lake.spark, [partial(_maintain_table, lake, spec) for spec in task.tables]
    )
    report = MaintenanceReport(
        {
            spec.table_name: action_results
            for spec, action_results in zip(task.tables, results)
        },
        [spec.table_name for spec in task.tables if spec.cache],
    )
    errors = "\n".join(report.errors()) or None
    lake.run_log.write(task.task_path, clock, FAILED if errors else COMPLETED, errors)
    return report


def warm_cache(lake: Lakehouse, table_names: Sequence[str]) -> dict[str, ActionResult]:
    """Eagerly cache tables in this session. Tables that are already cached remain cached."""

    def cache_table(table: Table) -> None:
        table.spark.sql(f"CACHE TABLE {table.name}")

    jobs = [partial(_run_action, lake, name, cache_table) for name in table_names]
    return dict(zip(table_names, run_concurrently(lake.spark, jobs)))


def _maintain_table(
    lake: Lakehouse, spec: TableMaintenanceSpec
) -> dict[str, ActionResult]:
    # Compute statistics last because rewriting the table resets them.
    actions = {
        "clustering": (
            spec.cluster_by,
            partial(cluster_table, columns=spec.cluster_by),
        ),
        "compaction": (spec.compact and not spec.cluster_by, compact),
        "statistics": (spec.statistics, analyze),
    }
    return {
        name: (
            _run_action(lake, spec.table_name, action)
            if enabled
            else ActionResult(SKIPPED)
        )
        for name, (enabled, action) in actions.items()
    }


def _run_action(
    lake: Lakehouse, table_name: str, action: Callable[[Table], None]
) -> ActionResult:
    try:
        table = lake.table(table_name)
        if not table.exists():
            raise LookupError("no such table")
        action(table)
    except Exception as error:
        log.warning("%s: %s", table_name, error)
        return ActionResult(FAILED, str(error))
    return ActionResult(COMPLETED)
