"""Tasks that operate only on lakehouse tables: mirrors, reports and row count checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from siltline.functions.file_names import register_sql_functions
from siltline.lake.lakehouse import Lakehouse, split_table_name
from siltline.lake.merging import MergeCounts
from siltline.operators.snapshots import latest_snapshot
from siltline.operators.sql import run_sql
from siltline.quality.reconcile import CountCheck, require_reconciled
from siltline.transform.mirror import MirrorSpec, mirror_products, mirror_raw_table


@dataclass(frozen=True)
class MirrorTask:
    """Mirror one raw table, or several per-product tables, into a transformed table.

    ``latest_only`` reads only each source's latest snapshot, which is required for sources that
    accumulate full extracts.
    """

    task_path: str
    sources: Sequence[str]
    mirror: MirrorSpec
    by_product: bool = False
    latest_only: bool = False

    def __post_init__(self) -> None:
        if len(self.sources) != 1 and not self.by_product:
            raise ValueError("a mirror has one source, unless it is kept by product")


@dataclass(frozen=True)
class TableQuery:
    """A SQL query for a target table. The query references ``inputs`` without the layer prefix."""

    table_name: str
    query: str
    inputs: Sequence[str] = ()

    def run(self, lake: Lakehouse) -> DataFrame:
        """Run the query against its input tables and return the result."""
        register_sql_functions(lake.spark)
        tables = {
            split_table_name(name)[1]: lake.table(name).read() for name in self.inputs
        }
        return run_sql(lake.spark, self.query, tables)


@dataclass(frozen=True)
class ReportTask:
    """Overwrite each table with its query result, in order. Later reports may read earlier ones."""

    task_path: str
    reports: Sequence[TableQuery]


@dataclass(frozen=True)
class CheckTask:
    """Fail unless each table's row count matches that of its query."""

    task_path: str
    checks: Sequence[TableQuery]


def run_mirror(lake: Lakehouse, task: MirrorTask, clock: datetime) -> MergeCounts:
    """Sync the task's mirror table with its sources."""
    with lake.run_log.run(task.task_path, clock):
        source_dfs = {
            split_table_name(name)[1]: lake.table(name).read() for name in task.sources
        }
        if task.latest_only:
            source_dfs = {name: latest_snapshot(df) for name, df in source_dfs.items()}
        if task.by_product:
            return mirror_products(lake, task.mirror, source_dfs, clock)
        return mirror_raw_table(lake, task.mirror, *source_dfs.values(), clock)


def run_reports(lake: Lakehouse, task: ReportTask, clock: datetime) -> None:
    """Rebuild the task's reports."""
    with lake.run_log.run(task.task_path, clock):
        for report in task.reports:
            lake.table(report.table_name).replace(report.run(lake))


def run_checks(lake: Lakehouse, task: CheckTask, clock: datetime) -> None:
    """Run the task's row count checks and raise on any mismatch."""
    with lake.run_log.run(task.task_path, clock):
        checks = [
            CountCheck(check.table_name, check.run(lake)) for check in task.checks
        ]
        require_reconciled(lake, checks)
