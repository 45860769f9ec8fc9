"""Row-count reconciliation between layers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col
from siltline.functions.values import contains_any, all_not_null, is_present
from siltline.lake.lakehouse import Lakehouse, split_table_name
from siltline.operators.schema import union_sources
from siltline.operators.snapshots import latest_snapshot
from siltline.session import create_local_df

PASS = "Pass"
FAIL = "Fail"


class ReconciliationError(AssertionError):
    """Raised when a table's row count differs from the count expected from its source."""


@dataclass(frozen=True)
class CountCheck:
    """A check that the stored table ``layer.table`` has the same row count as ``expected``."""

    table_name: str
    expected: DataFrame


def matches_latest_snapshot(table_name: str, snapshots: DataFrame) -> CountCheck:
    """Expect the same row count as the source's latest snapshot."""
    return CountCheck(table_name, latest_snapshot(snapshots))


def matches_distinct_keys(
    table_name: str, source: DataFrame, keys: Sequence[str]
) -> CountCheck:
    """Expect one row per distinct source key, excluding keys that contain a null."""
    non_null_df = source.where(all_not_null(keys))
    return CountCheck(table_name, non_null_df.select(*map(quoted_col, keys)).distinct())


def matches_valid_values(table_name: str, source: DataFrame, column: str) -> CountCheck:
    """Expect one row per distinct value of ``column``, excluding null and ``nan``."""
    return matches_distinct_keys(
        table_name, source.where(is_present(quoted_col(column))), [column]
    )


def matches_filtered_keys(
    table_name: str,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    terms: Sequence[str],
) -> CountCheck:
    """Expect one row per distinct key among rows where ``column`` contains any of ``terms``."""
    return matches_distinct_keys(
        table_name, source.where(contains_any(quoted_col(column), terms)), keys
    )


def reconcile(lake: Lakehouse, checks: Sequence[CountCheck]) -> DataFrame:
    """Return one row per check with its ``check_no``, both counts and ``Pass`` or ``Fail``.

    All counts run in parallel in a single Spark query. A missing table has a null count and fails
    only its own check.
    """
    counts = []
    for check_no, check in enumerate(checks, 1):
        table = lake.table(check.table_name)
        counts.append(_count(check.expected, check_no, "expected_count"))
        if table.exists():
            counts.append(_count(table.read(), check_no, "actual_count"))
    checks_df = create_local_df(
        lake.spark,
        [
            (n, *split_table_name(check.table_name), None, None)
            for n, check in enumerate(checks, 1)
        ],
        "check_no int, layer string, table_name string, actual_count bigint, expected_count bigint",
    )
    passed = F.col("actual_count") == F.col("expected_count")
    return (
        union_sources([checks_df, *counts])
        .groupBy("check_no")
        .agg(*(F.max(name).alias(name) for name in checks_df.columns[1:]))
        .withColumn("result", F.when(passed, PASS).otherwise(FAIL))
    )


def require_reconciled(lake: Lakehouse, checks: Sequence[CountCheck]) -> None:
    """Raise :class:`ReconciliationError` for the first failing check in the list."""
    failed = (
        reconcile(lake, checks)
        .where(F.col("result") == FAIL)
        .orderBy("check_no")
        .first()
    )
    if failed:
        raise ReconciliationError(
            f"{failed.layer}.{failed.table_name} has {failed.actual_count} rows "
            f"instead of {failed.expected_count}"
        )


def _count(df: DataFrame, check_no: int, count_column: str) -> DataFrame:
    return df.agg(F.lit(check_no).alias("check_no"), F.count("*").alias(count_column))
