"""Read the latest or point-in-time state from snapshot and change history tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col
from siltline.functions.times import time_literal
from siltline.lineage import FILE_DATE, INGESTED_AT
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.ranking import keep_latest
from siltline.operators.sql import is_one_of

# Predicate pushdown is not worthwhile for longer version lists; the join filters either way.
_MAX_PUSHED_VERSIONS = 1000


def latest_snapshot(snapshots: DataFrame, version_column: str = FILE_DATE) -> DataFrame:
    """Return all rows of the latest version. The filter is pushed down to the Parquet scan."""
    return snapshots.where(
        quoted_col(version_column)
        == snapshots.agg(F.max(quoted_col(version_column))).scalar()
    )


def latest_snapshot_per_group(
    snapshots: DataFrame, group_keys: Sequence[str], version_column: str = FILE_DATE
) -> DataFrame:
    """Return all rows of each group's latest version, excluding rows with a null group key.

    Only distinct versions are shuffled. The table itself is filtered map-side, so group size does
    not matter, and files containing only superseded versions are skipped.
    """
    versions = snapshots.select(
        *map(quoted_col, group_keys), quoted_col(version_column)
    ).distinct()
    latest = broadcast_if_small(keep_latest(versions, group_keys, [version_column]))
    snapshots = snapshots.where(
        _version_pushdown_filter(latest.select(quoted_col(version_column)))
    )
    return snapshots.join(latest, [*group_keys, version_column], "left_semi").select(
        *map(quoted_col, snapshots.columns)
    )


def loaded_before(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the snapshot rows ingested before ``cutoff``."""
    return snapshots.where(F.col(INGESTED_AT) < time_literal(cutoff))


def snapshot_as_of(
    history: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    changed_since: datetime | None = None,
) -> DataFrame:
    """Reconstruct a table's state at ``as_of`` from its change history.

    The history has one row per committed version. Its metadata columns ``row_version``,
    ``committed_at`` and ``is_deleted`` are dropped from the result. ``changed_since`` restricts
    the result to rows whose current version was committed at or after that time.
    """
    committed_at = F.col("committed_at")
    current_df = keep_latest(
        history.where(committed_at < time_literal(as_of)), keys, ["row_version"]
    )
    if changed_since is not None:
        current_df = current_df.where(committed_at >= time_literal(changed_since))
    return current_df.where(~F.col("is_deleted")).drop(
        "row_version", "committed_at", "is_deleted"
    )


def _version_pushdown_filter(versions: DataFrame) -> Column:
    """Build a pushdown predicate for a small set of string versions; otherwise match all rows."""
    ((name, data_type),) = versions.dtypes
    if data_type == "string":
        version_rows = versions.distinct().limit(_MAX_PUSHED_VERSIONS + 1).collect()
        if len(version_rows) <= _MAX_PUSHED_VERSIONS:
            return is_one_of(
                name, (version for (version,) in version_rows if version is not None)
            )
    return F.lit(True)
