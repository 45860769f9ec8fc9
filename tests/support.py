"""Test helpers for comparing results and inspecting query plans."""

import io
import math
import zipfile
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    actual_counts = _to_multiset(actual.collect())
    expected_counts = _to_multiset(expected)
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert not missing and not extra, (
        f"{len(missing)} missing, such as {missing[:3]}; "
        f"{len(extra)} surplus, such as {extra[:3]}"
    )


def assert_records(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like :func:`assert_rows`, but for dicts keyed by column name; missing keys count as null."""
    columns = actual.columns
    assert_rows(
        actual, (tuple(record.get(column) for column in columns) for record in expected)
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the result of running ``sql`` in DuckDB."""
    columns, rows = run_duckdb(sql, data_dir)
    assert actual.columns == columns
    assert_rows(actual, rows)


def mean_file_range_coverage(file_value_pairs: list[tuple]) -> float:
    """Return the mean fraction of non-null values strictly inside each file's min/max range.

    The mean is weighted by each file's row count.
    """
    values = sorted(value for _, value in file_value_pairs if value is not None)
    row_counts = Counter(file for file, _ in file_value_pairs)
    values_by_file = defaultdict(list)
    for file, value in file_value_pairs:
        if value is not None:
            values_by_file[file].append(value)
    in_range_counts = {
        file: max(
            0,
            bisect_left(values, max(file_values))
            - bisect_right(values, min(file_values)),
        )
        for file, file_values in values_by_file.items()
    }
    return (
        sum(row_counts[file] * count for file, count in in_range_counts.items())
        / len(values)
        / len(file_value_pairs)
    )


def get_logged_statuses(lake, task_path: str) -> list[str]:
    """Return a task's logged run statuses in chronological order."""
    entries = lake.run_log.read().orderBy("created_at", "log_name").collect()
    return [entry.run_status for entry in entries if entry.task_path == task_path]


def make_zip(members: dict[str, str]) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(map(_to_hashable, rows))


def _to_hashable(value):
    if isinstance(value, (tuple, list)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return _to_hashable(sorted(value.items()))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value
