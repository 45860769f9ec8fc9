"""Find tasks that are blocked by unfinished upstream dependencies."""

from collections.abc import Iterator

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.lake.run_log import COMPLETED, get_latest_status
from siltline.operators.graph import shortest_distances
from siltline.session import materialize
from siltline.sources.per_file import map_files, repartition_files


def enabled_tasks(task_files: DataFrame) -> DataFrame:
    """Parse ``file_bytes`` and return each enabled task's ``task_path`` and ``dependencies``."""

    def parse_task_file(file: dict) -> Iterator[dict]:
        try:
            config = yaml.safe_load(file["file_bytes"])
        except yaml.YAMLError:
            return
        if isinstance(config, dict) and config.get("enabled") is True:
            dependencies = config.get("dependencies")
            paths = dependencies if isinstance(dependencies, list) else [dependencies]
            yield {"dependencies": [path for path in paths if isinstance(path, str)]}

    files = repartition_files(task_files.select("task_path", "file_bytes"), "task_path")
    return materialize(
        map_files(files, parse_task_file, "dependencies array<string>").drop(
            "file_bytes"
        )
    )


def find_blocking_tasks(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Pair each task with its unfinished direct and transitive dependencies.

    A task is unfinished unless its latest run completed. Dependencies that are not in ``tasks``
    are ignored.
    """
    statuses = get_latest_status(tasks.select("task_path"), runs)
    unfinished = statuses.where(~F.col("run_status").eqNullSafe(COMPLETED))
    edges = tasks.select(
        F.explode("dependencies").alias("node"), F.col("task_path").alias("successor")
    )
    distances = shortest_distances(
        unfinished.select(F.col("task_path").alias("origin")), edges
    )
    return distances.select(
        F.col("node").alias("task_path"),
        F.col("origin").alias("blocker_path"),
        "distance",
    )
