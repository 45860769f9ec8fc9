"""Command line: ``python -m siltline --root <lakehouse> <task file or folder>...``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from siltline.lake.lakehouse import Lakehouse
from siltline.lake.run_log import FAILED, utc_now
from siltline.plans.runner import run_folder, run_task
from siltline.session import RECOMMENDED_SETTINGS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the given tasks in order, and stop with exit code 1 after the first step that fails."""
    parser = argparse.ArgumentParser(prog="siltline", description=main.__doc__)
    parser.add_argument("--root", required=True, help="folder or URI of the lakehouse")
    parser.add_argument(
        "--namespace", default="", help="prefix of the layers in the catalog"
    )
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=utc_now().replace(microsecond=0),
        help="time of the run in UTC; give that of a stopped run to resume it (default: now)",
    )
    parser.add_argument(
        "steps", nargs="+", help="task files, or folders of them, below the root"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siltline").setLevel(logging.INFO)
    # Tables are resolved through the catalog, so it must persist across sessions.
    builder = SparkSession.builder.appName("siltline").config(map=RECOMMENDED_SETTINGS)
    spark = SparkSession.getActiveSession() or builder.enableHiveSupport().getOrCreate()
    lake = Lakehouse(spark, args.root, args.namespace)
    for step in args.steps:
        if step.endswith((".yml", ".yaml")):
            runs = [run_task(lake, step, args.clock)]
        else:
            runs = run_folder(lake, step, args.clock)
        for run in runs:
            print(f"{run.status}\t{run.task_path}\t{run.error or ''}".rstrip())
        if any(run.status == FAILED for run in runs):
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
