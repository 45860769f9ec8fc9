"""Helpers for reading a study dataset: a folder with one ``<table>.parquet`` per table.

The functions in each package's ``queries`` module take a Spark session and a dataset folder. They
run a job in an isolated lakehouse and return its result.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.curation.studies import StudyDirectory
from siltline.functions.times import time_literal
from siltline.functions.values import any_of
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.tables import Table
from siltline.operators.schema import widen_to
from siltline.operators.snapshots import snapshot_as_of
from siltline.session import create_local_df, qualify_path, run_concurrently
from siltline.sources.transfer import write_files

ORDER_LINE_KEY = ["order_detail_id"]
# Order line columns included in results. Binary and nested columns are stored but not returned.
ORDER_LINE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "is_gift",
    "line_note",
    "modified_date",
)

# The dataset covers 2024. Jobs are replayed at each quarter end and shortly after year end.
APRIL = datetime(2024, 4, 1)
JULY = datetime(2024, 7, 1)
OCTOBER = datetime(2024, 10, 1)
YEAR_END = datetime(2025, 1, 1)
DAY_AFTER = datetime(2025, 1, 2)
LOAD_DAY = datetime(2025, 1, 15)
QUARTER_ENDS = (APRIL, JULY, OCTOBER, YEAR_END)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def attach_raw_tables(lake: Lakehouse, data_dir: str, *names: str) -> None:
    """Register dataset tables in the lakehouse's raw layer without copying them."""
    folder = qualify_path(lake.spark, data_dir)
    jobs = [
        partial(lake.table(f"raw.{name}").attach, f"{folder}/{name}.parquet")
        for name in names
    ]
    run_concurrently(lake.spark, jobs)


def load_study_directory(spark: SparkSession, data_dir: str) -> StudyDirectory:
    """Load the dataset's name mapping and study list."""
    return StudyDirectory(
        read_table(spark, data_dir, "study_mapping"),
        read_table(spark, data_dir, "study_list"),
    )


def order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    changed_since: datetime | None = None,
) -> DataFrame:
    """Read a point-in-time snapshot of the shop's order lines."""
    history = read_table(spark, data_dir, "order_details")
    return snapshot_as_of(history, ORDER_LINE_KEY, as_of, changed_since)


def read_hub_events_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read the event hub documents stored before ``as_of``."""
    documents = read_table(spark, data_dir, "hub_documents")
    return documents.where(F.col("stored_at") < time_literal(as_of))


def restore_folders(
    lake: Lakehouse,
    data_dir: str,
    *folders: str,
    only: Column | None = None,
    stored_in: str = "lake_files",
) -> None:
    """Write the dataset's files under the given folders to their paths in the lakehouse."""
    in_folders = any_of(
        F.col("file_path").startswith(f"{folder}/") for folder in folders
    )
    files = read_table(lake.spark, data_dir, stored_in).where(in_folders)
    write_files(files if only is None else files.where(only), lake.root)


def create_lake_with_folders(
    spark: SparkSession, data_dir: str, *folders: str
) -> Lakehouse:
    """Create a scratch lakehouse populated with the given dataset folders."""
    lake = Lakehouse.scratch(spark)
    restore_folders(lake, data_dir, *folders)
    return lake


def read_with_schema(table: Table, ddl: str) -> DataFrame:
    """Read a table with a fixed schema despite schema drift. Missing columns are null."""
    if not table.exists():
        return create_local_df(table.spark, [], ddl)
    return widen_to(table.read(), StructType.fromDDL(ddl))
