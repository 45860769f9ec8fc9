"""Extract queries for a study dataset's shop database, event hub and document library."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.dataset import (
    DAY_AFTER,
    LOAD_DAY,
    ORDER_LINE_COLUMNS,
    QUARTER_ENDS,
    YEAR_END,
)
from siltline.extract.library import (
    ALL_FILES,
    NEW_FILES,
    LibraryTask,
    fetch_library,
    read_archive_members,
)
from siltline.functions.times import TIMESTAMP
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.mark_log import WatermarkColumn, get_current_watermarks
from siltline.operators.aggregates import cut_points
from siltline.operators.schema import union_sources
from siltline.session import run_concurrently
from siltline.sources import archives
from siltline.sources.listing import list_files
from siltline.sources.transfer import with_content_hash

EXTRACT_RUNS = (*QUARTER_ENDS, DAY_AFTER)
TIME_WATERMARK_COLUMNS = ("ModifiedDate", "CreatedHumanTime")

EVENT_MAPPINGS = ()
# System fields that the document store adds to every document.
STORE_MAPPINGS = ()
EVENT_COLUMNS = tuple(mapping.name for mapping in EVENT_MAPPINGS)

NEW_REPORTS = LibraryTask(
    "extract/library/reports", "library/reports", "raw/forms/unprocessed"
)


def read_shop_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Read a point-in-time snapshot of the shop's tables."""
    return {"orderdetail": dataset.order_lines(spark, data_dir, as_of)}


def read_hub_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Read a point-in-time snapshot of the event hub's collections."""
    return {"events": dataset.read_hub_events_as_of(spark, data_dir, as_of)}


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the report library with both load types and return metadata for the landed files."""
    lake = dataset.create_lake_with_folders(
        spark, data_dir, "library/reports", "raw/forms/processed"
    )

    def fetch_files(load_type: str) -> DataFrame:
        task = replace(
            NEW_REPORTS, load_type=load_type, landing_folder=f"raw/forms/{load_type}"
        )
        fetch_library(lake, task, LOAD_DAY, history_of=NEW_REPORTS.landing_folder)
        landed_files = list_files(spark, lake.path(task.landing_folder))
        return landed_files.withColumn("load_type", F.lit(load_type))

    landed_files = with_content_hash(
        fetch_files(NEW_FILES).union(fetch_files(ALL_FILES))
    )
    return landed_files.select("load_type", "file_name", "size_bytes", "content_sha256")


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the library's archives with all three naming modes and return member metadata."""
    lake = dataset.create_lake_with_folders(spark, data_dir, "library/archives")
    members = read_archive_members(lake, "library/archives", LOAD_DAY)

    def extract_members(naming_mode: str, member_extension: str) -> DataFrame:
        selected_members = archives.assign_output_paths(
            members, naming_mode, member_extension
        )
        archives.unpack_members(
            selected_members, lake.path(f"raw/archives/{naming_mode}")
        )
        return selected_members.withColumn("naming", F.lit(naming_mode))

    jobs = [
        lambda: extract_members(archives.AS_IS, ""),
        lambda: extract_members(archives.RENAME, "csv"),
        lambda: extract_members(archives.APPEND, "csv"),
    ]
    return union_sources(run_concurrently(spark, jobs)).select(
        "naming",
        "archive_name",
        "output_path",
        "member_name",
        "size_bytes",
        "content_sha256",
    )


def read_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current watermark for each source object in the log."""
    entries = dataset.read_table(spark, data_dir, "load_marks")
    return get_current_watermarks(
        entries, F.col("incremental_column").isin(*TIME_WATERMARK_COLUMNS)
    )


def approx_extract_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps that split a full order line extract into 16 roughly equal partitions."""
    return cut_points(
        dataset.order_lines(spark, data_dir, YEAR_END), "modified_date", 16
    )
