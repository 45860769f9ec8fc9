"""Table maintenance queries for a study dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.dataset import LOAD_DAY
from siltline.lake.lakehouse import Lakehouse, split_table_name
from siltline.lake.run_log import COMPLETED
from siltline.lineage import FILE_DATE, ROW_ID
from siltline.maintenance.job import (
    MaintenanceTask,
    TableMaintenanceSpec,
    warm_cache,
    maintain,
)
from siltline.maintenance.layout import cluster_table, count_overlapping_file_pairs
from siltline.maintenance.statistics import profile_columns
from siltline.operators.schema import union_sources
from siltline.session import create_local_df

NIGHTLY_MAINTENANCE = MaintenanceTask(
    "maintenance/raw",
    [
        TableMaintenanceSpec("raw.scale_responses", cluster_by=[FILE_DATE]),
        TableMaintenanceSpec("raw.no_such_table", statistics=True, cluster_by=["id"]),
        TableMaintenanceSpec("raw.form_reports", statistics=True, cache=True),
    ],
)


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance on copies of the two feeds and one missing table, and report the results."""
    lake = Lakehouse.scratch(spark)
    for name in ("scale_responses", "form_reports"):
        lake.table(f"raw.{name}").replace(dataset.read_table(spark, data_dir, name))
    report = maintain(lake, NIGHTLY_MAINTENANCE, LOAD_DAY)

    def summarize_table(spec: TableMaintenanceSpec) -> DataFrame:
        statuses = {
            name: result.status
            for name, result in report.outcomes[spec.table_name].items()
        }
        _, short_name = split_table_name(spec.table_name)
        row = (short_name, statuses["statistics"], statuses["clustering"])
        ddl = "table_name string, statistics_status string, clustering_status string"
        status_df = create_local_df(spark, [row], ddl)
        table = lake.table(spec.table_name)
        metrics = dict.fromkeys(
            ("row_count", "row_ids", "overlapping_files"), F.lit(None)
        )
        if table.exists():
            metrics["row_count"] = table.read().agg(F.count("*")).scalar()
            metrics["row_ids"] = table.read().agg(F.count_distinct(ROW_ID)).scalar()
        if statuses["clustering"] == COMPLETED:
            metrics["overlapping_files"] = count_overlapping_file_pairs(
                table.read(), spec.cluster_by[0]
            )
        return status_df.withColumns(
            {name: value.cast("long") for name, value in metrics.items()}
        )

    return union_sources(map(summarize_table, NIGHTLY_MAINTENANCE.tables))


def cache_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache a list of raw tables, one of which is missing, and count the cached rows."""
    lake = Lakehouse.scratch(spark)
    dataset.attach_raw_tables(lake, data_dir, "form_reports", "test_outcomes")
    results = warm_cache(
        lake, ["raw.form_reports", "raw.no_such_table", "raw.test_outcomes"]
    )
    rows = []
    for name, result in results.items():
        table = lake.table(name)
        is_cached = result.status == COMPLETED and spark.catalog.isCached(table.name)
        rows.append(
            (
                split_table_name(name)[1],
                is_cached,
                table.read().count() if is_cached else None,
            )
        )
    return create_local_df(
        spark, rows, "table_name string, cached boolean, row_count bigint"
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw responses and save the result to a table."""
    profile_df = profile_columns(dataset.read_table(spark, data_dir, "scale_responses"))
    return (
        Lakehouse.scratch(spark)
        .table("control.scale_responses_profile")
        .replace(profile_df)
    )


def zorder_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the order history by product and date, and return each row's file number."""
    lake = Lakehouse.scratch(spark)
    columns = ["product_id", "modified_date"]
    dataset.attach_raw_tables(lake, data_dir, "order_details")
    table = lake.table("raw.order_details")
    cluster_table(table, columns, min_files=48)
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return table.read().select(
        "row_version", "order_detail_id", *columns, file_no.alias("file_no")
    )
