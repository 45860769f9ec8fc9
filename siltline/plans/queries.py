"""End-to-end pipelines over a study dataset, each chaining several jobs."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.bronze.loader import load_bronze
from siltline.bronze.queries import FORMS, RESPONSES, SCORE_COLUMNS
from siltline.bronze.task import INCREMENTAL, BronzeTask
from siltline.curation.forms import EDITED_ON, FORM_KEY, get_current_forms
from siltline.curation.responses import (
    RESPONSE_KEY,
    get_current_responses,
    write_responses,
)
from siltline.dataset import (
    DAY_AFTER,
    LOAD_DAY,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_KEY,
    YEAR_END,
)
from siltline.extract import queries as extracts
from siltline.extract.library import (
    ArchiveTask,
    extract_library_archives,
    fetch_library,
)
from siltline.functions.values import is_uuid
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.run_log import get_latest_status
from siltline.lineage import (
    CHANGE_STATUS,
    FILE_DATE,
    FILE_NAME,
    INGESTED_AT,
    ROW_ID,
    ROW_ORDER,
    UPDATED_AT,
)
from siltline.operators.schema import union_sources
from siltline.plans.dependencies import find_blocking_tasks, enabled_tasks
from siltline.plans.flows import extract_and_load, repair_from_full_extract
from siltline.plans.runner import TaskRun, run_folder
from siltline.plans.transformation import (
    TransformationStoppedError,
    TransformationTask,
    run_transformation,
)
from siltline.quality.audits import find_load_discrepancies
from siltline.session import create_local_df
from siltline.sources.archives import APPEND

SCORE_BUNDLES = ArchiveTask(
    "extract/library/archives",
    "library/archives",
    "raw/bundles/unprocessed",
    APPEND,
    "csv",
)
BUNDLED_SCORES = BronzeTask(
    "bronze/bundles",
    SCORE_BUNDLES.landing_folder,
    "csv",
    "bronze.bundled_scores",
    recursive=True,
)

RAW_TABLES = (
    *("scale_responses", "form_reports", "study_mapping", "study_list"),
    *("assessment_tests", "test_outcomes", "outcome_labels", "order_details"),
)
# Output tables of each stage, keyed by the standalone query that produces the same rows.
STAGE_TABLES = {
    "transformed": {
        "curate_responses": ["transformed.responses"],
        "curate_forms": ["transformed.forms"],
        "mirror_multi_source": ["transformed.assessment_tests"],
    },
    "master": {
        "curate_studies": ["curated.studies"],
        "curate_master_tables": ["curated.sites", "curated.subjects", "curated.visits"],
        "curate_raters": ["curated.raters"],
    },
    "result": {
        "curate_scale_base": ["curated.scale_base"],
        "pivot_scale_results": ["curated.result_mmse"],
        "pivot_test_results": ["curated.result_card_match"],
    },
    "reporting": {"overwrite_report": ["reporting.product_sales"]},
}


def archives_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the score files from ZIP archives and append them to a bronze table."""
    lake = dataset.create_lake_with_folders(
        spark, data_dir, SCORE_BUNDLES.library_folder
    )
    extract_library_archives(lake, SCORE_BUNDLES, LOAD_DAY)
    load_bronze(lake, BUNDLED_SCORES, LOAD_DAY)
    return dataset.read_with_schema(
        lake.table(BUNDLED_SCORES.table_name), SCORE_COLUMNS
    )


def library_to_curated_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the library's new workbooks, load them, and curate their forms.

    Retakes are ordered by file and sheet row, so reloading the workbooks produces the same ids.
    """
    lake = dataset.create_lake_with_folders(
        spark, data_dir, "library/reports", "raw/forms/processed"
    )
    fetch_library(lake, extracts.NEW_REPORTS, LOAD_DAY)
    load_bronze(lake, replace(FORMS, keep_row_order=True), LOAD_DAY)
    reports = _read_bronze_table(lake, FORMS)
    study_directory = dataset.load_study_directory(spark, data_dir)
    forms = get_current_forms(
        reports, study_directory, tiebreak=[FILE_NAME, ROW_ORDER], keep=[FILE_NAME]
    )
    written_df = lake.table("transformed.forms").replace(forms)
    detail_columns = (
        EDITED_ON,
        "rater_email_address",
        "internal_study_name",
        FILE_NAME,
    )
    return written_df.select("visit_form_id", *FORM_KEY, *detail_columns)


def deliveries_to_curated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and curate the landed SAS files, returning the answer to each question."""
    lake = dataset.create_lake_with_folders(spark, data_dir, RESPONSES.folder)
    load_bronze(lake, RESPONSES, LOAD_DAY)
    study_directory = dataset.load_study_directory(spark, data_dir)
    responses = get_current_responses(
        _read_bronze_table(lake, RESPONSES), study_directory
    )
    written_df = write_responses(lake.table("transformed.responses"), responses)
    return written_df.select(*RESPONSE_KEY, "qsorres", "internal_study_name")


def run_bronze_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every bronze task in the dataset and return its status with file and row counts."""
    lake = dataset.create_lake_with_folders(spark, data_dir, "config/bronze", "raw")
    runs = run_folder(lake, "config/bronze", LOAD_DAY)

    def get_load_counts(run: TaskRun) -> list[DataFrame]:
        path = F.lit(run.task_path).alias("task_path")
        table = lake.table(run.task.table_name)
        files = lake.ledger.entries().where(F.col("table_name") == run.task.table_name)
        counts = [files.agg(path, F.count("*").alias("files_processed"))]
        if table.exists():
            row_id_count = F.count_distinct(
                F.when(is_uuid(F.col(ROW_ID)), F.col(ROW_ID))
            )
            aggregates = F.count("*").alias("table_rows"), row_id_count.alias("row_ids")
            counts.append(table.read().agg(path, *aggregates))
        return counts

    status_df = create_local_df(
        spark,
        [(run.task_path, run.status, 0, 0, 0) for run in runs],
        "task_path string, status string, files_processed bigint, table_rows bigint, "
        "row_ids bigint",
    )
    counts = [count_df for run in runs if run.task for count_df in get_load_counts(run)]
    return (
        union_sources([status_df, *counts])
        .groupBy("task_path")
        .agg(*(F.max(name).alias(name) for name in status_df.columns[1:]))
    )


def raw_to_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation, stop after the master stage, resume, and count the output rows."""
    stages = [*STAGE_TABLES, "maintenance", "checks"]
    lake = Lakehouse.scratch(spark)
    task = TransformationTask("transformation/studies", stages)
    dataset.attach_raw_tables(lake, data_dir, *RAW_TABLES)
    with suppress(TransformationStoppedError):
        run_transformation(lake, task, YEAR_END, stop_after="master")
    run_transformation(lake, task, YEAR_END)
    return union_sources(
        union_sources(lake.table(table).read().select() for table in tables).agg(
            F.lit(query_name).alias("table_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
        )
        for stage, tables_by_query in STAGE_TABLES.items()
        for query_name, tables in tables_by_query.items()
    )


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run status of every configured task, including tasks that never ran."""
    tasks = _read_task_files(spark, data_dir).select("task_path")
    return get_latest_status(tasks, dataset.read_table(spark, data_dir, "task_runs"))


def blocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled tasks downstream of an unfinished task, with the distance to each blocker."""
    tasks = enabled_tasks(_read_task_files(spark, data_dir))
    return find_blocking_tasks(tasks, dataset.read_table(spark, data_dir, "task_runs"))


def _read_bronze_table(lake: Lakehouse, task: BronzeTask) -> DataFrame:
    """Read a task's bronze table, or an empty lineage-only DataFrame if it does not exist yet."""
    table = lake.table(task.table_name)
    lineage_schema = (
        f"{ROW_ID} string, {FILE_NAME} string, {FILE_DATE} string, {ROW_ORDER} bigint"
    )
    return (
        table.read()
        if table.exists()
        else create_local_df(lake.spark, [], lineage_schema)
    )


def _read_task_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = F.col("file_path")
    files = dataset.read_table(spark, data_dir, "lake_files")
    return files.where(path.startswith("config/") & path.endswith(".yml")).select(
        path.alias("task_path"), "file_bytes"
    )
