"""Queries that run mirrors, merges and schema changes on the tables of a study dataset."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline import dataset
from siltline.bronze.loader import load_bronze
from siltline.bronze.task import BronzeTask
from siltline.curation.assessments import (
    TESTS_MIRROR,
    get_latest_extracts,
    split_by_source,
)
from siltline.curation.forms import REPORTED_FORM_KEY
from siltline.dataset import (
    JULY,
    LOAD_DAY,
    OCTOBER,
    ORDER_LINE_KEY,
    QUARTER_ENDS,
    YEAR_END,
)
from siltline.functions.names import quoted_col
from siltline.functions.times import time_literal
from siltline.lake import merging
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import INGESTED_AT, ROW_ID, STATUS_INSERTED, STATUS_UPDATED
from siltline.operators import schema
from siltline.operators.changes import compare_states
from siltline.operators.conform import (
    PRODUCT_COLUMN,
    conform_products,
    product_from_table_name,
)
from siltline.operators.merge import ACTION, DELETED, MergeRules, action_counts, merge
from siltline.operators.ranking import keep_latest
from siltline.operators.snapshots import latest_snapshot, loaded_before
from siltline.session import create_local_df, run_concurrently
from siltline.transform.mirror import (
    AUDIT_COLUMNS,
    MirrorSpec,
    build_audited_merge_rules,
    mirror_products,
    mirror_raw_table,
)

log = logging.getLogger(__name__)

MIRROR_RUNS = (JULY, OCTOBER, YEAR_END)
CLINIC_TESTS = MirrorSpec(
    "transformed.clinic_tests",
    "id bigint, subject_id bigint, study_name string, test string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, move_count int, site_number string, reviewer string, "
    "raw_table_id string",
    renames={"test_name": "test"},
)


def customer_order_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 1996 incremental load into customers' latest order states and count by action."""
    order_date = F.col("o_orderdate")
    state_columns = ["o_custkey", "o_orderstatus", "o_orderpriority"]
    latest_by = ["o_orderdate", "o_orderkey"]
    orders = dataset.read_table(spark, data_dir, "orders").where(
        "o_custkey IS NOT NULL"
    )
    loaded_orders = orders.where(order_date < "1996-01-01")
    watermark = loaded_orders.agg(F.max(order_date)).scalar()
    batch_df = orders.where(
        F.coalesce(order_date > watermark, F.lit(True)) & (order_date < "1997-01-01")
    )
    target_df = keep_latest(loaded_orders, ["o_custkey"], latest_by).select(
        state_columns
    )
    merged_df = merge(
        target_df,
        batch_df.select(*state_columns, *latest_by),
        MergeRules(["o_custkey"], latest_by),
    )
    return (
        merged_df.agg(*action_counts())
        .drop(DELETED)
        .unpivot([], None, ACTION, "customer_count")
    )


def mirror_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the clinic's tests from three successive full extracts."""
    lake = Lakehouse.scratch(spark)
    tests = dataset.read_table(spark, data_dir, "assessment_tests")
    clinic_tests = tests.where(F.col("source_table") == "clinic_dbo_assessmenttest")
    for run_time in MIRROR_RUNS:
        mirror_raw_table(
            lake,
            CLINIC_TESTS,
            latest_snapshot(loaded_before(clinic_tests, run_time)),
            run_time,
        )
    return lake.table(CLINIC_TESTS.table_name).read()


def mirror_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all products' tests into one table from three successive full extracts each."""
    lake = Lakehouse.scratch(spark)
    tests = dataset.read_table(spark, data_dir, "assessment_tests")
    for run_time in MIRROR_RUNS:
        sources = split_by_source(
            get_latest_extracts(loaded_before(tests, run_time)), tests
        )
        mirror_products(lake, TESTS_MIRROR, sources, run_time)
    return lake.table(TESTS_MIRROR.table_name).read()


def conform_landed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both products' rater files, and combine the two raw tables into one."""
    folder = "raw/products/unprocessed"
    table_names = ("clinic_rater", "home_rater")
    lake = dataset.create_lake_with_folders(spark, data_dir, folder)
    tasks = [
        BronzeTask(f"raw/{n}", folder, "parquet", f"raw.{n}", prefix=f"{n}_")
        for n in table_names
    ]
    run_concurrently(
        spark, [partial(load_bronze, lake, task, LOAD_DAY) for task in tasks]
    )

    raters = lake.table("transformed.raters")
    if raw_tables := {
        name: lake.table(f"raw.{name}").read() for name in lake.table_names("raw")
    }:
        raters.replace(
            conform_products(
                raw_tables, {"rater_name": "full_name", "badge": "badge_code"}
            )
        )
    return dataset.read_with_schema(
        raters,
        f"{PRODUCT_COLUMN} string, id bigint, full_name string, site_number string, level2_cert boolean, "
        "ssocode string, device_os string, temporal_note string",
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the third quarter's order lines into the mid-year snapshot, with audit columns."""
    table = Lakehouse.scratch(spark).table("transformed.order_lines")
    mid_year_df = dataset.order_lines(spark, data_dir, JULY)
    merging.merge_into(
        table, mid_year_df, build_audited_merge_rules(ORDER_LINE_KEY, JULY)
    )
    batch_df = dataset.order_lines(spark, data_dir, OCTOBER, changed_since=JULY)
    merged_df = merging.merge_with_actions(
        table, batch_df, build_audited_merge_rules(ORDER_LINE_KEY, OCTOBER)
    )
    return merged_df.select(*dataset.ORDER_LINE_COLUMNS, *AUDIT_COLUMNS, ACTION)


def merge_excluded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge third-quarter changes, updating only quantity, price and a generated line total."""
    ignored_columns = ["line_note", "modified_date"]
    columns = [*ORDER_LINE_KEY, "order_qty", "unit_price", *ignored_columns]
    line_total = (F.col("order_qty") * F.col("unit_price")).cast("decimal(25,4)")
    rules = MergeRules(
        ORDER_LINE_KEY, ignored=ignored_columns, generated={"line_total": line_total}
    )
    table = Lakehouse.scratch(spark).table("transformed.line_totals")
    mid_year_df = dataset.order_lines(spark, data_dir, JULY).select(columns)
    merging.merge_into(table, mid_year_df, MergeRules(ORDER_LINE_KEY))
    batch_df = dataset.order_lines(spark, data_dir, OCTOBER, changed_since=JULY).select(
        columns
    )
    return merging.merge_with_actions(table, batch_df, rules)


def merge_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the form reports in two batches on a five-column key with duplicates and nulls."""
    table = Lakehouse.scratch(spark).table("transformed.form_states")
    columns = [
        ROW_ID,
        *REPORTED_FORM_KEY,
        "visit_form_id",
        "form_status",
        "rater_email_address",
    ]
    reports = dataset.read_table(spark, data_dir, "form_reports").select(
        *columns, INGESTED_AT
    )
    table.create(reports.select(columns).schema, segmented=True)
    rules = MergeRules(
        REPORTED_FORM_KEY,
        latest_by=[INGESTED_AT, ROW_ID],
        ignored=[ROW_ID],
        on_insert={"change_status": F.lit(STATUS_INSERTED)},
        on_update={"change_status": F.lit(STATUS_UPDATED)},
    )
    is_first_batch = F.col(INGESTED_AT) < time_literal(datetime(2024, 9, 1))
    for batch_df in (reports.where(is_first_batch), reports.where(~is_first_batch)):
        merging.merge_into(table, batch_df, rules)
    return table.read()


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the order lines at each quarter end and return the merge counts for each run."""
    table = Lakehouse.scratch(spark).table("transformed.order_lines")
    rules = MergeRules(ORDER_LINE_KEY, delete_missing=True)
    metrics = []
    for run_time in QUARTER_ENDS:
        counts = merging.merge_into(
            table, dataset.order_lines(spark, data_dir, run_time), rules
        )
        rows_after = counts.inserted + counts.updated + counts.unchanged
        metrics.append(
            (
                run_time,
                counts.inserted,
                counts.updated,
                counts.unchanged,
                counts.deleted,
                rows_after,
            )
        )
    return create_local_df(
        spark,
        metrics,
        "run_time timestamp_ntz, inserted bigint, updated bigint, unchanged bigint, "
        "deleted bigint, rows_after bigint",
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order lines changed in the second half of the year, and in which columns."""
    compared_columns = (
        *("order_qty", "unit_price", "unit_price_discount", "is_gift", "line_note"),
        *("seal_code", "ship_to", "handling"),
    )
    old_df, new_df = (
        dataset.order_lines(spark, data_dir, as_of).select(
            *ORDER_LINE_KEY, *compared_columns
        )
        for as_of in (JULY, YEAR_END)
    )
    return compare_states(old_df, new_df, ORDER_LINE_KEY)


def delete_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete outcomes whose tests are missing from the latest extracts."""
    lake = Lakehouse.scratch(spark)
    dataset.attach_raw_tables(lake, data_dir, "test_outcomes")
    outcomes = lake.table("raw.test_outcomes")
    tests = get_latest_extracts(dataset.read_table(spark, data_dir, "assessment_tests"))
    tests_with_product = tests.withColumn(
        PRODUCT_COLUMN, product_from_table_name(F.col("source_table"))
    )
    merging.delete_missing_keys(
        outcomes,
        tests_with_product,
        {PRODUCT_COLUMN: PRODUCT_COLUMN, "assessment_test_id": "id"},
    )
    return outcomes.read()


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to add four columns (two with duplicate names) to a forms table, then profile it."""
    table = Lakehouse.scratch(spark).table("transformed.form_reviews")
    reports = dataset.read_table(spark, data_dir, "form_reports")
    table.replace(reports.select(ROW_ID, "visit_form_id", "form_name", "form_status"))
    table.add_column(
        "review_score", "int", comment="central review", after="visit_form_id"
    )
    table.add_column("FORM_NAME", "int")
    table.add_column("reviewer")
    table.add_column("review_score", "string")

    df = table.read()
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            F.count(quoted_col(field.name)).alias("filled_rows"),
            F.count_if(quoted_col(field.name).isNull()).alias("null_rows"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(column_profiles).alias("columns")).select(F.inline("columns"))


def sync_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the form reports' columns with the schema of a review table."""
    target_schema = _stored_schema(
        spark,
        "form_status string, raw_pk string, site_number int, visit_form_id string, "
        "review_score int, reviewed_on date, changestatus string, ingestiondtc timestamp_ntz, "
        "updatedtc timestamp_ntz",
    )
    reports = dataset.read_table(spark, data_dir, "form_reports")
    sync_result = schema.sync_columns(
        reports, target_schema, ("changestatus", "ingestiondtc", "updatedtc")
    )
    log.info("dropped %s and added %s", sync_result.dropped, sync_result.added)
    return sync_result.rows


def impose_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw responses' string columns to the schema of a scores table."""
    target_schema = _stored_schema(
        spark,
        "RAW_PK string, SITENUM int, VISITNUM decimal(6,1), FORM_VERSION int, "
        "QSORRES decimal(10,2), SCORED_ON date",
    )
    responses = dataset.read_table(spark, data_dir, "scale_responses").select(
        ROW_ID, "sitenum", "visitnum", "form_version", "qsorres", "qstestcd"
    )
    return schema.rename_columns(
        schema.cast_to_schema(responses, target_schema), str.lower
    )


def _stored_schema(spark: SparkSession, ddl: str) -> StructType:
    table = Lakehouse.scratch(spark).table("transformed.target")
    table.create(StructType.fromDDL(ddl))
    return table.read().schema
