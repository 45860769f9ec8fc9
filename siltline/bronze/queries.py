"""Bronze loads for a study dataset, with at least one for each source file format."""

import re
from collections import defaultdict
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline import dataset
from siltline.bronze.drift import get_column_lineage
from siltline.bronze.loader import load_bronze, quarantine_invalid_files
from siltline.bronze.task import INCREMENTAL, BronzeTask
from siltline.dataset import DAY_AFTER, JULY, LOAD_DAY, YEAR_END
from siltline.functions.file_names import extract_file_date, file_name
from siltline.functions.names import make_unique_name
from siltline.functions.times import time_literal
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.ledger import QUARANTINED
from siltline.lineage import FILE_NAME
from siltline.operators.schema import union_sources
from siltline.session import run_concurrently
from siltline.sources.batch import InvalidFileError
from siltline.sources.listing import is_selected, list_files
from siltline.sources.transfer import copy_files

NEXT_DAY = LOAD_DAY + timedelta(days=1)

DEVICE_JSON_SCHEMA = (
    "`Session Id` bigint, `Device/Model` string, `started-at` timestamp, Battery double, "
    "Retries int, Locale string"
)

CUSTOMERS = BronzeTask(
    "bronze/customers",
    "raw/shop/unprocessed",
    "parquet",
    "bronze.customers",
    INCREMENTAL,
    prefix="shop.customer_",
    keys=["CustomerID"],
)
SCORES = BronzeTask(
    "bronze/scores", "raw/scores/unprocessed", "csv", "bronze.scores", prefix="scores_"
)
SCORE_SHEETS = BronzeTask(
    "bronze/score_sheets", SCORES.folder, "txt", "bronze.score_sheets", stamp_names=True
)
INTAKE = BronzeTask("bronze/intake", "raw/intake/unprocessed", "csv", "bronze.intake")
DEVICES = BronzeTask(
    "bronze/devices", "raw/devices/unprocessed", "json", "bronze.devices"
)
FORMS = BronzeTask("bronze/forms", "raw/forms/unprocessed", "xlsx", "bronze.forms")
RESPONSES = BronzeTask(
    "bronze/responses", "raw/responses/unprocessed", "sas7bdat", "bronze.responses"
)
STOCK = BronzeTask(
    "bronze/stock",
    "raw/stock/unprocessed",
    "parquet",
    "bronze.stock",
    INCREMENTAL,
    keys=["ItemID"],
    fixed_types=True,
    skip_faulty_files=True,
)
STOCK_COLUMNS = (
    "ItemID bigint, Bin_Code string, Quantity int, Unit_Cost decimal(10,2), CountedOn date, "
    "Remark string"
)

FILE_LINEAGE = "raw_filename string, raw_fileloaddate string"
SCORE_COLUMNS = (
    "subject_no string, visit_name string, scale_form string, score_total string, "
    f"raters_comment string, retest string, {FILE_LINEAGE}"
)
DEVICE_COLUMNS = (
    "session_id bigint, device_model string, startedat timestamp_ntz, battery double, "
    f"retries int, locale string, {FILE_LINEAGE}"
)


def load_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental customer files into a keyed table."""
    columns = (
        "customerid bigint, company_name string, email string, creditlimit decimal(12,2), "
        "isactive boolean, address struct<City: string>, modifieddate timestamp_ntz, "
        f"loyaltytier string, {FILE_LINEAGE}, raw_changestatus string"
    )
    customers_df = _load(spark, data_dir, CUSTOMERS, columns)
    flattened_df = customers_df.withColumn("address", F.col("address.City"))
    return flattened_df.withColumnRenamed("address", "city")


def load_bronze_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the score files, whose delimiters and headers vary between files."""
    return _load(spark, data_dir, SCORES, f"{SCORE_COLUMNS}, raw_changestatus string")


def load_bronze_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the undated score sheets, adding the run date to their recorded file names."""
    return _load(spark, data_dir, SCORE_SHEETS, SCORE_COLUMNS)


def load_bronze_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the device logs with an inferred schema and flatten nested fields in the result."""
    columns = (
        "session_id bigint, device_model string, startedat string, battery double, "
        "retries string, screen struct<w: bigint, h: bigint>, taps array<string>, "
        "appversion string, corrupt_record string, raw_filename string"
    )
    devices_df = _load(spark, data_dir, DEVICES, columns)
    return devices_df.select(
        *("session_id", "device_model", "startedat", "battery", "retries"),
        F.col("screen.w").alias("screen_w"),
        F.col("screen.h").alias("screen_h"),
        F.array_size("taps").alias("tap_count"),
        *("appversion", "corrupt_record", FILE_NAME),
    )


def load_bronze_json_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the device logs using the schema declared by the task."""
    return _load(
        spark, data_dir, replace(DEVICES, schema=DEVICE_JSON_SCHEMA), DEVICE_COLUMNS
    )


def load_bronze_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first sheet of each form report, reading all columns as strings."""
    columns = (
        "visit_form_id string, protocol_number string, site_number string, "
        "screening_number string, visit_name string, form_name string, "
        "first_completed_edited_date string, rater_email_address string, "
        f"validation_open string, {FILE_LINEAGE}"
    )
    return _load(spark, data_dir, FORMS, columns)


def load_bronze_sas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the SAS response files, reading all columns as strings."""
    columns = (
        "stdynm string, studynm string, sitenum string, scrnum string, visitnum string, "
        "visitnm string, formnm string, qsdtc string, qstestcd string, qstest string, "
        f"qsorres string, qsrater string, {FILE_LINEAGE}"
    )
    return _load(spark, data_dir, RESPONSES, columns)


def load_bronze_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score files, then load their redelivered versions the next day."""
    lake = dataset.create_lake_with_folders(
        spark, data_dir, SCORES.folder, "raw/scores/resent"
    )
    load_bronze(lake, SCORES, LOAD_DAY)
    copy_files(
        list_files(spark, lake.path("raw/scores/resent")), lake.path(SCORES.folder)
    )
    load_bronze(lake, SCORES, NEXT_DAY)
    columns = f"{SCORE_COLUMNS}, raw_ingestiondtc timestamp_ntz"
    return dataset.read_with_schema(lake.table(SCORES.table_name), columns)


def load_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the intake load after it fails on invalid files, and report each file's status.

    After the first run, the last loaded file is marked for reprocessing in case it was only
    partially loaded, and invalid files are quarantined. The second run loads the remaining files.
    """
    lake = dataset.create_lake_with_folders(spark, data_dir, INTAKE.folder)
    with suppress(InvalidFileError):
        load_bronze(lake, INTAKE, LOAD_DAY)
    name = F.col("file_name")
    last_file = (
        lake.ledger.entries()
        .agg(F.max_by(name, F.struct(extract_file_date(name), name)))
        .first()[0]
    )
    lake.ledger.reopen(name == last_file)
    quarantine_invalid_files(lake, INTAKE, NEXT_DAY)
    load_bronze(lake, INTAKE, NEXT_DAY)

    intake_df = dataset.read_with_schema(lake.table(INTAKE.table_name), FILE_LINEAGE)
    row_counts_df = intake_df.groupBy(F.col(FILE_NAME).alias("file_name")).count()
    is_quarantined = F.col("state") == QUARANTINED
    run_number = F.when(F.col("run_time") == time_literal(LOAD_DAY), 1).otherwise(2)
    return (
        lake.ledger.table.read()
        .join(row_counts_df, "file_name", "left")
        .select(
            name,
            is_quarantined.alias("faulty"),
            F.when(~is_quarantined, run_number).alias("last_run"),
            F.coalesce("count", F.lit(0)).alias("table_rows"),
        )
    )


def load_bronze_retyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stock counts and then their incremental updates into a table with fixed types.

    Values are cast losslessly, and files containing a value that cannot be cast are quarantined.
    """
    lake = _create_lake_with_stock(spark, data_dir)
    table = lake.table(STOCK.table_name)
    table.evolve(StructType.fromDDL(STOCK_COLUMNS))
    for task in (replace(STOCK, extension="csv"), STOCK):
        load_bronze(lake, task, LOAD_DAY)
    columns = f"{STOCK_COLUMNS.lower()}, {FILE_LINEAGE}, raw_changestatus string"
    return dataset.read_with_schema(table, columns)


def load_bronze_named_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock count file with a single-file task, into a table named after its stem.

    One additional task points to a missing file and therefore loads nothing.
    """
    lake = _create_lake_with_stock(spark, data_dir)
    files_df = list_files(spark, lake.path(STOCK.folder), wanted=is_selected("", "csv"))
    # There are only a few file names to collect, and each becomes a separate task.
    names_by_stem = defaultdict(list)
    for name in sorted(
        {"absent.csv", *(file.file_name for file in files_df.collect())}
    ):
        names_by_stem[name.partition(".")[0]].append(name)
    columns = StructType.fromDDL(STOCK_COLUMNS.lower()).names
    string_schema = ", ".join(
        [*(f"{column} string" for column in columns), FILE_LINEAGE]
    )

    def load_table(stem: str, table_name: str) -> DataFrame:
        for name in names_by_stem[stem]:
            task = BronzeTask(
                f"bronze/{name}", f"{STOCK.folder}/{name}", "csv", table_name
            )
            load_bronze(lake, task, LOAD_DAY)
        df = dataset.read_with_schema(lake.table(table_name), string_schema)
        return df.select(F.lit(stem).alias("table_stem"), "*")

    tables = {}
    for stem in names_by_stem:
        sanitized_stem = re.sub("[^A-Za-z0-9]+", "_", stem).lstrip("_") or "counts"
        tables[stem] = make_unique_name(f"bronze.{sanitized_stem}", tables.values())
    return union_sources(
        run_concurrently(spark, [partial(load_table, *pair) for pair in tables.items()])
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score files in two half-year runs and return the column lineage."""
    lake = Lakehouse.scratch(spark)
    is_first_half = extract_file_date(file_name(F.col("file_path"))) < f"{JULY:%Y%m%d}"
    for file_filter, run_time in ((is_first_half, JULY), (~is_first_half, YEAR_END)):
        dataset.restore_folders(lake, data_dir, SCORES.folder, only=file_filter)
        load_bronze(lake, SCORES, run_time)
    return get_column_lineage(lake, SCORES.table_name)


def build_processed_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score files in three runs by modification time and return the ledger entries."""
    lake = Lakehouse.scratch(spark)
    mtime = F.col("modified_at")
    for prev_run_time, run_time in pairwise((datetime.min, JULY, YEAR_END, DAY_AFTER)):
        file_filter = (mtime >= time_literal(prev_run_time)) & (
            mtime < time_literal(run_time)
        )
        dataset.restore_folders(lake, data_dir, SCORES.folder, only=file_filter)
        load_bronze(lake, SCORES, run_time)
    return lake.ledger.entries().select(
        "file_name",
        F.col("run_time").cast("date").alias("run_date"),
        "processed_path",
        "row_count",
    )


def _create_lake_with_stock(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    dataset.restore_folders(lake, data_dir, STOCK.folder, stored_in="stock_files")
    return lake


def _load(
    spark: SparkSession, data_dir: str, task: BronzeTask, columns: str
) -> DataFrame:
    lake = dataset.create_lake_with_folders(spark, data_dir, task.folder)
    load_bronze(lake, task, LOAD_DAY)
    return dataset.read_with_schema(lake.table(task.table_name), columns)
