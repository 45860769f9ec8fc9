"""Queries that inspect a study dataset's landing folders before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.functions.file_names import register_sql_functions
from siltline.functions.names import clean_name_expr, snake_case_expr
from siltline.functions.values import replace_values
from siltline.operators.schema import union_sources
from siltline.operators.sql import run_sql
from siltline.session import materialize
from siltline.sources.batch import FILE_NO, FileBatch, iter_batches
from siltline.sources.delimited import DELIMITER_NAMES, DelimitedFormat
from siltline.sources.listing import (
    is_selected,
    list_files,
    top_files_per_folder,
    verdict,
)

# Maps each search name to (folder, file name prefix, extension).
SEARCHES = {
    "customers": ("raw/shop/unprocessed", "shop.customer_", "parquet"),
    "scores": ("raw/scores/unprocessed", "scores_", "csv"),
    "labels": ("raw/visit_labels/unprocessed", "", "csv"),
}


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the three landing folders with its selection status."""
    lake = dataset.create_lake_with_folders(
        spark, data_dir, *(folder for folder, *_ in SEARCHES.values())
    )
    return union_sources(
        list_files(spark, lake.path(folder)).select(
            F.lit(name).alias("search_name"),
            "file_name",
            "size_bytes",
            verdict(F.col("file_name"), prefix, extension).alias("verdict"),
        )
        for name, (folder, prefix, extension) in SEARCHES.items()
    )


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delimiter, column count and data line count of each delimited score file."""
    lake = dataset.create_lake_with_folders(spark, data_dir, "raw/scores/unprocessed")
    is_text = F.col("file_name").rlike(r"(?i)\.(csv|txt)\z")
    files = materialize(
        list_files(spark, lake.path("raw/scores/unprocessed"), wanted=is_text)
    )
    file_format = DelimitedFormat()

    def profile_files(batch: FileBatch) -> DataFrame:
        file_stats = batch.frame.withColumn("count", F.lit(None).cast("long"))
        if (data_batch := batch.with_data()).files:
            line_counts = file_format.read_lines(data_batch).groupBy(FILE_NO).count()
            file_stats = batch.frame.join(line_counts, FILE_NO, "left")
        return file_stats.select(
            "file_name",
            replace_values(F.col("delimiter"), DELIMITER_NAMES).alias("delimiter_name"),
            F.coalesce(F.array_size("header"), F.lit(0)).alias("column_count"),
            F.coalesce(F.col("count") - 1, F.lit(0)).alias("data_lines"),
        )

    # Materialize each batch's result so its headers can be released before the next batch is read.
    return union_sources(
        materialize(profile_files(batch)) for batch in iter_batches(files, file_format)
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intake header field with its clean and snake_case names and a collision flag."""
    lake = dataset.create_lake_with_folders(spark, data_dir, "raw/intake/unprocessed")
    files = list_files(
        spark, lake.path("raw/intake/unprocessed"), wanted=is_selected("", "csv")
    )
    fields = (
        DelimitedFormat()
        .inspect(files)
        .select(
            "file_name", "header", F.posexplode("header").alias("place", "raw_name")
        )
    )
    cleaned = clean_name_expr(F.col("raw_name"))
    matches = F.filter(
        "header", lambda other: F.lower(clean_name_expr(other)) == F.lower(cleaned)
    )
    return fields.select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        "raw_name",
        cleaned.alias("clean_name"),
        snake_case_expr(cleaned).alias("snake_name"),
        (F.array_size(matches) > 1).alias("collides"),
    )


def sorted_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently modified files in each landing folder."""
    inventory = dataset.read_table(spark, data_dir, "lake_files").select(
        "file_path",
        "modified_at",
        F.length("file_bytes").cast("long").alias("size_bytes"),
    )
    return top_files_per_folder(inventory, "unprocessed", F.desc("modified_at")).select(
        "folder_path", "list_no", "file_name", "modified_at", "size_bytes"
    )


def filename_load_date_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each stored file's name using the SQL function exposed to reports."""
    register_sql_functions(spark)
    query = """
        SELECT file_path, file_name, filename_load_date(file_name) AS file_date
        FROM (SELECT file_path, substring_index(file_path, '/', -1) AS file_name FROM files)
    """
    return run_sql(
        spark, query, {"files": dataset.read_table(spark, data_dir, "lake_files")}
    )
