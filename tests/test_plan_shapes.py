"""Physical plan regression tests that keep the most expensive jobs scalable."""

import re

from pyspark.sql import functions as F
from siltline.curation.masters import summarise_raters
from siltline.curation.queries import (
    read_current_forms,
    read_reported_forms,
    read_current_responses,
)
from siltline.operators.ranking import number_rows
from siltline.sources.batch import iter_batches
from siltline.sources.delimited import DelimitedFormat
from siltline.sources.listing import list_files
from tests.support import get_physical_plan, override_spark_conf

FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": 10_000}


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (?:hash|range|Single|Round).*", plan)


def test_responses_are_scanned_once_and_shuffled_once_on_full_key(spark, data_dir):
    with override_spark_conf(spark, FULL_PLAN_SETTINGS):
        plan = get_physical_plan(read_current_responses(spark, data_dir))
    assert "In(raw_fileloaddate" in plan
    (shuffle,) = find_shuffles(plan)
    assert "qstestcd" in shuffle and plan.count("FileScan") == 1
    assert re.search("WindowGroupLimit.*Partial", plan) and "SortMergeJoin" not in plan


def test_rater_summary_reads_three_columns_and_uses_no_window(spark, data_dir):
    with override_spark_conf(spark, FULL_PLAN_SETTINGS):
        plan = get_physical_plan(summarise_raters(read_reported_forms(spark, data_dir)))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 3 and "Window" not in plan


def test_forms_with_ids_are_scanned_once_without_shuffle(spark, data_dir):
    with override_spark_conf(spark, FULL_PLAN_SETTINGS):
        plan = get_physical_plan(read_current_forms(spark, data_dir))
    plan_above_scan, _ = plan.split("form_reports.parquet")
    assert not find_shuffles(plan_above_scan)


def test_data_rows_with_different_headers_are_scanned_once_without_shuffle(
    spark, lake, put
):
    for index, header in enumerate(["a,b", "b;a", "c|a", "d"]):
        put(f"in/{index}.csv", f"{header}\n1")
    (batch,) = iter_batches(list_files(spark, lake.path("in")), DelimitedFormat())
    plan = get_physical_plan(DelimitedFormat().read(batch))
    data_plan, header_plan, _ = plan.split("FileScan")
    assert not find_shuffles(data_plan) and len(find_shuffles(header_plan)) == 1
    assert "crc32" in header_plan.partition("Exchange hashpartitioning")[2]
    assert not re.search("Python|Arrow", plan)


def test_global_row_numbering_avoids_nested_loop_join(spark):
    plan = get_physical_plan(number_rows(spark.range(100), [], ["id"], "n"))
    assert (
        not re.search("NestedLoop|Cartesian", plan)
        and "hashpartitioning(_slice" in plan
    )


def test_cut_points_avoid_single_partition_stage(spark):
    df = spark.range(100).withColumn("k", F.col("id") > 9)
    assert not re.search(
        "TakeOrdered|SinglePartition",
        get_physical_plan(number_rows(df, ["k"], ["id"], "n")),
    )
