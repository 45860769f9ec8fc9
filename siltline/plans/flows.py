"""Pipelines that extract a source and load it into its bronze table."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from siltline.bronze.loader import LoadReport, load_bronze
from siltline.bronze.task import INCREMENTAL, BronzeTask
from siltline.extract.job import ExtractTask, extract
from siltline.functions.names import clean_name
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.merging import MergeCounts, delete_missing_keys
from siltline.operators.schema import rename_columns

log = logging.getLogger(__name__)


def extract_and_load(
    lake: Lakehouse,
    source: ExtractTask,
    target: BronzeTask,
    run_time: datetime,
    tables: Mapping[str, DataFrame] | None = None,
) -> LoadReport:
    """Run one extract and load cycle. The load starts only after the extract has completed."""
    extract(lake, source, run_time, tables)
    return load_bronze(lake, target, run_time)


def repair_from_full_extract(
    lake: Lakehouse,
    source: ExtractTask,
    target: BronzeTask,
    run_time: datetime,
    tables: Mapping[str, DataFrame] | None = None,
) -> MergeCounts:
    """Reconcile an incrementally loaded table with its source using a full extract.

    Incremental loads miss rows committed behind the watermark, updates that do not change the
    watermark column, and deletes. The full extract is landed and merged like any incremental
    batch, so unchanged rows keep their lineage. Rows whose key is null or missing from the
    extract are then deleted.
    """
    if target.load_type != INCREMENTAL:
        raise ValueError("only a keyed table can be repaired")
    extract_result = extract(
        lake, replace(source, incremental_column=None), run_time, tables
    )
    merge_counts = load_bronze(lake, target, run_time).rows
    extract_df = rename_columns(
        lake.spark.read.parquet(extract_result.path), clean_name
    )
    keys = {key: key for key in target.keys}
    deleted_count = delete_missing_keys(
        lake.table(target.table_name), extract_df, keys
    ).deleted
    counts = replace(merge_counts, kept=0, deleted=deleted_count)
    log.info("%s repaired: %s", target.table_name, counts)
    return counts
