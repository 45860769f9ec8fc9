"""Audits that explain differences between sources, feeds and layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.curation.forms import FORM_KEY
from siltline.curation.responses import KEY_WITHIN_STUDY, get_source_study_name
from siltline.curation.scales import ANSWERED_FORM_KEY
from siltline.curation.studies import StudyDirectory, StudyNameMapping
from siltline.functions.values import composite_key, all_not_null, is_present
from siltline.lineage import FILE_DATE, FILE_NAME, INGESTED_AT
from siltline.operators.aggregates import count_keys
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.changes import join_states, rows_differ
from siltline.operators.graph import resolve_chains
from siltline.session import checkpoint, materialize


def count_delivery_rows(date_counts_df: DataFrame) -> DataFrame:
    """Aggregate a ``count`` per study and file date into current and superseded rows per study."""
    current_count = F.max_by("count", FILE_DATE)
    return date_counts_df.groupBy("study_name").agg(
        F.max(FILE_DATE).alias("latest_date"),
        current_count.alias("current_rows"),
        (F.sum("count") - current_count).alias("superseded_rows"),
    )


def find_backdated_deliveries(
    raw_df: DataFrame, name_col: Column, name_mapping: StudyNameMapping
) -> DataFrame:
    """Find files loaded after their study's current delivery but dated before it.

    Curation selects by file date, so these files never reach the curated tables. They are often
    corrections with no date in the file name, which the sender probably assumes were applied.
    """
    files_df = checkpoint(
        name_mapping.standardise(raw_df, name_col)
        .where("study_name IS NOT NULL")
        .groupBy("study_name", FILE_NAME, FILE_DATE)
        .agg(F.max(INGESTED_AT).alias("loaded_at"), F.count("*").alias("row_count"))
    )
    latest_expr = F.max(F.struct(FILE_DATE, "loaded_at")).alias("current")
    current = F.col("current")
    return (
        files_df.join(
            broadcast_if_small(files_df.groupBy("study_name").agg(latest_expr)),
            "study_name",
        )
        .where(
            (F.col(FILE_DATE) < current[FILE_DATE])
            & (F.col("loaded_at") > current.loaded_at)
        )
        .select(*files_df.columns, current[FILE_DATE].alias("latest_date"))
    )


def explain_response_counts(
    raw_df: DataFrame, name_mapping: StudyNameMapping
) -> DataFrame:
    """Break down raw responses per study into superseded, null-key, duplicate and curated counts."""
    responses_df = name_mapping.standardise(raw_df, get_source_study_name()).where(
        "study_name IS NOT NULL"
    )
    delivery_counts_df = broadcast_if_small(
        count_delivery_rows(responses_df.groupBy("study_name", FILE_DATE).count())
    )
    current_df = responses_df.withColumnRenamed(FILE_DATE, "latest_date").join(
        delivery_counts_df, ["study_name", "latest_date"], "left_semi"
    )
    key_counts_df = count_keys(
        current_df.where(all_not_null(KEY_WITHIN_STUDY)),
        ["study_name"],
        {"keys": KEY_WITHIN_STUDY},
    )
    valid_row_count = F.coalesce("row_count", F.lit(0))
    distinct_key_count = F.coalesce("keys", F.lit(0))
    return delivery_counts_df.join(key_counts_df, "study_name", "left").select(
        "study_name",
        "latest_date",
        (F.col("current_rows") + F.col("superseded_rows")).alias("raw_rows"),
        "superseded_rows",
        (F.col("current_rows") - valid_row_count).alias("null_key_rows"),
        (valid_row_count - distinct_key_count).alias("duplicate_rows"),
        distinct_key_count.alias("curated_rows"),
    )


def find_unmatched_forms(forms_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Find forms that have only a report (``no_responses``) or only responses (``no_report``)."""
    reported_df = forms_df.where(all_not_null(FORM_KEY)).select(
        *FORM_KEY, F.lit(True).alias("reported")
    )
    answered_df = responses_df.select(*ANSWERED_FORM_KEY, F.lit(False))
    counts_df = (
        reported_df.union(answered_df)
        .groupBy(*FORM_KEY)
        .agg(F.count_if("reported").alias("reports"), F.count("*").alias("row_count"))
    )
    report_count = F.col("reports")
    finding = F.when(report_count == 0, "no_report").when(
        report_count == F.col("row_count"), "no_responses"
    )
    return counts_df.where(finding.isNotNull()).select(
        *FORM_KEY, finding.alias("finding"), "row_count"
    )


def find_unlisted_names(
    raw_df: DataFrame, name_col: Column, directory: StudyDirectory
) -> DataFrame:
    """Find source names that do not map to a listed study, with their row and file counts."""
    file_counts_df = raw_df.groupBy(
        name_col.alias("source_name"), FILE_NAME, FILE_DATE
    ).count()
    name_counts_df = (
        file_counts_df.where(F.col("source_name").isNotNull())
        .groupBy("source_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct(FILE_NAME).alias("file_count"),
            F.max(FILE_DATE).alias("latest_date"),
        )
    )
    return (
        directory.standardise(name_counts_df, F.col("source_name"))
        .join(
            directory.studies,
            F.col("study_name") == F.col("protocol_number"),
            "left_anti",
        )
        .select("source_name", "study_name", "row_count", "file_count", "latest_date")
    )


def resolve_name_chains(name_mapping: StudyNameMapping, raw_df: DataFrame) -> DataFrame:
    """Resolve each mapped name to its final name by following the mapping transitively.

    Curation applies the mapping only once, so multiple hops or a cycle indicate an entry that
    needs fixing. ``response_rows`` is the number of responses affected.
    """
    chains_df = resolve_chains(name_mapping.mapping.toDF("node", "successor"))
    name_counts_df = raw_df.groupBy(get_source_study_name().alias("node")).count()
    return chains_df.join(name_counts_df, "node", "left").select(
        F.col("node").alias("source_name"),
        F.col("end").alias("final_name"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("circular"),
        F.coalesce("count", F.lit(0)).alias("response_rows"),
    )


def audit_merge_key(raw_df: DataFrame, key: str) -> DataFrame:
    """Classify each candidate key value as ``missing``, ``repeated`` within a file, or ``ok``."""
    key_col = F.col(key)
    status = (
        F.when(~is_present(key_col) | (key_col == ""), "missing")
        .when(F.col("most_in_one_file") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        raw_df.groupBy(key, FILE_NAME)
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("count").alias("most_in_one_file"),
        )
        .withColumn("verdict", status)
    )


def find_key_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find composite keys that collide when concatenated. ``df`` must be unique on ``keys``."""
    key_cols = [F.col(key) for key in keys]
    keys_df = materialize(df.select(*keys)).withColumn("ck", composite_key(key_cols))
    collisions_df = (
        keys_df.groupBy("ck")
        .agg(F.count("*").alias("keys_sharing"))
        .where("keys_sharing > 1")
    )
    return keys_df.join(broadcast_if_small(collisions_df), "ck").select(
        *keys, "ck", "keys_sharing", composite_key(key_cols, "|").alias("separated_key")
    )


def find_load_discrepancies(
    source_df: DataFrame, bronze_df: DataFrame, keys: Sequence[str], watermark_col: str
) -> DataFrame:
    """Find the keys for which an incrementally loaded table differs from its source.

    A row is ``missing`` if it was committed behind the watermark, ``stale`` if it changed without
    an update to ``watermark_col``, and ``deleted`` if it is no longer in the source. Rows with a
    null key are excluded.
    """
    bronze_row = F.col("old")
    source_row = F.col("new")
    has_key = all_not_null(keys)
    finding = (
        F.when(bronze_row.isNull(), "missing")
        .when(source_row.isNull(), "deleted")
        .when(
            rows_differ(bronze_row, source_row, source_df.drop(*keys).schema.fields),
            "stale",
        )
    )
    return (
        join_states(
            bronze_df.where(has_key).select(source_df.columns),
            source_df.where(has_key),
            keys,
            "full",
        )
        .select(
            *keys,
            finding.alias("finding"),
            source_row[watermark_col].alias("source_modified"),
            bronze_row[watermark_col].alias("bronze_modified"),
        )
        .where(F.col("finding").isNotNull())
    )
