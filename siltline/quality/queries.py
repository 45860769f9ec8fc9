"""Data quality checks and audits for a study dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.curation import scales
from siltline.curation.forms import get_current_forms, get_reported_forms
from siltline.curation.masters import summarise_raters, write_master_tables
from siltline.curation.queries import read_current_responses, read_tests_and_outcomes
from siltline.curation.responses import (
    KEY_WITHIN_STUDY,
    RESPONSE_KEY,
    get_current_responses,
    get_source_study_name,
    write_responses,
)
from siltline.curation.studies import (
    STUDY_ATTRIBUTES,
    StudyNameMapping,
    publish_latest_upload,
)
from siltline.dataset import OCTOBER
from siltline.functions.times import time_literal
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import FILE_NAME
from siltline.operators.aggregates import count_keys, approx_count_distinct_keys
from siltline.operators.snapshots import loaded_before
from siltline.quality import audits, thresholds
from siltline.quality.preview import preview_layer
from siltline.quality.reconcile import reconcile
from siltline.quality.study_checks import (
    get_answered_forms,
    build_scale_result_check,
    build_study_checks,
    build_study_scales_check,
    filter_rating_scale_forms,
)
from siltline.session import materialize, run_concurrently

RAW_TABLES = (
    "scale_responses",
    "form_reports",
    "study_list",
    "study_mapping",
    "assessment_tests",
)
SUBJECT_KEY = KEY_WITHIN_STUDY[:2]
DECEMBER = datetime(2024, 12, 1)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile nine tables against their sources, with responses built as of 1 December.

    The responses check therefore shows whether later deliveries have made that table stale.
    """
    lake = Lakehouse.scratch(spark)
    directory = dataset.load_study_directory(spark, data_dir)
    raw_responses = dataset.read_table(spark, data_dir, "scale_responses")
    raw_forms = dataset.read_table(spark, data_dir, "form_reports")
    stale_responses = get_current_responses(
        loaded_before(raw_responses, DECEMBER), directory
    )
    responses = write_responses(lake.table("transformed.responses"), stale_responses)

    def build_form_tables() -> None:
        forms = lake.table("transformed.forms").replace(
            get_current_forms(raw_forms, directory)
        )
        lake.table("curated.raters").replace(summarise_raters(forms))

    def build_scale_tables() -> None:
        headers = scales.write_scale_headers(lake, responses)
        scales.write_result_tables(lake, headers, responses, ["ADL"])

    def build_master_tables() -> None:
        publish_latest_upload(
            lake.table("curated.studies"), directory.list_stack, "study_pk"
        )
        write_master_tables(lake, responses)

    jobs = [
        build_form_tables,
        build_scale_tables,
        build_master_tables,
        lambda: get_answered_forms(responses),
    ]
    *_, answered_forms = run_concurrently(spark, jobs)
    checks = build_study_checks(
        lake, raw_responses, raw_forms, directory, answered_forms
    )
    checks.append(build_scale_result_check(answered_forms, "ADL"))
    return reconcile(lake, checks).drop("check_no")


def reconcile_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scale tables as of 1 December, and again after rebuilding them.

    Both runs derive expected counts from all deliveries, so the first shows which tables are stale.
    """
    lake = Lakehouse.scratch(spark)
    directory = dataset.load_study_directory(spark, data_dir)
    raw_responses = dataset.read_table(spark, data_dir, "scale_responses")
    answered_forms = get_answered_forms(get_current_responses(raw_responses, directory))
    checks = [
        build_scale_result_check(answered_forms, scale)
        for scale in scales.RESULT_SCALES
    ]
    checks.append(build_study_scales_check(answered_forms))

    reports = []
    for check_no, deliveries in enumerate(
        [loaded_before(raw_responses, DECEMBER), raw_responses], 1
    ):
        scale_df = filter_rating_scale_forms(
            get_current_responses(deliveries, directory)
        )
        responses = materialize(
            scale_df.select(*RESPONSE_KEY, "qstest", "qsorres", *STUDY_ATTRIBUTES)
        )
        headers = scales.write_scale_headers(lake, responses)
        scales.write_result_tables(lake, headers, responses)
        lake.table("curated.study_scales").replace(scales.study_scales(headers))
        report = reconcile(lake, checks).withColumn("check_no", F.lit(check_no))
        reports.append(materialize(report.drop("layer")))
    return reports[0].union(reports[1])


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-row preview of each table in the raw layer."""
    lake = Lakehouse.scratch(spark)
    dataset.attach_raw_tables(lake, data_dir, *RAW_TABLES)
    return preview_layer(lake, "raw")


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and exact distinct subject and key counts per response file."""
    return count_keys(
        dataset.read_table(spark, data_dir, "scale_responses"),
        [FILE_NAME],
        complete={"subjects": SUBJECT_KEY, "complete_keys": KEY_WITHIN_STUDY},
        with_nulls={"all_keys": KEY_WITHIN_STUDY},
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct subjects, forms and questions per source study name."""
    keys = {
        "subjects": SUBJECT_KEY,
        "forms": KEY_WITHIN_STUDY[:4],
        "questions": KEY_WITHIN_STUDY,
    }
    raw_responses = dataset.read_table(spark, data_dir, "scale_responses")
    with_name = raw_responses.withColumn("source_name", get_source_study_name())
    return approx_count_distinct_keys(
        with_name.where("source_name IS NOT NULL"), ["source_name"], keys
    )


def reconcile_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw and curated response counts for each study."""
    name_mapping = StudyNameMapping(
        dataset.read_table(spark, data_dir, "study_mapping")
    )
    raw_responses = dataset.read_table(spark, data_dir, "scale_responses")
    return audits.explain_response_counts(raw_responses, name_mapping)


def unseen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find response files that arrived last but are ignored due to an older or missing date."""
    name_mapping = StudyNameMapping(
        dataset.read_table(spark, data_dir, "study_mapping")
    )
    raw_responses = dataset.read_table(spark, data_dir, "scale_responses")
    return audits.find_backdated_deliveries(
        raw_responses, get_source_study_name(), name_mapping
    )


def forms_responses_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms that appear in only one of the form and response feeds."""
    directory = dataset.load_study_directory(spark, data_dir)
    return audits.find_unmatched_forms(
        get_reported_forms(
            dataset.read_table(spark, data_dir, "form_reports"), directory
        ),
        get_current_responses(
            dataset.read_table(spark, data_dir, "scale_responses"), directory
        ),
    )


def unmapped_study_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study names in either feed that do not map to an entry in the study list."""
    directory = dataset.load_study_directory(spark, data_dir)
    feeds = {
        "responses": ("scale_responses", get_source_study_name()),
        "forms": ("form_reports", F.col("protocol_number")),
    }
    responses, forms = (
        audits.find_unlisted_names(
            dataset.read_table(spark, data_dir, table), name_col, directory
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, (table, name_col) in feeds.items()
    )
    return responses.union(forms)


def resolve_study_name_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mapped name through its rename chain, reporting any cycle it reaches."""
    name_mapping = StudyNameMapping(
        dataset.read_table(spark, data_dir, "study_mapping")
    )
    return audits.resolve_name_chains(
        name_mapping, dataset.read_table(spark, data_dir, "scale_responses")
    )


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reported form ID is safe to use as a merge key."""
    reports = dataset.read_table(spark, data_dir, "form_reports")
    return audits.audit_merge_key(reports, "visit_form_id")


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose composite keys collide when concatenated."""
    return audits.find_key_collisions(
        read_current_responses(spark, data_dir), RESPONSE_KEY
    )


def learn_unusual_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn score thresholds from tests before October, and flag outliers among later scores."""
    lake = Lakehouse.scratch(spark)
    key = thresholds.THRESHOLD_KEY
    scores = materialize(
        thresholds.get_finite_scores(*read_tests_and_outcomes(spark, data_dir))
    )
    is_training = F.col("started_at") < time_literal(OCTOBER)
    limits = lake.table("curated.score_limits").replace(
        thresholds.learn_thresholds(scores.where(is_training))
    )
    evaluated_df = thresholds.flag_scores(scores.where(~is_training), limits)
    lake.table("curated.unusual_scores").replace(
        evaluated_df.where("unusual").drop("unusual")
    )
    counts = evaluated_df.groupBy(*key).agg(
        F.count("*").alias("later_count"), F.count_if("unusual").alias("flagged_count")
    )
    return (
        limits.join(counts, key, "left")
        .fillna(0, ["later_count", "flagged_count"])
        .select(
            *key,
            "train_count",
            "later_count",
            "low_limit",
            "high_limit",
            "flagged_count"
        )
    )
