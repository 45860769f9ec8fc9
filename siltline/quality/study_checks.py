"""Row-count checks for the study tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.curation.masters import MASTER_KEYS
from siltline.curation.responses import KEY_WITHIN_STUDY, get_source_study_name
from siltline.curation.scales import ANSWERED_FORM_KEY, SCALE_TERMS, get_scale_name
from siltline.curation.studies import StudyDirectory
from siltline.functions.values import contains_any
from siltline.lake.lakehouse import Lakehouse
from siltline.quality.reconcile import (
    CountCheck,
    matches_distinct_keys,
    matches_filtered_keys,
    matches_latest_snapshot,
    matches_valid_values,
)
from siltline.session import materialize


def get_answered_forms(responses: DataFrame) -> DataFrame:
    """Return the distinct forms in the responses, materialized so that checks share one scan."""
    return materialize(
        responses.select(*ANSWERED_FORM_KEY, "internal_study_name").distinct()
    )


def build_study_checks(
    lake: Lakehouse,
    raw_responses: DataFrame,
    raw_forms: DataFrame,
    directory: StudyDirectory,
    answered_forms: DataFrame,
) -> list[CountCheck]:
    """Build checks that reconcile each layer's study tables against their upstream layer."""
    forms = lake.table("transformed.forms").read()
    latest_responses = directory.latest_deliveries(
        raw_responses, get_source_study_name()
    )
    latest_forms = directory.latest_deliveries(raw_forms, F.col("protocol_number"))
    question_key = ["study_name", *KEY_WITHIN_STUDY]
    return [
        matches_distinct_keys("transformed.responses", latest_responses, question_key),
        CountCheck("transformed.forms", latest_forms),
        matches_latest_snapshot("curated.studies", directory.list_stack),
        *(
            matches_distinct_keys(f"curated.{level}", answered_forms, key)
            for level, key in MASTER_KEYS.items()
        ),
        matches_valid_values("curated.raters", forms, "rater_email_address"),
        matches_filtered_keys(
            "curated.scale_base",
            answered_forms,
            ANSWERED_FORM_KEY,
            "formnm",
            SCALE_TERMS,
        ),
    ]


def build_scale_result_check(answered_forms: DataFrame, scale: str) -> CountCheck:
    """Expect one row in a scale's result table per answered form of that scale."""
    table_name = f"curated.result_{scale}"
    return matches_filtered_keys(
        table_name, answered_forms, ANSWERED_FORM_KEY, "formnm", [scale]
    )


def build_study_scales_check(answered_forms: DataFrame) -> CountCheck:
    """Expect one row in ``curated.study_scales`` per listed study and scale that it uses."""
    scale_forms = filter_rating_scale_forms(answered_forms).withColumn(
        "scale", get_scale_name(F.col("formnm"))
    )
    return matches_distinct_keys(
        "curated.study_scales", scale_forms, ["internal_study_name", "scale"]
    )


def filter_rating_scale_forms(answered_forms: DataFrame) -> DataFrame:
    """Filter to rating scale forms, which are the forms that get a scale header row."""
    return answered_forms.where(contains_any(F.col("formnm"), SCALE_TERMS))
