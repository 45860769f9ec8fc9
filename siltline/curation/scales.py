"""Rating scale result tables, with one header per administered form and one column per question."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.curation.forms import FORM_KEY
from siltline.curation.responses import RESPONSE_KEY
from siltline.curation.studies import STUDY_ATTRIBUTES
from siltline.functions.names import (
    clean_name,
    clean_name_expr,
    quoted_col,
    make_unique_name,
)
from siltline.functions.values import (
    blank_to_null,
    contains_any,
    row_sum,
    row_sum_ignoring_nulls,
    row_uuid,
)
from siltline.lake.lakehouse import Lakehouse
from siltline.operators.pivot import discover_labels, pivot_latest
from siltline.session import checkpoint, run_concurrently

# Form name substrings that identify a rating scale, and the scales that get a result table.
SCALE_TERMS = ("ADAS", "ADCS", "CDR", "MMSE", "WAIS", "Mini-Mental")
RESULT_SCALES = ("ADAS", "ADL", "CDR", "MMSE", "WAIS")
# A form is assigned the first of these that its name contains, so every header has a scale.
SCALES = (*RESULT_SCALES, *(term for term in SCALE_TERMS if term not in RESULT_SCALES))

MMSE_QUESTIONS = (
    "Place (Town)",
    "Word-Recall",
    "Count Back",
    "Copy/Draw",
    "Follows Steps?",
    "Rater's Note",
)

HEADER_ID = "uform_pk"
ANSWERED_FORM_KEY = RESPONSE_KEY[:-1]

_SCORE_PATTERN = r"\A *-?[0-9]{1,6}(\.[0-9]{1,2})? *\z"
_TOTAL_TYPE = "decimal(12,2)"


def build_scale_headers(
    responses: DataFrame, terms: Sequence[str] = SCALE_TERMS
) -> DataFrame:
    """Return one row per administered form whose name contains any of the terms."""
    return (
        responses.where(contains_any(F.col("formnm"), terms))
        .groupBy(*ANSWERED_FORM_KEY, *STUDY_ATTRIBUTES)
        .count()
        .toDF(*FORM_KEY, *STUDY_ATTRIBUTES, "response_count")
    )


def write_scale_headers(lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Write ``curated.scale_base``, with an id per header."""
    headers = build_scale_headers(responses).withColumn(HEADER_ID, row_uuid())
    return lake.table("curated.scale_base").replace(headers)


def get_scale_name(form_name: Column) -> Column:
    """Return the scale that matches a form name, or null if there is no match."""
    return F.coalesce(*(F.when(form_name.contains(scale), scale) for scale in SCALES))


def study_scales(headers: DataFrame) -> DataFrame:
    """Count distinct form names and administrations per listed study and scale."""
    form_counts = headers.groupBy("internal_study_name", "form_name").count().dropna()
    return (
        form_counts.withColumn("scale", get_scale_name(F.col("form_name")))
        .groupBy("internal_study_name", "scale")
        .agg(F.count("*").alias("form_names"), F.sum("count").alias("administrations"))
    )


def pivot_selected_questions(
    responses: DataFrame, scale: str, questions: Sequence[str]
) -> DataFrame:
    """Pivot a scale's responses to one row per form and one column per given question label."""
    columns = {question: clean_name(question.lower()) for question in questions}
    return _pivot_responses(responses, scale, F.col("qstest"), columns)


def pivot_all_questions(
    responses: DataFrame, scales: Sequence[str]
) -> dict[str, DataFrame]:
    """Pivot each scale's responses to one row per form and one column per question found.

    Labels that differ only in case or punctuation share a column. The questions for all scales
    are discovered in a single scan.
    """
    label = blank_to_null(clean_name_expr(F.lower("qstest")))
    form_questions = checkpoint(responses.select("formnm", "qstest").distinct())
    reserved = [*FORM_KEY, *ANSWERED_FORM_KEY, *STUDY_ATTRIBUTES, HEADER_ID]
    results = {}
    for scale in scales:
        labels = discover_labels(_filter_by_scale(form_questions, scale), label)
        used_names = reserved + labels
        columns = {
            name: make_unique_name(name, used_names) if name in reserved else name
            for name in labels
        }
        results[scale] = _pivot_responses(responses, scale, label, columns)
    return results


def with_header_ids(results: DataFrame, headers: DataFrame) -> DataFrame:
    """Join header IDs onto the results, dropping rows with no matching header."""
    return results.join(headers.select(*FORM_KEY, HEADER_ID), list(FORM_KEY))


def write_result_tables(
    lake: Lakehouse,
    headers: DataFrame,
    responses: DataFrame,
    scales: Sequence[str] = RESULT_SCALES,
) -> dict[str, DataFrame]:
    """Overwrite ``curated.result_<scale>`` for each scale. A new question adds a column."""

    def write_table(scale: str, results: DataFrame) -> DataFrame:
        table = lake.table(f"curated.result_{clean_name(scale)}")
        return table.replace(with_header_ids(results, headers))

    jobs = [
        partial(write_table, *item)
        for item in pivot_all_questions(responses, scales).items()
    ]
    return dict(zip(scales, run_concurrently(lake.spark, jobs)))


def compute_total_scores(results: DataFrame, items: Sequence[str]) -> DataFrame:
    """Sum the item columns for each form. Answers that are not plain numbers count as missing.

    ``strict_total`` is null if an item is missing, while ``lenient_total`` counts it as 0.
    """
    scores = [
        F.when(
            quoted_col(item).rlike(_SCORE_PATTERN),
            quoted_col(item).try_cast("decimal(8,2)"),
        )
        for item in items
    ]
    return results.select(
        *FORM_KEY,
        row_sum(scores).cast(_TOTAL_TYPE).alias("strict_total"),
        row_sum_ignoring_nulls(scores).cast(_TOTAL_TYPE).alias("lenient_total"),
    )


def _filter_by_scale(responses: DataFrame, scale: str) -> DataFrame:
    return responses.where(F.col("formnm").contains(scale))


def _pivot_responses(
    responses: DataFrame, scale: str, label: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per form. For duplicate labels, keep the question with the highest code."""
    group_cols = [*ANSWERED_FORM_KEY, *STUDY_ATTRIBUTES]
    pivoted = pivot_latest(
        _filter_by_scale(responses, scale),
        group_cols,
        label,
        "qsorres",
        "qstestcd",
        columns,
    )
    return pivoted.withColumnsRenamed(dict(zip(ANSWERED_FORM_KEY, FORM_KEY)))
