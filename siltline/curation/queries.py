"""Queries that build the curated and reporting tables of a study dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.curation import assessments, review_system, scales
from siltline.curation.forms import FORM_KEY, get_current_forms, get_reported_forms
from siltline.curation.masters import MASTER_KEYS, summarise_raters, write_master_tables
from siltline.curation.reporting import (
    PRODUCT_SALES_SQL,
    publish_report,
    publish_study_reports,
)
from siltline.curation.responses import (
    RESPONSE_ID,
    RESPONSE_KEY,
    diff_answers,
    get_current_responses,
    write_responses,
)
from siltline.curation.reviews import write_reported_reviews
from siltline.curation.studies import STUDY_ATTRIBUTES, publish_latest_upload
from siltline.dataset import JULY, OCTOBER, YEAR_END
from siltline.functions.names import quoted_col
from siltline.functions.times import seconds_between
from siltline.functions.values import contains_any
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import RAW_ROW_ID, ROW_ID
from siltline.operators import aggregates
from siltline.operators.schema import union_sources
from siltline.operators.snapshots import loaded_before
from siltline.session import materialize, run_concurrently

MMSE_SCORED_ITEMS = (
    "place_town",
    "wordrecall",
    "count_back",
    "copy_draw",
    "follows_steps",
)


def read_current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current responses without materialising them, so column pruning still applies."""
    raw_df = dataset.read_table(spark, data_dir, "scale_responses")
    return get_current_responses(raw_df, dataset.load_study_directory(spark, data_dir))


def read_current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current forms without materialising them."""
    raw_df = dataset.read_table(spark, data_dir, "form_reports")
    return get_current_forms(raw_df, dataset.load_study_directory(spark, data_dir))


def read_reported_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current forms, skipping the expensive step of filling missing ids."""
    raw_df = dataset.read_table(spark, data_dir, "form_reports")
    return get_reported_forms(raw_df, dataset.load_study_directory(spark, data_dir))


def read_tests_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current computerised tests and the labelled outcomes."""
    raw_tests, outcomes, labels = (
        dataset.read_table(spark, data_dir, name)
        for name in ("assessment_tests", "test_outcomes", "outcome_labels")
    )
    return assessments.get_current_tests(raw_tests), assessments.join_outcome_labels(
        outcomes, labels
    )


def curate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master response table."""
    table = Lakehouse.scratch(spark).table("transformed.responses")
    return write_responses(table, read_current_responses(spark, data_dir)).drop(
        RESPONSE_ID
    )


def refresh_curated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the October snapshot of the response table and return the changed answers."""
    table = Lakehouse.scratch(spark).table("transformed.responses")
    raw_df = dataset.read_table(spark, data_dir, "scale_responses")
    directory = dataset.load_study_directory(spark, data_dir)
    before = write_responses(
        table, get_current_responses(loaded_before(raw_df, OCTOBER), directory)
    )
    return diff_answers(
        before, write_responses(table, get_current_responses(raw_df, directory))
    )


def curate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master form table."""
    return (
        Lakehouse.scratch(spark)
        .table("transformed.forms")
        .replace(read_current_forms(spark, data_dir))
    )


def curate_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest upload of the study list."""
    table = Lakehouse.scratch(spark).table("curated.studies")
    raw_df = dataset.read_table(spark, data_dir, "study_list")
    studies = publish_latest_upload(table, raw_df, "study_pk")
    return studies.select(RAW_ROW_ID, "protocol_number", *STUDY_ATTRIBUTES)


def curate_master_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site, subject and visit tables, and return their union."""
    tables = write_master_tables(
        Lakehouse.scratch(spark), read_current_responses(spark, data_dir)
    )
    tagged_dfs = (df.withColumn("master", F.lit(level)) for level, df in tables.items())
    return union_sources(tagged_dfs).select(
        "master", *MASTER_KEYS["visits"], "response_count"
    )


def curate_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rater table."""
    table = Lakehouse.scratch(spark).table("curated.raters")
    return table.replace(summarise_raters(read_reported_forms(spark, data_dir)))


def curate_scale_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the header table of administered rating scales."""
    headers = scales.write_scale_headers(
        Lakehouse.scratch(spark), read_current_responses(spark, data_dir)
    )
    return headers.drop(scales.HEADER_ID)


def curate_study_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of rating scale usage for each study in the study list."""
    usage = scales.study_scales(
        scales.build_scale_headers(read_current_responses(spark, data_dir))
    )
    return Lakehouse.scratch(spark).table("curated.study_scales").replace(usage)


def pivot_scale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the MMSE result table, with a column for each of its six standard questions."""
    table = Lakehouse.scratch(spark).table("curated.result_mmse")
    return table.replace(_mmse_results(spark, data_dir))


def compute_mmse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each MMSE form's strict total and lenient total (missing items count as zero)."""
    return scales.compute_total_scores(
        _mmse_results(spark, data_dir), MMSE_SCORED_ITEMS
    )


def curate_scale_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five wide scale tables, and return their non-null answers in long format."""
    lake = Lakehouse.scratch(spark)
    responses = materialize(
        read_current_responses(spark, data_dir)
        .where(contains_any(F.col("formnm"), scales.SCALE_TERMS))
        .select(*RESPONSE_KEY, "qstest", "qsorres", *STUDY_ATTRIBUTES)
    )
    headers = scales.write_scale_headers(lake, responses)

    def unpivot_answers(scale: str, wide_df: DataFrame) -> DataFrame:
        questions = wide_df.drop(*headers.columns).columns
        answers = F.map_from_arrays(
            F.lit(questions), F.array(*map(quoted_col, questions))
        )
        entries = F.explode(answers.cast("map<string, string>")).alias(
            "column_name", "answer"
        )
        return wide_df.select(F.lit(scale).alias("scale"), *FORM_KEY, entries)

    tables = scales.write_result_tables(lake, headers, responses)
    return union_sources(unpivot_answers(*table) for table in tables.items()).where(
        "answer IS NOT NULL"
    )


def pivot_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table of the Card Match test, and return its standard measures."""
    results = assessments.pivot_test_measures(
        *read_tests_and_outcomes(spark, data_dir), "Card Match"
    )
    stored_df = (
        Lakehouse.scratch(spark).table("curated.result_card_match").replace(results)
    )
    return stored_df.select(
        *assessments.TEST_KEY_COLUMNS,
        RAW_ROW_ID,
        *assessments.STANDARD_COLUMNS.values()
    )


def compute_move_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's total duration, total moves and moves per second across all tests."""
    tests = assessments.get_latest_extracts(
        dataset.read_table(spark, data_dir, "assessment_tests")
    )
    duration_seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    subject_key = ["source_table", "subject_id"]
    return aggregates.rate_per_group(
        tests, subject_key, duration_seconds, F.col("move_count"), "moves"
    )


def standardise_study_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the study name of each computerised test to its protocol number."""
    tests = dataset.read_table(spark, data_dir, "assessment_tests").select(
        ROW_ID, "study_name"
    )
    return dataset.load_study_directory(spark, data_dir).find_protocols(tests)


def overwrite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mid-year sales by order, then overwrite the report with year-end sales by product."""
    lake = Lakehouse.scratch(spark)
    by_order_sql = (
        "SELECT order_id, count(*) AS line_count FROM order_lines GROUP BY order_id"
    )
    for query, as_of in ((by_order_sql, JULY), (PRODUCT_SALES_SQL, YEAR_END)):
        order_lines = dataset.order_lines(spark, data_dir, as_of)
        report = publish_report(lake, "sales", query, {"order_lines": order_lines})
    return report


def load_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the dataset, publish the study reports and return the study progress report."""
    lake = Lakehouse.scratch(spark)
    directory = dataset.load_study_directory(spark, data_dir)
    current_responses = get_current_responses(
        dataset.read_table(spark, data_dir, "scale_responses"), directory
    )
    forms = get_current_forms(
        dataset.read_table(spark, data_dir, "form_reports"), directory
    )
    tests, outcomes = read_tests_and_outcomes(spark, data_dir)
    responses = write_responses(lake.table("transformed.responses"), current_responses)
    jobs = [
        lambda: lake.table("transformed.forms").replace(forms),
        lambda: write_master_tables(lake, responses),
        lambda: scales.write_scale_headers(lake, responses),
        lambda: assessments.write_test_scores(lake, tests, outcomes, directory),
    ]
    run_concurrently(spark, jobs)
    return publish_study_reports(lake, directory)["study_progress"]


def curate_review_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the review system and build its tables; return each review with its lead's name."""
    lake = Lakehouse.scratch(spark)
    directory = dataset.load_study_directory(spark, data_dir)
    table_names = (*review_system.RAW_REVIEW_TABLES, "form_reports")
    raw_tables = {
        name: dataset.read_table(spark, data_dir, name) for name in table_names
    }
    mirror_tables = review_system.mirror_review_system(lake, raw_tables, YEAR_END)
    forms = get_reported_forms(raw_tables["form_reports"], directory)
    tables = review_system.write_review_tables(lake, mirror_tables, forms, directory)
    reviews = tables["scale_reviews"]
    return reviews.join(tables["leads"], "lead_id", "left").select(
        *reviews.columns, "lead_name"
    )


def curate_reported_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive reviews from form reports, with reason and change counts and the site's top rater."""
    reports = dataset.read_table(spark, data_dir, "form_reports")
    tables = write_reported_reviews(Lakehouse.scratch(spark), reports)
    reviews = tables["reported_reviews"]
    for name in ("review_reasons", "form_changes"):
        counts = tables[name].groupBy("review_id").agg(F.count("*").alias(name))
        reviews = reviews.join(counts, "review_id", "left").fillna({name: 0})
    with_top_rater = reviews.join(
        tables["busiest_raters"], ["protocol_number", "site_number"], "left"
    )
    return with_top_rater.select(*reviews.columns, "busiest_rater")


def _mmse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.pivot_selected_questions(
        read_current_responses(spark, data_dir), "MMSE", scales.MMSE_QUESTIONS
    )
