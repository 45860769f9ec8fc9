"""Tests for table mirroring, curation and data quality checks on synthetic data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from siltline.curation import assessments, review_system, reviews, scales
from siltline.curation.reporting import publish_report
from siltline.curation.responses import RESPONSE_KEY, diff_answers, write_responses
from siltline.curation.studies import STUDY_ATTRIBUTES
from siltline.lake.merging import MergeCounts
from siltline.quality import reconcile, thresholds
from siltline.quality.preview import preview_layer
from siltline.transform.mirror import MirrorSpec, mirror_products, mirror_raw_table
from tests.support import assert_rows, override_spark_conf

MONDAY = datetime(2025, 1, 13)
TUESDAY = datetime(2025, 1, 14)
RAW_SCHEMA = "ID int, TEST string, RAW_PK string, RAW_FILENAME string"


@pytest.fixture
def answers(frame):
    """Return a factory that builds one visit's curated responses from (form, code, label, answer) rows."""

    def build_responses(*rows):
        constant_columns = {
            name: F.lit("x") for name in (*RESPONSE_KEY[:4], *STUDY_ATTRIBUTES)
        }
        schema = "formnm string, qstestcd string, qstest string, qsorres string"
        return frame(schema, *rows).withColumns(constant_columns)

    return build_responses


def test_mirror_syncs_source_changes(lake, frame):
    spec = MirrorSpec("transformed.tests")
    initial_df = frame(
        RAW_SCHEMA, (1, "a", "p1", "f"), (2, "b", "p2", "f"), (3, "c", "p3", "f")
    )
    mirror_raw_table(lake, spec, initial_df, MONDAY)
    updated_df = frame(
        RAW_SCHEMA, (1, "a", "p4", "g"), (2, "lost", "p5", "g"), (2, None, "p6", "g")
    )
    updated_df = updated_df.withColumn("NewColumn", F.lit(1))
    assert mirror_raw_table(lake, spec, updated_df, TUESDAY) == MergeCounts(
        0, 1, 1, 0, 1
    )
    assert mirror_raw_table(
        lake, spec, updated_df, datetime(2026, 1, 1)
    ) == MergeCounts(0, 0, 2, 0, 0)
    expected = [
        (1, "a", "p1", "I", MONDAY, None),
        (2, None, "p6", "U", MONDAY, TUESDAY),
    ]
    assert_rows(lake.table(spec.table_name).read(), expected)


def test_ids_do_not_collide_across_products(lake, frame):
    spec = MirrorSpec(
        "transformed.tests", "id int, healthcare_product_name string, test string"
    )
    sources = {
        f"{name}_dbo_test": frame(RAW_SCHEMA, (1, name, "p", "f"))
        for name in ("a", "b", "c")
    }
    mirror_products(lake, spec, sources, MONDAY)
    expected = [(1, name, name, "I", MONDAY, None) for name in ("a", "b", "c")]
    assert_rows(lake.table(spec.table_name).read(), expected)
    with pytest.raises(ValueError, match="at least one"):
        mirror_products(lake, spec, {}, TUESDAY)


def test_response_refresh_preserves_surrogate_keys(lake, answers):
    table = lake.table("transformed.responses")
    before_df = write_responses(
        table, answers(("F", "1", "q", "a"), ("F", "2", "q", None))
    )
    after_df = write_responses(
        table, answers(("F", "1", "q", None), ("F", "3", "q", None))
    )
    ids = [
        {row.qstestcd: row.qs_pk for row in df.collect()}
        for df in (before_df, after_df)
    ]
    assert ids[0]["1"] == ids[1]["1"] and len({*ids[0].values(), *ids[1].values()}) == 3
    changes_df = diff_answers(before_df, after_df).select(
        "qstestcd", "change_kind", "old_answer"
    )
    assert_rows(
        changes_df,
        [("1", "corrected", "a"), ("2", "withdrawn", None), ("3", "added", None)],
    )


def test_new_question_adds_result_column(lake, answers):
    def write_and_get_results(*rows):
        responses_df = answers(*rows)
        headers_df = scales.write_scale_headers(lake, responses_df)
        results = scales.write_result_tables(
            lake, headers_df, responses_df, ["CDR", "WAIS"]
        )
        assert results["WAIS"].isEmpty()
        return results["CDR"].drop(*headers_df.columns).first().asDict()

    rows = [
        ("CDR", "1", "Box 4", "a"),
        ("CDR", "2", "box 4.", "b"),
        ("CDR", "3", "?", "c"),
    ]
    assert write_and_get_results(*rows) == {"box_4": "b"}
    assert write_and_get_results(*rows, ("CDR", "4", "Form Name", "d")) == {
        "box_4": "b",
        "form_name_2": "d",
    }


def test_total_scores_include_only_plain_numbers(answers):
    form_answers = {
        "both": (" 3 ", "-0.5"),
        "one": ("2", "1e3"),
        "none": ("1.234", "\t1"),
    }
    rows = [
        (form, item, item, text)
        for form in form_answers
        for item, text in zip("ab", form_answers[form])
    ]
    totals_df = scales.compute_total_scores(
        scales.pivot_selected_questions(answers(*rows), "", ["a", "b"]), ["a", "b"]
    )
    expected = [("both", 2.5, 2.5), ("one", None, 2), ("none", None, 0)]
    assert_rows(
        totals_df.select("form_name", "strict_total", "lenient_total"), expected
    )


def test_measure_labels_are_joined_per_product(frame):
    product_field = "healthcare_product_name string"
    tests_df = frame(
        f"{product_field}, assessment_id int, raw_table_id string, test_name string",
        ("clinic", 1, "p", "T"),
        ("home", 1, "q", "T"),
        ("home", 2, "r", "T"),
    )
    labels_df = frame(
        f"{product_field}, id int, description string",
        *[("clinic", 1, "Accuracy")] * 2,
        ("home", 1, "TestIntegrity"),
        ("home", 2, "accuracy"),
    )
    outcomes_df = frame(
        f"{product_field}, assessment_test_id int, outcome_id int, outcome_value double",
        ("clinic", 1, 1, 0.5),
        ("clinic", 1, 1, float("nan")),
        ("home", 1, 1, 1.0),
        ("home", 1, 2, 7.0),
        ("home", 2, 9, 1.0),
    )
    pivoted_df = assessments.pivot_test_measures(
        tests_df, assessments.join_outcome_labels(outcomes_df, labels_df), "T"
    )
    expected = [("p", float("nan"), None, None), ("q", None, "Yes", 7.0)]
    assert_rows(
        pivoted_df.select("raw_table_id", "accuracy", "test_integrity", "accuracy_2"),
        expected,
    )


def test_write_reported_reviews(lake, frame):
    constant_columns = (
        "protocol_number",
        "site_number",
        "screening_number",
        "visit_name",
        "visit_form_id",
    )
    constant_columns += (
        "raw_pk",
        "raw_ingestiondtc",
        "first_completed_edited_date",
        "rater_email_address",
    )
    reports_df = frame(
        "form_name string, raw_fileloaddate string, form_status string, reason_for_review string",
        ("queried", "1", "Complete", "odd score"),
        ("queried", "2", "Reviewed", "odd score"),
        ("plain", "1", "In Progress", "nan"),
        ("plain", "2", "Complete", None),
    ).withColumns({name: F.lit("x") for name in constant_columns})
    tables = reviews.write_reported_reviews(lake, reports_df)
    reviews_df = tables["reported_reviews"].select(
        "form_name", "form_status", "raised_on", "signed_off_on"
    )
    assert_rows(reviews_df, [("queried", "Reviewed", "1", "2")])
    assert_rows(
        tables["review_reasons"].drop("review_id", "reason_id"),
        [("odd score", "1", "2")],
    )
    assert_rows(
        tables["form_changes"].drop("review_id"),
        [("2", "form_status", "Complete", "Reviewed")],
    )
    assert_rows(tables["busiest_raters"], [("x", "x", "x", 1)])


def test_only_accepted_requests_change_item_score(frame):
    requests_df = frame(
        "id int, item_id int, old_score int, new_score int, request_status string",
        (1, 1, 2, 5, "Accepted"),
        (2, 1, 5, 0, "Declined"),
        (3, None, 0, 9, "Accepted"),
    )
    schema = "id int, review_id int, question_code string, finding string, item_comment string"
    findings_df = frame(
        schema, (1, 1, "Q1", "Scoring", None), (2, None, "Q2", "", None)
    )
    items_df = review_system.review_items(
        findings_df, review_system.score_changes(requests_df)
    )
    actual_df = items_df.select(
        "finding", "requested_changes", "accepted_changes", "score_shift"
    )
    assert_rows(actual_df, [("Scoring", 2, 1, 3), (None, 0, 0, None)])


def test_each_header_maps_to_exactly_one_scale(answers):
    forms = [
        "Mini-Mental Recheck",
        "ADCS Change Sheet",
        "ADCS-ADL",
        "MMSE (Mini-Mental)",
        "Diary",
    ]
    headers_df = scales.build_scale_headers(
        answers(*((form, "1", "q", "a") for form in forms))
    )
    summary_df = scales.study_scales(headers_df).select("scale", "administrations")
    assert_rows(summary_df, [("Mini-Mental", 1), ("ADCS", 1), ("ADL", 1), ("MMSE", 1)])


def test_split_by_source_ignores_pivot_max_values(spark, frame):
    df = frame("source_table string", ("a",), ("b",), (None,))
    with override_spark_conf(spark, {"spark.sql.pivotMaxValues": 1}):
        assert list(assessments.split_by_source(df, df)) == ["a", "b"]


def test_publish_report_replaces_table_from_catalog_query(lake):
    publish_report(lake, "sales", "SELECT 1 AS old")
    report_df = publish_report(
        lake, "sales", f"SELECT old + 1 AS new FROM {lake.namespace}reporting.sales"
    )
    assert [row.asDict() for row in report_df.collect()] == [{"new": 2}]


def test_reconciliation_reports_all_results_and_raises_on_first_failure(lake, frame):
    source_df = frame(
        "k string, raw_fileloaddate string",
        ("a", "1"),
        ("a", "2"),
        ("nan", "2"),
        (None, "1"),
    )
    lake.table("curated.pair").replace(source_df.limit(2))
    checks = [
        reconcile.matches_latest_snapshot("curated.pair", source_df),
        reconcile.matches_distinct_keys("curated.pair", source_df, ["k"]),
        reconcile.matches_filtered_keys(
            "curated.pair", source_df, ["k"], "raw_fileloaddate", ["2"]
        ),
        reconcile.matches_valid_values("curated.pair", source_df, "k"),
        reconcile.CountCheck("curated.missing", source_df),
    ]
    report_df = reconcile.reconcile(lake, checks).select(
        "actual_count", "expected_count", "result"
    )
    assert_rows(report_df, [*[(2, 2, "Pass")] * 3, (2, 1, "Fail"), (None, 4, "Fail")])
    reconcile.require_reconciled(lake, checks[:3])
    with pytest.raises(
        reconcile.ReconciliationError, match="curated.pair has 2 rows instead of 1"
    ):
        reconcile.require_reconciled(lake, checks)


def test_learned_thresholds_flag_expected_fraction_of_holdout_scores(spark):
    scores_df = spark.range(40_000, numPartitions=4).select(
        "id",
        F.lit("T").alias("test_name"),
        F.lit("m").alias("measure"),
        F.randn(1).alias("value"),
    )
    thresholds_df = thresholds.learn_thresholds(scores_df.where("id < 20000"))
    holdout_df = thresholds.flag_scores(scores_df.where("id >= 20000"), thresholds_df)
    assert holdout_df.where("unusual").count() / 20_000 == pytest.approx(
        0.02, abs=0.005
    )


def test_small_group_thresholds_keep_tail_fraction_within_bounds(spark):
    sizes_df = spark.range(1, 260).select(
        F.col("id").alias("test_name"), F.lit("m").alias("measure")
    )
    scores_df = sizes_df.withColumn(
        "value", F.explode(F.sequence(F.lit(1), "test_name"))
    )
    for size, _, _, low, high in thresholds.learn_thresholds(
        scores_df.repartition(5)
    ).collect():
        assert 0.005 * size <= low <= 0.02 * size + 1 and high == size + 1 - low


def test_large_group_thresholds_approximate_target_percentiles(spark):
    sizes_df = spark.range(400, 9000, 173).select(
        F.col("id").alias("test_name"), F.lit("m").alias("measure")
    )
    scores_df = sizes_df.withColumn(
        "value", F.explode(F.sequence(F.lit(1), "test_name"))
    )
    for size, _, _, low, high in thresholds.learn_thresholds(
        scores_df.repartition(40)
    ).collect():
        assert [low, size + 1 - high] == pytest.approx([0.01 * size] * 2, rel=0.5)


@pytest.mark.parametrize("partitions", [3, 4])
def test_thresholds_are_exact_regardless_of_partitioning(spark, partitions):
    values_df = spark.range(0, 200_000, 1, partitions).selectExpr(
        "id * 7919 % 200000 AS value"
    )
    scores_df = values_df.withColumns({"test_name": F.lit("T"), "measure": F.lit("m")})
    assert_rows(
        thresholds.learn_thresholds(scores_df), [("T", "m", 200_000, 1999, 198_000)]
    )


def test_preview_handles_empty_tables_and_missing_row_ids(lake, frame):
    assert preview_layer(lake, "curated").isEmpty()
    lake.table("curated.empty").replace(frame("k int"))
    lake.table("curated.one").replace(frame("k int", (1,)))
    assert_rows(preview_layer(lake, "curated"), [("one", 1, None, '{"k":1}')])
