"""Multi-stage transformation pipeline from raw tables to validated reporting tables."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.curation import assessments, review_system, scales
from siltline.curation.forms import get_current_forms
from siltline.curation.masters import summarise_raters, write_master_tables
from siltline.curation.reporting import (
    PRODUCT_SALES_SQL,
    publish_report,
    publish_study_reports,
)
from siltline.curation.responses import get_current_responses, write_responses
from siltline.curation.reviews import write_reported_reviews
from siltline.curation.studies import StudyDirectory, publish_latest_upload
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.run_log import COMPLETED
from siltline.maintenance.job import MaintenanceTask, TableMaintenanceSpec, maintain
from siltline.operators.snapshots import loaded_before, snapshot_as_of
from siltline.quality import study_checks
from siltline.quality.reconcile import (
    CountCheck,
    matches_distinct_keys,
    require_reconciled,
)
from siltline.session import run_concurrently
from siltline.transform.mirror import mirror_products

STAGES = (
    "transformed",
    "master",
    "result",
    "scale_results",
    "reviews",
    "reporting",
    "study_reports",
    "maintenance",
    "checks",
)

_RESULT_TEST = "Card Match"


class TransformationStoppedError(RuntimeError):
    """Raised when ``stop_after`` ends a run before its last stage."""


@dataclass(frozen=True)
class TransformationTask:
    """The stages to run, in order, and the layer that holds the raw tables."""

    task_path: str
    stages: Sequence[str] = STAGES
    raw_layer: str = "raw"

    def __post_init__(self) -> None:
        if unknown_stages := [stage for stage in self.stages if stage not in STAGES]:
            raise ValueError(f"unknown stages: {', '.join(unknown_stages)}")


def run_transformation(
    lake: Lakehouse,
    task: TransformationTask,
    clock: datetime,
    stop_after: str | None = None,
) -> list[str]:
    """Run the stages not yet completed for the run timestamp ``clock`` and return their names.

    Each stage reads the tables written by earlier stages and is logged separately, so a failure
    stops downstream stages and a retry resumes from the failed one. ``stop_after`` ends the run
    early so that a layer can be inspected before the next is built on it.
    """
    with lake.run_log.run(task.task_path, clock):
        lake.prepare()
        stage_paths = {stage: f"{task.task_path}#{stage}" for stage in task.stages}
        completed_df = lake.run_log.read(clock).where(
            F.col("task_path").isin(*stage_paths.values())
            & (F.col("run_status") == COMPLETED)
        )
        completed_paths = {
            entry.task_path
            for entry in completed_df.collect()
            if entry.run_date == clock
        }
        pending_stages = [
            stage for stage, path in stage_paths.items() if path not in completed_paths
        ]
        stages = _Stages(lake, task, clock)
        for stage in pending_stages:
            with lake.run_log.run(stage_paths[stage], clock):
                getattr(stages, stage)()
            if stage == stop_after and stage != pending_stages[-1]:
                raise TransformationStoppedError(f"stopped after stage {stage}")
        return pending_stages


@dataclass
class _Stages:
    """Stage implementations, one method each. Tables within a stage are written concurrently."""

    lake: Lakehouse
    task: TransformationTask
    clock: datetime

    def transformed(self) -> None:
        """Write the current responses, forms and computerised tests."""
        lake, directory = self.lake, self._directory
        responses_df = get_current_responses(self._raw("scale_responses"), directory)
        forms_df = get_current_forms(self._raw("form_reports"), directory)
        source_dfs = assessments.split_by_source(
            assessments.get_latest_extracts(self._tests()),
            self._raw("assessment_tests"),
        )
        self._together(
            lambda: write_responses(lake.table("transformed.responses"), responses_df),
            lambda: lake.table("transformed.forms").replace(forms_df),
            lambda: mirror_products(
                lake, assessments.TESTS_MIRROR, source_dfs, self.clock
            ),
        )

    def master(self) -> None:
        """Write the master tables for studies, sites, subjects, visits and raters."""
        lake = self.lake
        study_list_df = self._raw("study_list")
        self._together(
            lambda: publish_latest_upload(
                lake.table("curated.studies"), study_list_df, "study_pk"
            ),
            lambda: write_master_tables(lake, self._stored("transformed.responses")),
            lambda: lake.table("curated.raters").replace(
                summarise_raters(self._stored("transformed.forms"))
            ),
        )

    def result(self) -> None:
        """Write the scale headers, standard MMSE question results and Card Match measures."""
        self._together(self._mmse_results, self._test_results)

    def scale_results(self) -> None:
        """Write one table per rating scale with all observed questions, and each study's scales."""
        headers_df = self._stored("curated.scale_base")
        scales.write_result_tables(
            self.lake, headers_df, self._stored("transformed.responses")
        )
        self.lake.table("curated.study_scales").replace(scales.study_scales(headers_df))

    def reviews(self) -> None:
        """Write the review system tables and the reviews derived from form reports."""
        raw_dfs = {name: self._raw(name) for name in review_system.RAW_REVIEW_TABLES}
        mirrored_tables = review_system.mirror_review_system(
            self.lake, raw_dfs, self.clock
        )
        forms_df = self._stored("transformed.forms")
        self._together(
            lambda: review_system.write_review_tables(
                self.lake, mirrored_tables, forms_df, self._directory
            ),
            lambda: write_reported_reviews(self.lake, self._raw("form_reports")),
        )

    def reporting(self) -> None:
        """Publish the product sales report."""
        tables = {"order_lines": self._lines()}
        publish_report(self.lake, "product_sales", PRODUCT_SALES_SQL, tables)

    def study_reports(self) -> None:
        """Publish the reports on study progress, completeness, scales and tests."""
        assessments.write_test_scores(
            self.lake, *self._tests_and_outcomes(), self._directory
        )
        publish_study_reports(self.lake, self._directory)

    def maintenance(self) -> None:
        """Compute table statistics for join planning. Newly written tables need no compaction."""
        specs = [
            TableMaintenanceSpec(f"{layer}.{name}", statistics=True)
            for layer in ("transformed", "curated", "reporting")
            for name in self.lake.table_names(layer)
        ]
        task = MaintenanceTask(f"{self.task.task_path}#statistics", specs)
        if errors := maintain(self.lake, task, self.clock).errors():
            raise RuntimeError("\n".join(errors))

    def checks(self) -> None:
        """Reconcile row counts for the tables the task's stages write. A mismatch fails the run."""
        answered_forms_df = study_checks.get_answered_forms(
            self._stored("transformed.responses")
        )
        raw_dfs = self._raw("scale_responses"), self._raw("form_reports")
        checks = study_checks.build_study_checks(
            self.lake, *raw_dfs, self._directory, answered_forms_df
        )
        for stage in self.task.stages:
            checks += self._further_checks(
                stage, study_checks.filter_rating_scale_forms(answered_forms_df)
            )
        require_reconciled(self.lake, checks)

    def _further_checks(
        self, stage: str, scale_forms_df: DataFrame
    ) -> Iterator[CountCheck]:
        match stage:
            case "transformed":
                tests_df = assessments.get_current_tests(self._tests())
                yield CountCheck(assessments.TESTS_MIRROR.table_name, tests_df)
            case "result":
                tests_df, outcomes_df = self._tests_and_outcomes()
                card_match_df = tests_df.where(F.col("test_name") == _RESULT_TEST)
                with_outcomes_df = card_match_df.join(
                    outcomes_df, assessments.TEST_KEY_COLUMNS, "left_semi"
                )
                yield CountCheck("curated.result_card_match", with_outcomes_df)
                yield study_checks.build_scale_result_check(scale_forms_df, "MMSE")
            case "scale_results":
                yield from (
                    study_checks.build_scale_result_check(scale_forms_df, s)
                    for s in scales.RESULT_SCALES
                )
                yield study_checks.build_study_scales_check(scale_forms_df)
            case "reviews":
                for name, source_table in (
                    ("leads", "lead"),
                    ("scale_reviews", "review"),
                ):
                    source_df = self._raw("scale_reviews").where(
                        F.col("source_table") == source_table
                    )
                    yield matches_distinct_keys(f"curated.{name}", source_df, ["id"])
                for name in ("review_items", "score_changes"):
                    yield matches_distinct_keys(
                        f"curated.{name}", self._raw(name), ["id"]
                    )
            case "reporting":
                products_df = self._lines().select("product_id").distinct()
                yield CountCheck("reporting.product_sales", products_df)

    def _mmse_results(self) -> None:
        responses_df = self._stored("transformed.responses")
        headers_df = scales.write_scale_headers(self.lake, responses_df)
        results_df = scales.pivot_selected_questions(
            responses_df, "MMSE", scales.MMSE_QUESTIONS
        )
        self.lake.table("curated.result_mmse").replace(
            scales.with_header_ids(results_df, headers_df)
        )

    def _test_results(self) -> None:
        results_df = assessments.pivot_test_measures(
            *self._tests_and_outcomes(), _RESULT_TEST
        )
        self.lake.table("curated.result_card_match").replace(results_df)

    def _tests_and_outcomes(self) -> tuple[DataFrame, DataFrame]:
        outcomes_df = self._raw("test_outcomes")
        labels_df = self._raw("outcome_labels")
        tests_df = assessments.get_current_tests(self._raw("assessment_tests"))
        return tests_df, assessments.join_outcome_labels(outcomes_df, labels_df)

    @cached_property
    def _directory(self) -> StudyDirectory:
        return StudyDirectory(self._raw("study_mapping"), self._raw("study_list"))

    def _tests(self) -> DataFrame:
        return loaded_before(self._raw("assessment_tests"), self.clock)

    def _lines(self) -> DataFrame:
        return snapshot_as_of(
            self._raw("order_details"), ["order_detail_id"], self.clock
        )

    def _raw(self, name: str) -> DataFrame:
        return self._stored(f"{self.task.raw_layer}.{name}")

    def _stored(self, name: str) -> DataFrame:
        return self.lake.table(name).read()

    def _together(self, *jobs: Callable[[], object]) -> None:
        run_concurrently(self.lake.spark, jobs)
