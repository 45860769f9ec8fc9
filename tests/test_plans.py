"""Tests for task files, the CLI and the staged transformation pipeline."""

from datetime import datetime
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pytest
import yaml

from siltline import dataset
from siltline.__main__ import main
from siltline.curation.review_system import RAW_REVIEW_TABLES
from siltline.plans import transformation
from siltline.plans.dependencies import enabled_tasks
from siltline.plans.queries import RAW_TABLES, STAGE_TABLES
from siltline.plans.runner import run_folder, run_task
from siltline.plans.settings import parse_task
from siltline.quality.reconcile import (
    ReconciliationError,
    reconcile,
    require_reconciled,
)
from tests.support import assert_rows, get_logged_statuses, make_zip

EXAMPLES = Path(__file__).parent.parent / "examples" / "tasks"
NOON = datetime(2025, 1, 15, 12)


def example(name: str):
    return parse_task(name, yaml.safe_load((EXAMPLES / name).read_text()))


def test_secrets_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("SHOP_JDBC_URL", "jdbc:example://db.example/shop")
    monkeypatch.setenv("SHOP_USER", "reader")
    with pytest.raises(ValueError, match="SHOP_PASSWORD"):
        example("extract/customers.yml")
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    task = example("extract/customers.yml")
    assert task.database.properties["password"] == "made-up" and "made-up" not in repr(
        task
    )


def test_task_type_is_inferred_from_settings():
    task_types = {
        "extract/moves.yml": "ExtractTask",
        "extract/reports.yml": "LibraryTask",
        "extract/bundles.yml": "ArchiveTask",
        "bronze/customers.yml": "BronzeTask",
        "stream.yml": "StreamTask",
        "maintenance.yml": "MaintenanceTask",
        "transformation.yml": "TransformationTask",
    }
    assert {name: type(example(name)).__name__ for name in task_types} == task_types


def test_cli_runs_steps_in_order_and_stops_on_failure(lake, put, capsys):
    steps = ["extract/bundles.yml", "bronze/scores.yml", "maintenance.yml"]
    for name in steps:
        put(name, (EXAMPLES / name).read_text())
    put("library/archives/box_20240101.zip", make_zip({"site.csv": "a;b\n1;2"}))
    options = [
        "--root",
        lake.root,
        "--namespace",
        lake.namespace,
        "--clock",
        "2025-01-15T12:00",
    ]

    assert main([*options, *reversed(steps)]) == 1
    assert capsys.readouterr().out.count("\t") == 2
    assert main([*options, "extract", "bronze", "maintenance.yml"]) == 0
    df = (
        lake.table("bronze.scores")
        .read()
        .select("b", "raw_filename", "raw_ingestiondtc")
    )
    assert_rows(df, [("2", "box_20240101_site.csv", NOON)])


def test_tasks_run_end_to_end_from_landing_to_validated_report(lake, put, frame):
    def run_tasks(*names):
        for name in names:
            put(name, (EXAMPLES / name).read_text())
        return [run_task(lake, name, NOON).error for name in names]

    def write_landing_file(day, *rows):
        landing_path = lake.path(f"raw/shop/unprocessed/shop.customer_{day}.parquet")
        frame("CustomerID int, Name string", *rows).write.parquet(landing_path)

    write_landing_file("20240101", (1, "a"))
    assert run_tasks("bronze/customers.yml", "mirror.yml") == [None] * 2
    write_landing_file("20240102", (1, "b"), (2, "c"))
    expected_error = "transformed.customers has 1 rows instead of 2"
    assert run_tasks("bronze/customers.yml", "checks.yml") == [None, expected_error]
    assert run_tasks("mirror.yml", "reports.yml", "checks.yml") == [None] * 3
    assert_rows(lake.table("reporting.customer_changes").read(), [("I", 1), ("U", 1)])


def test_failed_task_does_not_block_other_tasks(lake, put):
    valid_yaml = (EXAMPLES / "bronze/scores.yml").read_text()
    # The invalid task files are synthetic test data.
    put("tasks/a.yml", "enabled: [")
    put("tasks/b.yml", "enabled: true")
    put("tasks/c.yml", valid_yaml.replace("enabled: true", "enabled: 'true'"))
    put("tasks/d.yml", valid_yaml)
    put("tasks/notes.txt", "")
    runs = run_folder(lake, "tasks", NOON)
    assert [run.status for run in runs] == ["Failed", "Failed", "Disabled", "Completed"]
    assert "source" in runs[1].error and get_logged_statuses(lake, "tasks/b.yml") == [
        "Running",
        "Failed",
    ]


def test_dependencies_are_listed_only_for_parseable_enabled_tasks(frame):
    contents = [
        b"enabled: true\ndependencies: x",
        b"enabled: true",
        b"enabled: false",
        b"[",
        b"",
    ]
    files_df = frame("task_path string, file_bytes binary", *zip("abcde", contents))
    assert_rows(enabled_tasks(files_df), [("a", ["x"]), ("b", [])])


def test_retry_resumes_from_failed_stage(lake):
    task = transformation.TransformationTask(
        "flow", ["transformed", "master", "result"]
    )
    with patch.multiple(
        transformation._Stages, **dict.fromkeys(task.stages, DEFAULT)
    ) as mocks:
        mocks["master"].side_effect = [OSError("lost"), None, None]
        with pytest.raises(OSError):
            transformation.run_transformation(lake, task, NOON)
        assert not mocks["result"].called
        assert transformation.run_transformation(lake, task, NOON) == [
            "master",
            "result",
        ]
        assert (
            transformation.run_transformation(lake, task, NOON.replace(hour=18))
            == task.stages
        )
    assert get_logged_statuses(lake, "flow") == [
        "Running",
        "Failed",
        *["Running", "Completed"] * 2,
    ]


def test_full_pipeline_report_totals_match_source_tables(lake, data_dir):
    def get_total(table_name, agg_expr="count(*)"):
        return lake.table(table_name).read().selectExpr(agg_expr).first()[0]

    dataset.attach_raw_tables(lake, data_dir, *RAW_TABLES, *RAW_REVIEW_TABLES)
    task = example("transformation.yml")
    assert transformation.run_transformation(lake, task, NOON) == list(
        transformation.STAGES
    )
    assert get_total("reporting.study_progress", "sum(forms)") == get_total(
        "transformed.forms"
    )
    assert get_total("reporting.site_completeness", "sum(questions)") == get_total(
        "transformed.responses"
    )
    assert get_total("reporting.scale_usage", "sum(administrations)") == get_total(
        "curated.scale_base"
    )
    non_practice_count = get_total(
        "curated.test_scores", "count(*) - count_if(is_practice = 1)"
    )
    assert get_total("reporting.test_performance", "sum(tests)") == non_practice_count


def test_reconciliation_detects_duplicate_row_in_every_stored_table(
    spark, lake, data_dir
):
    dataset.attach_raw_tables(lake, data_dir, *RAW_TABLES)
    task = transformation.TransformationTask(
        "flow", [*STAGE_TABLES, "maintenance", "checks"]
    )
    with pytest.raises(transformation.TransformationStoppedError):
        transformation.run_transformation(lake, task, NOON, stop_after="maintenance")
    column_stats_df = spark.sql(
        f"DESCRIBE EXTENDED {lake.table('curated.sites').name} sitenum"
    )
    assert int(dict(column_stats_df.collect())["distinct_count"]) > 0

    table_names = [
        name
        for stage in STAGE_TABLES.values()
        for names in stage.values()
        for name in names
    ]
    for table in map(lake.table, table_names):
        table.replace(table.read().union(table.read().limit(1)))
    reconcile_patch = patch.object(
        transformation, "require_reconciled", wraps=require_reconciled
    )
    with reconcile_patch as reconcile_spy, pytest.raises(ReconciliationError):
        transformation.run_transformation(lake, task, NOON)
    failed_df = reconcile(*reconcile_spy.call_args.args).where("result = 'Fail'")
    assert_rows(
        failed_df.selectExpr("concat_ws('.', layer, table_name)"), zip(table_names)
    )
