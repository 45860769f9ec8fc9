"""Curation of computerized assessments and their measures.

Ids are only unique within a product, so every join key includes the product.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.curation.studies import StudyDirectory
from siltline.functions.names import clean_name, snake_case, make_unique_name
from siltline.functions.values import format_yes_no
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import RAW_ROW_ID, ROW_ID
from siltline.operators.broadcast import broadcast_if_small
from siltline.operators.conform import PRODUCT_COLUMN, product_from_table_name
from siltline.operators.pivot import discover_labels, pivot_max
from siltline.operators.ranking import keep_latest
from siltline.operators.snapshots import latest_snapshot_per_group
from siltline.transform.mirror import MirrorSpec

TEST_KEY_COLUMNS = [PRODUCT_COLUMN, "assessment_id"]

# Standard measures in every result table: scores, and flags formatted as Yes or No.
SCORE_MEASURES = ("Accuracy", "ReactionTime", "TotalCorrect", "TotalErrors")
FLAG_MEASURES = ("TestCompletion", "TestPerformance", "TestIntegrity")
SCORE_COLUMNS = {measure: snake_case(measure) for measure in SCORE_MEASURES}
STANDARD_COLUMNS = SCORE_COLUMNS | {
    measure: snake_case(measure) for measure in FLAG_MEASURES
}

TESTS_MIRROR = MirrorSpec(
    "transformed.assessment_tests",
    f"id bigint, {PRODUCT_COLUMN} string, subject_id bigint, test string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, move_count int, is_practice smallint, site_number string, "
    f"device string, {RAW_ROW_ID} string",
    renames={"test_name": "test"},
)


def get_latest_extracts(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows of each source table's latest full extract."""
    return latest_snapshot_per_group(snapshots_df, ["source_table"])


def split_by_source(df: DataFrame, sources_df: DataFrame) -> dict[str, DataFrame]:
    """Map each source table name in ``sources_df`` to its rows in ``df``."""
    source_col = F.col("source_table")
    table_names = sources_df.select(source_col).dropna().distinct().collect()
    return {name: df.where(source_col == name) for (name,) in sorted(table_names)}


def get_current_tests(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per product and ``assessment_id`` from the latest extracts."""
    tests = get_latest_extracts(snapshots_df).withColumn(
        PRODUCT_COLUMN, product_from_table_name(F.col("source_table"))
    )
    return keep_latest(tests, [PRODUCT_COLUMN, "id"], [ROW_ID]).withColumnsRenamed(
        {"id": "assessment_id", ROW_ID: RAW_ROW_ID}
    )


def join_outcome_labels(outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labeled ``outcome_value`` with its test key and ``description``."""
    descriptions = labels.select(
        PRODUCT_COLUMN, F.col("id").alias("outcome_id"), "description"
    ).distinct()
    return outcomes.join(
        broadcast_if_small(descriptions), [PRODUCT_COLUMN, "outcome_id"]
    ).select(
        PRODUCT_COLUMN,
        F.col("assessment_test_id").alias("assessment_id"),
        "description",
        "outcome_value",
    )


def with_measures(
    tests: DataFrame, outcomes: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return tests that have outcomes, with the maximum value for each description in ``columns``.

    Outcomes are pivoted to one row per test before the join.
    """
    measures = pivot_max(
        outcomes, TEST_KEY_COLUMNS, F.col("description"), "outcome_value", columns
    )
    return tests.join(measures, TEST_KEY_COLUMNS)


def pivot_test_measures(
    tests: DataFrame, outcomes: DataFrame, test_name: str
) -> DataFrame:
    """Pivot the results for ``test_name`` into one column per standard or discovered measure."""
    matching_tests = tests.where(F.col("test_name") == test_name)
    test_keys = broadcast_if_small(matching_tests.select(*TEST_KEY_COLUMNS, RAW_ROW_ID))
    descriptions = discover_labels(
        outcomes.join(test_keys, TEST_KEY_COLUMNS, "left_semi"), F.col("description")
    )
    columns = dict(STANDARD_COLUMNS)
    for description in descriptions:
        name = snake_case(clean_name(description)) or "unnamed"
        columns.setdefault(
            description, make_unique_name(name, [*test_keys.columns, *columns.values()])
        )
    flag_columns = [columns[measure] for measure in FLAG_MEASURES]
    results = with_measures(test_keys, outcomes, columns)
    return results.withColumns(
        {flag: format_yes_no(F.col(flag)) for flag in flag_columns}
    )


def write_test_scores(
    lake: Lakehouse,
    tests: DataFrame,
    outcomes: DataFrame,
    study_directory: StudyDirectory,
) -> DataFrame:
    """Write ``curated.test_scores``: the standard scores of all tests, with their protocols."""
    tests_with_protocol = study_directory.find_protocols(tests).select(
        *TEST_KEY_COLUMNS,
        "protocol_number",
        "subject_id",
        "test_name",
        "started_at",
        "is_practice",
    )
    scores = with_measures(tests_with_protocol, outcomes, SCORE_COLUMNS)
    return lake.table("curated.test_scores").replace(scores)
