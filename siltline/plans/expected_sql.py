"""Expected results of the end-to-end pipelines, as DuckDB SQL over the dataset's tables."""

from siltline.curation import expected_sql as curated
from siltline.extract.expected_sql import (
    EVENT_COLUMNS,
    LANDED_LINES,
    OUTPUT_LINE_COLUMNS,
    build_events_as_of_sql,
    build_landings_sql,
    build_lines_as_of_sql,
)
from siltline.transform.expected_sql import MIRRORED_PRODUCT_TESTS


def _bronze_sql(versions_sql: str, key: str) -> str:
    """Build SQL for each key's latest landed version that changed ``content``, with lineage."""
    return f"""(
        SELECT *, landed_name AS raw_filename,
               strftime(run_time, '%Y%m%dT%H%M%S') AS raw_fileloaddate,
               nullif(run_time, raw_ingestiondtc) AS raw_updatedtc,
               if(run_time = raw_ingestiondtc, 'I', 'U') AS raw_changestatus
        FROM (SELECT *, min(run_time) OVER history AS raw_ingestiondtc FROM {versions_sql}
              WINDOW history AS (PARTITION BY {key} ORDER BY run_time)
              QUALIFY content IS DISTINCT FROM lag(content) OVER history)
        QUALIFY run_time = max(run_time) OVER (PARTITION BY {key})
    )"""


BRONZE_ORDER_LINES = f"""
    SELECT {OUTPUT_LINE_COLUMNS}, raw_filename, raw_fileloaddate, raw_ingestiondtc, raw_updatedtc,
           raw_changestatus
    FROM {_bronze_sql(LANDED_LINES, "order_detail_id")}
"""

ORDER_LINE_GAPS = f"""
    SELECT order_detail_id,
           CASE WHEN b.content IS NULL THEN 'missing' WHEN s.content IS NULL THEN 'deleted'
                ELSE 'stale' END AS finding,
           s.modified_date AS source_modified, b.modified_date AS bronze_modified
    FROM {build_lines_as_of_sql("2025-01-02")} s
    FULL JOIN {_bronze_sql(LANDED_LINES, "order_detail_id")} b USING (order_detail_id)
    WHERE s.content IS DISTINCT FROM b.content
"""

_WITH_FULL_EXTRACT = f"""(
    SELECT * FROM {LANDED_LINES}
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-01-03' AS run_time,
           'shop.orderdetail_20250103T000000.parquet' AS landed_name
    FROM {build_lines_as_of_sql("2025-01-03")}
)"""
REPAIRED_ORDER_LINES = f"""
    SELECT {OUTPUT_LINE_COLUMNS}, raw_filename, raw_ingestiondtc, raw_updatedtc, raw_changestatus
    FROM {_bronze_sql(_WITH_FULL_EXTRACT, "order_detail_id")}
    WHERE order_detail_id IN (SELECT order_detail_id FROM {build_lines_as_of_sql("2025-01-03")})
"""

_LANDED_EVENTS = build_landings_sql(
    lambda day: build_events_as_of_sql(
        day, "AssessmentMoveCompleted", "AssessmentFinished"
    ),
    "created_human_time",
    "AssessmentEvents",
)
_EVENT_VERSIONS = f"""(
    SELECT *, to_json(row({EVENT_COLUMNS}))::VARCHAR AS content
    FROM {_LANDED_EVENTS} WHERE id IS NOT NULL
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY run_time, id)
)"""
BRONZE_EVENTS = f"""
    SELECT id, {EVENT_COLUMNS}, raw_changestatus, raw_ingestiondtc, raw_updatedtc
    FROM {_bronze_sql(_EVENT_VERSIONS, "id")}
"""

STORED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{stage}' AS stage, count(*) AS row_count FROM ({query})"
    for name, stage, query in (
        ("curate_responses", "transformed", curated.CURRENT_RESPONSES),
        ("curate_forms", "transformed", curated.CURRENT_FORMS),
        ("mirror_multi_source", "transformed", MIRRORED_PRODUCT_TESTS),
        ("curate_studies", "master", curated.CURRENT_STUDIES),
        ("curate_master_tables", "master", curated.MASTER_LEVELS),
        ("curate_raters", "master", curated.RATERS),
        ("curate_scale_base", "result", curated.SCALE_HEADERS),
        ("pivot_scale_results", "result", curated.MMSE_RESULTS),
        ("pivot_test_results", "result", curated.CARD_MATCH_RESULTS),
        ("overwrite_report", "reporting", curated.PRODUCT_SALES),
    )
)

LATEST_RUNS = """
    SELECT file_path AS task_path, log_name, if(log_name IS NULL, 'None', run_status) AS run_status,
           run_date, error_message
    FROM lake_files LEFT JOIN task_runs ON task_runs.task_path = file_path
    WHERE starts_with(file_path, 'config/') AND ends_with(file_path, '.yml')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY created_at DESC, log_name DESC) = 1
"""
