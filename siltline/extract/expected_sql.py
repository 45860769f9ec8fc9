"""Expected results of the extract queries, written in DuckDB SQL over the dataset's tables."""

from collections.abc import Callable

OUTPUT_LINE_COLUMNS = """order_detail_id, order_id, product_id, order_qty, unit_price,
    unit_price_discount, is_gift, line_note, modified_date"""
EVENT_COLUMNS = "event_type_name, created_human_time, stream_name, payload, source_system_identifier"
RUN_DAYS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01", "2025-01-02")


def build_lines_as_of_sql(day: str) -> str:
    """Build SQL for order lines as of the start of ``day``, with source columns in ``content``."""
    return f"""(
        SELECT *, to_json({{a: order_id, b: product_id, c: order_qty, d: unit_price::VARCHAR,
                           e: (unit_price_discount + 0.0)::VARCHAR, f: is_gift, g: line_note,
                           h: hex(seal_code), i: ship_to, j: handling, k: modified_date}})::VARCHAR
                  AS content
        FROM order_details
        WHERE NOT is_deleted AND row_version IN (
            SELECT max(row_version) FROM order_details
            WHERE committed_at < TIMESTAMP '{day}' GROUP BY order_detail_id)
    )"""


def build_landings_sql(
    build_source_sql: Callable[[str], str],
    watermark_col: str,
    object_name: str,
    watermark_type: str = "TIMESTAMP",
) -> str:
    """Build SQL for five incremental loads, with ``run_time``, ``landed_name`` and ``mark_used``."""
    ctes = [f"mark0 AS (SELECT NULL::{watermark_type} AS mark)"]
    for run, day in enumerate(RUN_DAYS, 1):
        watermark = f"(SELECT mark FROM mark{run - 1})"
        ctes.append(f"""
            run{run} AS MATERIALIZED (
                SELECT *, TIMESTAMP '{day}' AS run_time, {watermark} AS mark_used,
                       '{object_name}_{day.replace("-", "")}T000000.parquet' AS landed_name
                FROM {build_source_sql(day)} WHERE {watermark} IS NULL OR {watermark_col} > {watermark}
            ), mark{run} AS MATERIALIZED (
                SELECT coalesce(max({watermark_col}), {watermark}) AS mark FROM run{run}
            )""")
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM run{run}" for run in range(1, len(RUN_DAYS) + 1)
    )
    return f"(WITH {', '.join(ctes)} {union_sql})"


def build_events_as_of_sql(day: str, *event_types: str) -> str:
    """Build SQL for the flattened documents of the given event types stored before ``day``."""
    return f"""(
        SELECT * FROM {FLAT_DOCUMENTS}
        WHERE stored_at < TIMESTAMP '{day}' AND list_contains({list(event_types)}, event_type_name)
    )"""


def _build_events_to_check_sql(day: str) -> str:
    return f"""(
        SELECT *, doc->>'$.Payload.Target' AS target FROM {FLAT_DOCUMENTS}
        WHERE stored_at < TIMESTAMP '{day}' AND (
            try_cast((doc->'SchemaVersion')::VARCHAR AS DOUBLE) = 2
            OR event_type_name = 'AssessmentMoveCompleted'
               AND (doc->'$.Payload.Correct')::VARCHAR = 'false')
    )"""


FLAT_DOCUMENTS = r"""(
    SELECT doc_seq, stored_at, doc,
           doc->>'EventTypeName' AS event_type_name,
           CASE WHEN regexp_full_match(doc->>'CreatedHumanTime',
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
                THEN try_cast(doc->>'CreatedHumanTime' AS TIMESTAMP) END AS created_human_time,
           doc->>'StreamName' AS stream_name,
           doc->>'Payload' AS payload,
           doc->>'SourceSystemIdentifier' AS source_system_identifier,
           doc->>'id' AS id,
           doc->>'_rid' AS doc_rid,
           doc->>'_self' AS doc_self,
           doc->>'_etag' AS doc_etag,
           CASE WHEN json_type(doc, '$._ts') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc->>'_ts' AS BIGINT) END AS doc_ts
    FROM (SELECT *, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc FROM hub_documents)
)"""

LANDED_LINES = build_landings_sql(
    build_lines_as_of_sql, "modified_date", "shop.orderdetail"
)
LANDED_MOVES = build_landings_sql(
    lambda day: build_events_as_of_sql(day, "AssessmentMoveCompleted"),
    "created_human_time",
    "AssessmentMoveCompleted",
)

FULL_LINE_LANDING = f"""
    SELECT {OUTPUT_LINE_COLUMNS}, 'shop.orderdetail_20250101T000000.parquet' AS landed_name
    FROM {build_lines_as_of_sql("2025-01-01")}
"""

INCREMENTAL_LINE_LANDINGS = (
    f"SELECT landed_name, mark_used, {OUTPUT_LINE_COLUMNS} FROM {LANDED_LINES}"
)

FULL_MOVE_LANDING = f"""
    SELECT {EVENT_COLUMNS}, id, doc_rid, doc_self, doc_etag, doc_ts
    FROM {FLAT_DOCUMENTS} WHERE event_type_name = 'AssessmentMoveCompleted'
"""

INCREMENTAL_MOVE_LANDINGS = (
    f"SELECT landed_name, mark_used, {EVENT_COLUMNS}, id FROM {LANDED_MOVES}"
)

EVENTS_TO_CHECK = f"""
    SELECT landed_name, mark_used, id, stream_name, target, doc_ts
    FROM {build_landings_sql(_build_events_to_check_sql, "doc_ts", "EventsToCheck", "BIGINT")}
"""

FETCHED_FILES = """
    WITH library AS (
        SELECT substr(file_path, 17) AS file_name, octet_length(file_bytes) AS size_bytes,
               sha256(file_bytes) AS content_sha256
        FROM lake_files WHERE regexp_full_match(file_path, 'library/reports/[^/]+')
    )
    SELECT 'all_files' AS load_type, * FROM library
    UNION ALL
    SELECT 'new_files', * FROM library
    WHERE file_name NOT IN (SELECT string_split(file_path, '/')[-1] FROM lake_files
                            WHERE starts_with(file_path, 'raw/forms/processed/'))
"""

CURRENT_WATERMARKS = r"""
    SELECT source_system, object_name, incremental_column,
           coalesce(strftime(max(as_time), '%Y-%m-%d %H:%M:%S.%f'), max(as_number)::VARCHAR, '')
               AS mark,
           count(as_time) + count(as_number) AS valid_marks
    FROM (
        SELECT *, incremental_column IN ('ModifiedDate', 'CreatedHumanTime') AS is_time,
               CASE WHEN is_time AND regexp_full_match(
                             incremental_value,
                             '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                    THEN try_cast(incremental_value AS TIMESTAMP) END AS as_time,
               CASE WHEN NOT is_time AND regexp_full_match(incremental_value, '[+-]?\d+')
                    THEN try_cast(incremental_value AS BIGINT) END AS as_number
        FROM load_marks
    )
    GROUP BY 1, 2, 3
"""
