"""DuckDB SQL that computes the transform queries' expected results from the dataset tables."""

from siltline.extract.expected_sql import OUTPUT_LINE_COLUMNS, build_lines_as_of_sql

LATEST_EXTRACTS = """(
    SELECT *, split_part(source_table, '_', 1) AS healthcare_product_name FROM assessment_tests
    QUALIFY raw_fileloaddate = max(raw_fileloaddate) OVER (PARTITION BY source_table)
)"""

# The mid-year order lines (t), full outer joined to the third quarter's changes (b).
THIRD_QUARTER_PAIRS = f"""
    {build_lines_as_of_sql("2024-07-01")} t
    FULL JOIN (SELECT * FROM {build_lines_as_of_sql("2024-10-01")} WHERE committed_at >= '2024-07-01') b
    USING (order_detail_id)
"""


def merge_action(change_condition: str) -> str:
    """Build the merge action expression for ``THIRD_QUARTER_PAIRS`` from a change condition."""
    return f"""CASE WHEN t.row_version IS NULL THEN 'inserted'
                    WHEN b.row_version IS NULL THEN 'kept'
                    WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END"""


def _mirrored_tests(source_filter: str, compared: str) -> str:
    """Build SQL for the mirrored tests after the final run.

    Each key's audit columns are derived from the most recent consecutive runs that contain it.
    """
    return f"""(
        WITH visible AS (
            SELECT *, split_part(source_table, '_', 1) AS healthcare_product_name,
                   to_json(row({compared}))::VARCHAR AS content
            FROM assessment_tests
            JOIN (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-10-01'),
                         (3, TIMESTAMP '2025-01-01')) runs(run, run_time)
              ON raw_ingestiondtc < run_time
            WHERE {source_filter}
            QUALIFY raw_fileloaddate = max(raw_fileloaddate) OVER (PARTITION BY run, source_table)
        ), chosen AS (
            SELECT * FROM visible
            QUALIFY raw_pk = max(raw_pk) OVER (PARTITION BY run, healthcare_product_name, id)
        ), unbroken AS (
            SELECT * FROM chosen
            QUALIFY run + row_number() OVER (PARTITION BY healthcare_product_name, id
                                             ORDER BY run DESC) = 4
        ), changes AS (
            SELECT *, min(run_time) OVER history AS ingestion_dtc FROM unbroken
            WINDOW history AS (PARTITION BY healthcare_product_name, id ORDER BY run)
            QUALIFY content IS DISTINCT FROM lag(content) OVER history
        )
        SELECT *, test_name AS test, raw_pk AS raw_table_id,
               if(run_time = ingestion_dtc, 'I', 'U') AS change_status,
               nullif(run_time, ingestion_dtc) AS update_dtc
        FROM changes
        QUALIFY run = max(run) OVER (PARTITION BY healthcare_product_name, id)
    )"""


def _mirror_counts(previous_run_date: str, run_date: str) -> str:
    return f"""
        SELECT TIMESTAMP '{run_date}' AS run_time,
               count(*) FILTER (t.content IS NULL) AS inserted,
               count(*) FILTER (t.content <> s.content) AS updated,
               count(*) FILTER (t.content = s.content) AS unchanged,
               count(*) FILTER (s.content IS NULL) AS deleted,
               count(s.content) AS rows_after
        FROM {build_lines_as_of_sql(previous_run_date)} t FULL JOIN {build_lines_as_of_sql(run_date)} s USING (order_detail_id)
    """


ORDER_STATE_CHANGES = """
    WITH dated AS (
        SELECT *, o_orderdate < '1996-01-01' AS is_old FROM orders
        WHERE o_custkey IS NOT NULL AND o_orderdate < '1997-01-01'
        QUALIFY row_number() OVER (PARTITION BY o_custkey, is_old
                                   ORDER BY o_orderdate DESC, o_orderkey DESC) = 1
    ), customers AS (
        SELECT o_custkey,
               CASE WHEN bool_and(is_old) THEN 'kept' WHEN NOT bool_or(is_old) THEN 'inserted'
                    WHEN count(DISTINCT [o_orderstatus, o_orderpriority]) > 1 THEN 'updated'
                    ELSE 'unchanged' END AS merge_action
        FROM dated GROUP BY o_custkey
    )
    SELECT merge_action, count(o_custkey) AS customer_count
    FROM (VALUES ('inserted'), ('updated'), ('unchanged'), ('kept')) actions(merge_action)
    LEFT JOIN customers USING (merge_action)
    GROUP BY merge_action
"""

_CLINIC_MIRROR = _mirrored_tests(
    "source_table = 'clinic_dbo_assessmenttest'",
    "subject_id, study_name, test_name, started_at, ended_at, move_count, site_number",
)
MIRRORED_CLINIC_TESTS = f"""
    SELECT id, subject_id, study_name, test, started_at, ended_at, move_count, site_number,
           NULL::VARCHAR AS reviewer, raw_table_id, change_status, ingestion_dtc, update_dtc
    FROM {_CLINIC_MIRROR}
"""

_PRODUCT_MIRROR = _mirrored_tests(
    "true",
    "subject_id, test_name, started_at, ended_at, move_count, is_practice, site_number, device",
)
MIRRORED_PRODUCT_TESTS = f"""
    SELECT id, healthcare_product_name, subject_id, test, started_at, ended_at, move_count,
           is_practice, site_number, device, raw_table_id, change_status, ingestion_dtc, update_dtc
    FROM {_PRODUCT_MIRROR}
"""

UPSERTED_LINES = f"""
    WITH actions AS (
        SELECT {merge_action("t.content <> b.content")} AS merge_action,
               if(merge_action IN ('inserted', 'updated'), b.row_version, t.row_version) AS version
        FROM {THIRD_QUARTER_PAIRS}
    )
    SELECT {OUTPUT_LINE_COLUMNS},
           if(merge_action = 'updated', 'U', 'I') AS change_status,
           if(merge_action = 'inserted', '2024-10-01', '2024-07-01')::TIMESTAMP AS ingestion_dtc,
           CASE WHEN merge_action = 'updated' THEN TIMESTAMP '2024-10-01' END AS update_dtc,
           merge_action
    FROM actions JOIN order_details ON row_version = version
"""

AMOUNTS_DIFFER = "t.order_qty IS DISTINCT FROM b.order_qty OR t.unit_price IS DISTINCT FROM b.unit_price"
MERGED_AMOUNTS = """if(b.row_version IS NULL, t.order_qty, b.order_qty) AS order_qty,
    if(b.row_version IS NULL, t.unit_price, b.unit_price) AS unit_price"""

MERGED_LINE_TOTALS = f"""
    SELECT * EXCLUDE (merge_action),
           (order_qty * unit_price)::DECIMAL(25, 4) AS line_total, merge_action
    FROM (
        SELECT order_detail_id, {MERGED_AMOUNTS},
               if(t.row_version IS NULL, b.line_note, t.line_note) AS line_note,
               if(t.row_version IS NULL, b.modified_date, t.modified_date) AS modified_date,
               {merge_action(AMOUNTS_DIFFER)} AS merge_action
        FROM {THIRD_QUARTER_PAIRS}
    )
"""

MERGED_FORM_STATES = """
    WITH reports AS (
        SELECT *, raw_ingestiondtc >= '2024-09-01' AS is_late,
               [visit_form_id, form_status, rater_email_address] AS content,
               [protocol_number, site_number, screening_number, visit_name, form_name] AS parts,
               if(list_count(parts) = 5, parts, [raw_pk]) AS form
        FROM form_reports
    ), winners AS (
        SELECT * FROM reports
        QUALIFY row_number() OVER (PARTITION BY form, is_late
                                   ORDER BY raw_ingestiondtc DESC, raw_pk DESC) = 1
    )
    SELECT first(raw_pk ORDER BY is_late) AS raw_pk,
           protocol_number, site_number, screening_number, visit_name, form_name,
           last(content ORDER BY is_late)[1] AS visit_form_id,
           last(content ORDER BY is_late)[2] AS form_status,
           last(content ORDER BY is_late)[3] AS rater_email_address,
           if(count(DISTINCT content) > 1, 'U', 'I') AS change_status
    FROM winners
    GROUP BY form, protocol_number, site_number, screening_number, visit_name, form_name
"""

QUARTERLY_MERGE_COUNTS = f"""
    {_mirror_counts("0001-01-01", "2024-04-01")}
    UNION ALL {_mirror_counts("2024-04-01", "2024-07-01")}
    UNION ALL {_mirror_counts("2024-07-01", "2024-10-01")}
    UNION ALL {_mirror_counts("2024-10-01", "2025-01-01")}
"""

CHANGED_LINES = f"""
    SELECT order_detail_id, changed_columns <> '' AS changed, changed_with_defaults, changed_columns
    FROM (
        SELECT order_detail_id,
               concat_ws(',',
                   CASE WHEN a.order_qty IS DISTINCT FROM b.order_qty THEN 'order_qty' END,
                   CASE WHEN a.unit_price IS DISTINCT FROM b.unit_price THEN 'unit_price' END,
                   CASE WHEN a.unit_price_discount IS DISTINCT FROM b.unit_price_discount
                        THEN 'unit_price_discount' END,
                   CASE WHEN a.is_gift IS DISTINCT FROM b.is_gift THEN 'is_gift' END,
                   CASE WHEN a.line_note IS DISTINCT FROM b.line_note THEN 'line_note' END,
                   CASE WHEN a.seal_code IS DISTINCT FROM b.seal_code THEN 'seal_code' END,
                   CASE WHEN a.ship_to IS DISTINCT FROM b.ship_to THEN 'ship_to' END,
                   CASE WHEN a.handling IS DISTINCT FROM b.handling THEN 'handling' END
               ) AS changed_columns,
               coalesce(a.order_qty, 0) <> coalesce(b.order_qty, 0)
                   OR coalesce(a.unit_price, 0) <> coalesce(b.unit_price, 0)
                   OR coalesce(a.unit_price_discount, 0) <> coalesce(b.unit_price_discount, 0)
                   OR coalesce(a.is_gift, false) <> coalesce(b.is_gift, false)
                   OR coalesce(a.line_note, '') <> coalesce(b.line_note, '')
                   OR coalesce(a.seal_code, ''::BLOB) <> coalesce(b.seal_code, ''::BLOB)
                   OR a.ship_to IS DISTINCT FROM b.ship_to
                   OR a.handling IS DISTINCT FROM b.handling AS changed_with_defaults
        FROM {build_lines_as_of_sql("2024-07-01")} a JOIN {build_lines_as_of_sql("2025-01-01")} b USING (order_detail_id)
    )
"""

OUTCOMES_OF_CURRENT_TESTS = f"""
    SELECT * FROM test_outcomes o
    WHERE EXISTS (SELECT 1 FROM {LATEST_EXTRACTS} t
                  WHERE t.id = o.assessment_test_id
                    AND t.healthcare_product_name = o.healthcare_product_name)
"""

WIDENED_FORM_COLUMNS = """
    SELECT column_name, column_no, data_type, column_comment, filled[column_no] AS filled_rows,
           total - filled[column_no] AS null_rows
    FROM (
        SELECT *, (SELECT count(*) FROM form_reports) AS total,
               (SELECT [count(raw_pk), count(visit_form_id), 0,
                        count(form_name), count(form_status), 0]
                FROM form_reports) AS filled
        FROM (VALUES ('raw_pk', 1, 'string', NULL), ('visit_form_id', 2, 'string', NULL),
                     ('review_score', 3, 'int', 'central review'), ('form_name', 4, 'string', NULL),
                     ('form_status', 5, 'string', NULL), ('reviewer', 6, 'string', NULL)
             ) described(column_name, column_no, data_type, column_comment)
    )
"""

SYNCED_FORM_REPORTS = """
    SELECT raw_pk, visit_form_id, site_number, form_status,
           NULL::INT AS review_score, NULL::DATE AS reviewed_on
    FROM form_reports
"""

TYPED_RESPONSES = r"""
    SELECT raw_pk,
           try_cast(regexp_extract(sitenum, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS sitenum,
           try_cast(regexp_extract(visitnum, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(6, 1))
               AS visitnum,
           try_cast(regexp_extract(form_version, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS form_version,
           try_cast(regexp_extract(qsorres, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(10, 2))
               AS qsorres,
           qstestcd, NULL::DATE AS scored_on
    FROM scale_responses
"""
