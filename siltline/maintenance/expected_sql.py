"""Expected results of the maintenance queries, written in DuckDB SQL over the dataset tables."""

MAINTAINED_TABLES = """
    SELECT 'scale_responses' AS table_name, 'Skipped' AS statistics_status,
           'Completed' AS clustering_status, count(*) AS row_count,
           count(DISTINCT raw_pk) AS row_ids, 0::BIGINT AS overlapping_files
    FROM scale_responses
    UNION ALL SELECT 'no_such_table', 'Failed', 'Failed', NULL, NULL, NULL
    UNION ALL SELECT 'form_reports', 'Completed', 'Skipped', count(*), count(DISTINCT raw_pk), NULL
    FROM form_reports
"""

CACHED_TABLES = """
    SELECT 'form_reports' AS table_name, true AS cached, count(*) AS row_count FROM form_reports
    UNION ALL SELECT 'no_such_table', false, NULL
    UNION ALL SELECT 'test_outcomes', true, count(*) FROM test_outcomes
"""
