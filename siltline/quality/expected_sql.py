"""DuckDB SQL that computes the expected results of the quality queries from the dataset tables."""

from siltline.curation.expected_sql import (
    ANSWERS_BY_FORM,
    CURRENT_FORMS,
    CURRENT_RESPONSES,
    CURRENT_STUDIES,
    FORM_KEY,
    IS_SCALE,
    MAPPING,
    NAMED_FORMS,
    NAMED_RESPONSES,
    RATERS,
    RESPONSE_KEY,
    SCALES,
    STUDIES,
    build_responses_before_sql,
    build_scale_name_sql,
)

COUNT_CHECKS = f"""
    WITH stale AS MATERIALIZED (
        SELECT *, [stdynm, sitenum, scrnum, visitnm, formnm] AS form
        FROM ({build_responses_before_sql("2024-12-01")})
    ), counts(layer, table_name, actual_count) AS (
        SELECT 'transformed', 'responses', count(*) FROM stale
        UNION ALL SELECT 'transformed', 'forms', count(*) FROM ({CURRENT_FORMS})
        UNION ALL SELECT 'curated', 'studies', count(*) FROM ({CURRENT_STUDIES})
        UNION ALL SELECT 'curated', 'sites', count(DISTINCT form[:2]) FROM stale
        UNION ALL SELECT 'curated', 'subjects', count(DISTINCT form[:3]) FROM stale
        UNION ALL SELECT 'curated', 'visits', count(DISTINCT form[:4]) FROM stale
        UNION ALL SELECT 'curated', 'raters', count(*) FROM ({RATERS})
        UNION ALL SELECT 'curated', 'scale_base', count(DISTINCT form) FROM stale WHERE {IS_SCALE}
        UNION ALL SELECT 'curated', 'result_adl', count(DISTINCT form) FROM stale
                  WHERE {IS_SCALE} AND contains(formnm, 'ADL')
    ), checks AS (
        SELECT *, CASE table_name
                      WHEN 'responses' THEN (SELECT count(*) FROM ({CURRENT_RESPONSES}))
                      WHEN 'result_adl'
                          THEN (SELECT count(DISTINCT form) FROM stale
                                WHERE contains(formnm, 'ADL'))
                      ELSE actual_count END AS expected_count
        FROM counts
    )
    SELECT *, if(actual_count = expected_count, 'Pass', 'Fail') AS result FROM checks
"""

RESULT_TABLE_CHECKS = f"""
    WITH forms AS MATERIALIZED (
        SELECT DISTINCT build, stdynm, sitenum, scrnum, visitnm, formnm, internal_study_name
        FROM (SELECT 1 AS build, * FROM ({build_responses_before_sql("2024-12-01")})
              UNION ALL SELECT 2, * FROM ({CURRENT_RESPONSES}))
    ), called_for AS (
        SELECT build, 'result_' || lower(scale) AS table_name, {IS_SCALE} AS is_stored
        FROM forms JOIN {SCALES} ON contains(formnm, scale)
        UNION ALL
        SELECT build, 'study_scales', true FROM forms
        WHERE {IS_SCALE} AND internal_study_name IS NOT NULL
        GROUP BY build, internal_study_name, {build_scale_name_sql("formnm")}
    ), targets AS (
        SELECT unnest([1, 2]) AS check_no, table_name
        FROM (SELECT 'result_' || lower(scale) AS table_name FROM {SCALES}
              UNION ALL SELECT 'study_scales')
    )
    SELECT check_no, table_name,
           count(*) FILTER (build = check_no AND is_stored) AS actual_count,
           count(*) FILTER (build = 2) AS expected_count,
           if(actual_count = expected_count, 'Pass', 'Fail') AS result
    FROM targets LEFT JOIN called_for USING (table_name) GROUP BY 1, 2
"""

KEY_COUNTS_PER_FILE = """
    SELECT raw_filename, count(*) AS row_count,
           count(DISTINCT parts[:2]) FILTER (list_count(parts[:2]) = 2) AS subjects,
           count(DISTINCT parts) FILTER (list_count(parts) = 5) AS complete_keys,
           count(DISTINCT parts) AS all_keys
    FROM (SELECT *, [sitenum, scrnum, visitnm, formnm, qstestcd] AS parts FROM scale_responses)
    GROUP BY 1
"""

RESPONSE_COUNT_BREAKDOWN = f"""
    SELECT study_name, latest_date, raw_rows, superseded_rows, null_key_rows,
           raw_rows - superseded_rows - null_key_rows - curated_rows AS duplicate_rows, curated_rows
    FROM (
        SELECT study_name, latest_date, count(*) AS raw_rows,
               count(*) FILTER (raw_fileloaddate < latest_date) AS superseded_rows,
               count(*) FILTER (raw_fileloaddate = latest_date AND list_count(parts) < 5)
                   AS null_key_rows,
               count(DISTINCT parts) FILTER (raw_fileloaddate = latest_date
                                             AND list_count(parts) = 5) AS curated_rows
        FROM (SELECT *, [sitenum, scrnum, visitnm, formnm, qstestcd] AS parts,
                     max(raw_fileloaddate) OVER (PARTITION BY study_name) AS latest_date
              FROM {NAMED_RESPONSES} WHERE study_name IS NOT NULL)
        GROUP BY 1, 2
    )
"""

BACKDATED_DELIVERIES = f"""
    SELECT study_name, raw_filename, raw_fileloaddate, max(raw_ingestiondtc) AS loaded_at,
           count(*) AS row_count, first(raw_fileloaddate) OVER newest_first AS latest_date
    FROM {NAMED_RESPONSES} WHERE study_name IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW newest_first AS (PARTITION BY study_name ORDER BY raw_fileloaddate DESC, loaded_at DESC)
    QUALIFY raw_fileloaddate < latest_date AND loaded_at > first(loaded_at) OVER newest_first
"""

UNMATCHED_FORMS = f"""
    SELECT {FORM_KEY}, if(answers IS NULL, 'no_responses', 'no_report') AS finding,
           coalesce(answers, reports) AS row_count
    FROM (SELECT {FORM_KEY}, count(*) AS reports FROM ({CURRENT_FORMS})
          WHERE list_count([{FORM_KEY}]) = 5 GROUP BY ALL)
    FULL JOIN (SELECT {FORM_KEY}, count(*) AS answers FROM {ANSWERS_BY_FORM} GROUP BY ALL)
    USING ({FORM_KEY})
    WHERE answers IS NULL OR reports IS NULL
"""

UNLISTED_NAMES = f"""
    SELECT feed, source_name, study_name, count(*) AS row_count,
           count(DISTINCT raw_filename) AS file_count, max(raw_fileloaddate) AS latest_date
    FROM (SELECT 'responses' AS feed, * FROM {NAMED_RESPONSES}
          UNION ALL BY NAME SELECT 'forms' AS feed, * FROM {NAMED_FORMS})
    ANTI JOIN {STUDIES} ON listed_protocol_number = study_name
    WHERE source_name IS NOT NULL
    GROUP BY 1, 2, 3
"""

NAME_CHAINS = f"""
    WITH RECURSIVE names AS (
        SELECT listed_source_name AS source_name, standardised_name FROM {MAPPING}
        WHERE listed_source_name IS NOT NULL
    ), renamings AS (
        SELECT * FROM names WHERE standardised_name <> source_name
    ), walks(source_name, trail) AS (
        SELECT source_name, [source_name] FROM names
        UNION ALL
        SELECT w.source_name, list_append(trail, r.standardised_name)
        FROM walks w JOIN renamings r ON r.source_name = trail[-1]
        WHERE NOT list_contains(trail, r.standardised_name)
    )
    SELECT source_name, trail[-1] AS final_name, (len(trail) - 1)::INT AS hops,
           trail IS NULL AS circular, coalesce(responses, 0) AS response_rows
    FROM names
    LEFT JOIN (SELECT * FROM walks WHERE trail[-1] NOT IN (SELECT source_name FROM renamings))
        USING (source_name)
    LEFT JOIN (SELECT coalesce(stdynm, studynm) AS source_name, count(*) AS responses
               FROM scale_responses GROUP BY 1) USING (source_name)
"""

FORM_ID_AUDIT = """
    SELECT visit_form_id, count(*) AS row_count, count(DISTINCT raw_filename) AS file_count,
           max(in_file) AS most_in_one_file,
           CASE WHEN coalesce(visit_form_id, '') IN ('', 'nan') THEN 'missing'
                WHEN most_in_one_file > 1 THEN 'repeated' ELSE 'ok' END AS verdict
    FROM (SELECT *, count(*) OVER (PARTITION BY visit_form_id, raw_filename) AS in_file
          FROM form_reports)
    GROUP BY 1
"""

COLLIDING_RESPONSE_KEYS = f"""
    SELECT {RESPONSE_KEY}, ck, count(*) OVER (PARTITION BY ck) AS keys_sharing,
           concat_ws('|', {RESPONSE_KEY}) AS separated_key
    FROM ({CURRENT_RESPONSES}) QUALIFY keys_sharing > 1
"""
