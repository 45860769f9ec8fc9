"""DuckDB SQL that computes the expected results of the curation queries from the dataset tables."""

from siltline.extract.expected_sql import build_lines_as_of_sql
from siltline.transform.expected_sql import LATEST_EXTRACTS

RESPONSE_KEY = "stdynm, sitenum, scrnum, visitnm, formnm, qstestcd"
FORM_KEY = "study_name, site_number, screening_number, visit_name, form_name"
STUDY_ATTRIBUTES = "internal_study_name, general_research_access, active_study"


def _build_lookup_sql(table: str, key: str, value_columns: str) -> str:
    return f"""(
        SELECT {key} AS listed_{key}, {value_columns} FROM {table}
        WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM {table})
        QUALIFY raw_pk = max(raw_pk) OVER (PARTITION BY {key})
    )"""


MAPPING = _build_lookup_sql("study_mapping", "source_name", "standardised_name")
STUDIES = _build_lookup_sql("study_list", "protocol_number", STUDY_ATTRIBUTES)

NAMED_RESPONSES = f"""(
    SELECT r.*, coalesce(stdynm, studynm) AS source_name,
           coalesce(standardised_name, stdynm, studynm) AS study_name
    FROM scale_responses r LEFT JOIN {MAPPING} ON listed_source_name = coalesce(stdynm, studynm)
)"""

NAMED_FORMS = f"""(
    SELECT f.*, protocol_number AS source_name,
           coalesce(standardised_name, protocol_number) AS study_name
    FROM form_reports f LEFT JOIN {MAPPING} ON listed_source_name = protocol_number
)"""


def build_responses_before_sql(cutoff_date: str) -> str:
    """Build SQL for the curated responses, using deliveries ingested before ``cutoff_date``."""
    return rf"""
        WITH latest AS (
            SELECT * FROM {NAMED_RESPONSES} WHERE raw_ingestiondtc < TIMESTAMP '{cutoff_date}'
            QUALIFY raw_fileloaddate = max(raw_fileloaddate) OVER (PARTITION BY study_name)
        ), answers AS (
            SELECT *, study_name || sitenum || scrnum || visitnm || formnm || qstestcd AS ck
            FROM latest WHERE ck IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY study_name, sitenum, scrnum, visitnm, formnm, qstestcd
                ORDER BY coalesce(qsorres, '') DESC, raw_pk DESC) = 1
        )
        SELECT study_name AS stdynm, sitenum, scrnum, visitnm, formnm, qstestcd, country, visitnum,
               nullif(qslang, '') AS qslang, form_version,
               try_strptime(qsdtc, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S',
                                    '%d-%b-%Y', '%m/%d/%Y']) AS qsdtc,
               qstest, nullif(qsorres, '') AS qsorres, nullif(qsnd, '') AS qsnd,
               nullif(qsreasnd, '') AS qsreasnd, nullif(qsrater, '') AS qsrater,
               raw_pk AS raw_table_id, ck, {STUDY_ATTRIBUTES}
        FROM answers LEFT JOIN {STUDIES} ON listed_protocol_number = study_name
    """


def build_scale_name_sql(form_name: str) -> str:
    """Build a SQL expression for the first known scale name that the form name contains."""
    scale_names = "['ADAS', 'ADL', 'CDR', 'MMSE', 'WAIS', 'ADCS', 'Mini-Mental']"
    return f"[name FOR name IN {scale_names} IF contains({form_name}, name)][1]"


def _build_answer_sql(label: str) -> str:
    return f"last(qsorres ORDER BY qstestcd) FILTER (qstest = $${label}$$)"


def _score(column: str) -> str:
    number_pattern = r"^ *(-?\d{1,6}(\.\d\d?)?) *$"
    return (
        f"try_cast(regexp_extract({column}, '{number_pattern}', 1) AS DECIMAL(12, 2))"
    )


def _build_measure_sql(description: str) -> str:
    return f"max(outcome_value) FILTER (description = '{description}')"


def _build_flag_sql(description: str) -> str:
    return (
        f"CASE {_build_measure_sql(description)} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END"
    )


CURRENT_RESPONSES = build_responses_before_sql("9999-12-31")

ANSWERS_BY_FORM = f"""(
    SELECT *, stdynm AS study_name, sitenum AS site_number, scrnum AS screening_number,
           visitnm AS visit_name, formnm AS form_name
    FROM ({CURRENT_RESPONSES})
)"""
SCALES = "(VALUES ('ADAS'), ('ADL'), ('CDR'), ('MMSE'), ('WAIS')) scales(scale)"
IS_SCALE = "regexp_matches(formnm, 'ADAS|ADCS|CDR|MMSE|WAIS|Mini-Mental')"

ANSWER_CHANGES = f"""
    SELECT {RESPONSE_KEY},
           CASE WHEN a.ck IS NULL THEN 'added' WHEN b.ck IS NULL THEN 'withdrawn'
                ELSE 'corrected' END AS change_kind,
           a.qsorres AS old_answer, b.qsorres AS new_answer
    FROM ({build_responses_before_sql("2024-10-01")}) a
    FULL JOIN ({CURRENT_RESPONSES}) b USING ({RESPONSE_KEY})
    WHERE a.ck IS NULL OR b.ck IS NULL OR a.qsorres IS DISTINCT FROM b.qsorres
"""

CURRENT_FORMS = f"""
    WITH latest AS (
        SELECT * FROM {NAMED_FORMS} WHERE study_name IS NOT NULL
        QUALIFY raw_fileloaddate = max(raw_fileloaddate) OVER (PARTITION BY study_name)
    )
    SELECT raw_pk AS raw_table_id,
           coalesce(visit_form_id, md5(
               protocol_number || site_number || screening_number || visit_name || form_name
               || row_number() OVER (
                   PARTITION BY protocol_number, site_number, screening_number, visit_name,
                                form_name
                   ORDER BY first_completed_edited_date NULLS FIRST, raw_pk))) AS visit_form_id,
           {FORM_KEY}, form_status, rater_name, rater_email_address, first_completed_edited_date,
           {STUDY_ATTRIBUTES}
    FROM latest LEFT JOIN {STUDIES} ON listed_protocol_number = study_name
"""

CURRENT_STUDIES = f"""
    SELECT raw_pk AS raw_table_id, protocol_number, {STUDY_ATTRIBUTES} FROM study_list
    WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list)
"""

MASTER_LEVELS = f"""
    SELECT CASE grouping(scrnum, visitnm) WHEN 3 THEN 'sites' WHEN 1 THEN 'subjects'
                ELSE 'visits' END AS master,
           stdynm, sitenum, scrnum, visitnm, count(*) AS response_count
    FROM ({CURRENT_RESPONSES})
    GROUP BY stdynm, sitenum, ROLLUP (scrnum, visitnm)
"""

RATERS = f"""
    SELECT rater_email_address, count(*) AS form_count, count(DISTINCT study_name) AS study_count
    FROM ({CURRENT_FORMS}) WHERE rater_email_address <> 'nan' GROUP BY 1
"""

SCALE_HEADERS = f"""
    SELECT {FORM_KEY}, {STUDY_ATTRIBUTES}, count(*) AS response_count
    FROM {ANSWERS_BY_FORM} WHERE {IS_SCALE} GROUP BY ALL
"""

STUDY_SCALES = f"""
    SELECT internal_study_name, {build_scale_name_sql("form_name")} AS scale,
           count(DISTINCT form_name) AS form_names, count(*) AS administrations
    FROM ({SCALE_HEADERS}) WHERE internal_study_name IS NOT NULL GROUP BY 1, 2
"""

MMSE_RESULTS = f"""
    SELECT {FORM_KEY}, {STUDY_ATTRIBUTES},
           {_build_answer_sql("Place (Town)")} AS place_town,
           {_build_answer_sql("Word-Recall")} AS wordrecall,
           {_build_answer_sql("Count Back")} AS count_back,
           {_build_answer_sql("Copy/Draw")} AS copy_draw,
           {_build_answer_sql("Follows Steps?")} AS follows_steps,
           {_build_answer_sql("Rater's Note")} AS raters_note
    FROM {ANSWERS_BY_FORM} WHERE contains(formnm, 'MMSE') GROUP BY ALL
"""

MMSE_TOTALS = f"""
    SELECT {FORM_KEY},
           CASE WHEN list_count(scores) = 5 THEN list_sum(scores)::DECIMAL(12, 2) END
               AS strict_total,
           coalesce(list_sum(scores), 0)::DECIMAL(12, 2) AS lenient_total
    FROM (
        SELECT *, [{_score("place_town")}, {_score("wordrecall")}, {_score("count_back")},
                   {_score("copy_draw")}, {_score("follows_steps")}] AS scores
        FROM ({MMSE_RESULTS})
    )
"""

SCALE_RESULT_CELLS = rf"""
    WITH cells AS (
        SELECT *,
               regexp_replace(regexp_replace(lower(qstest), '[\n\t\[\]{{}}(),;=+''.?-]', '', 'g'),
                              '[/ ]', '_', 'g') AS column_name
        FROM {ANSWERS_BY_FORM}
        JOIN {SCALES} ON contains(formnm, scale)
        WHERE {IS_SCALE}
    )
    SELECT scale, {FORM_KEY}, column_name, last(qsorres ORDER BY qstestcd) AS answer
    FROM cells WHERE column_name <> '' GROUP BY ALL HAVING answer IS NOT NULL
"""

TEST_RESULTS = f"""(
    SELECT t.healthcare_product_name, t.id AS assessment_id, raw_pk AS raw_table_id,
           test_name, started_at,
           {_build_measure_sql("Accuracy")} AS accuracy,
           {_build_measure_sql("ReactionTime")} AS reaction_time,
           {_build_measure_sql("TotalCorrect")} AS total_correct,
           {_build_measure_sql("TotalErrors")} AS total_errors,
           {_build_flag_sql("TestCompletion")} AS test_completion,
           {_build_flag_sql("TestPerformance")} AS test_performance,
           {_build_flag_sql("TestIntegrity")} AS test_integrity
    FROM (SELECT * FROM {LATEST_EXTRACTS}
          QUALIFY raw_pk = max(raw_pk) OVER (PARTITION BY healthcare_product_name, id)) t
    JOIN test_outcomes o
      ON o.assessment_test_id = t.id AND o.healthcare_product_name = t.healthcare_product_name
    JOIN outcome_labels l
      ON l.id = o.outcome_id AND l.healthcare_product_name = t.healthcare_product_name
    GROUP BY 1, 2, 3, 4, 5
)"""

CARD_MATCH_RESULTS = f"""
    SELECT * EXCLUDE (test_name, started_at) FROM {TEST_RESULTS} WHERE test_name = 'Card Match'
"""

MOVE_RATES = f"""
    SELECT source_table, subject_id,
           sum(epoch(date_trunc('second', ended_at))
               - epoch(date_trunc('second', started_at)))::BIGINT AS total_seconds,
           sum(move_count)::BIGINT AS total_moves,
           total_moves / nullif(total_seconds, 0) AS moves_per_second
    FROM {LATEST_EXTRACTS} GROUP BY 1, 2
"""

TEST_PROTOCOLS = rf"""
    SELECT raw_pk, study_name, spaced_name,
           coalesce(standardised_name, spaced_name) AS standard_name, protocol_number
    FROM (
        SELECT *, CASE WHEN regexp_matches(study_name, '[ _-]') THEN study_name
                       ELSE study_name[:1] || regexp_replace(study_name[2:], '([A-Z])', ' \1', 'g')
                  END AS spaced_name
        FROM assessment_tests
    )
    LEFT JOIN {MAPPING} ON listed_source_name = spaced_name
    LEFT JOIN {_build_lookup_sql("study_list", "internal_study_name", "protocol_number")}
      ON listed_internal_study_name = coalesce(standardised_name, spaced_name)
"""

PRODUCT_SALES = f"""
    SELECT product_id, count(*) AS line_count, sum(order_qty)::BIGINT AS total_qty,
           sum(order_qty * unit_price)::DECIMAL(38, 4) AS gross_amount
    FROM {build_lines_as_of_sql("2025-01-01")} GROUP BY 1
"""

STUDY_PROGRESS = f"""
    SELECT study_name, listed.internal_study_name, listed.active_study,
           count(DISTINCT sitenum) AS sites,
           count(DISTINCT [sitenum, scrnum]) FILTER (ck IS NOT NULL) AS subjects,
           count(DISTINCT [sitenum, scrnum, visitnm]) FILTER (ck IS NOT NULL) AS visits,
           count(ck) AS responses,
           count(*) FILTER (ck IS NULL) AS forms,
           count(*) FILTER (form_status = 'In Progress') AS open_forms
    FROM (SELECT * FROM {ANSWERS_BY_FORM} UNION ALL BY NAME SELECT * FROM ({CURRENT_FORMS}))
    LEFT JOIN {STUDIES} listed ON listed_protocol_number = study_name
    GROUP BY 1, 2, 3
"""

REPORTED_REVIEWS = """
    WITH history AS (
        SELECT [protocol_number, site_number, screening_number, visit_name, form_name] AS form,
               raw_fileloaddate AS reported_on,
               [nullif(nullif(value, ''), 'nan')
                FOR value IN [form_status, first_completed_edited_date, rater_email_address]
               ] AS state,
               nullif(nullif(reason_for_review, ''), 'nan') AS reason
        FROM form_reports WHERE list_count(form) = 5
        QUALIFY row_number() OVER (
            PARTITION BY form, raw_fileloaddate
            ORDER BY raw_ingestiondtc DESC, visit_form_id DESC NULLS LAST, raw_pk DESC) = 1
    ), reviews AS (
        SELECT md5(to_json(form)) AS review_id, form[1] AS protocol_number, form[2] AS site_number,
               form[3] AS screening_number, form[4] AS visit_name, form[5] AS form_name,
               last(state ORDER BY reported_on)[1] AS form_status,
               last(state ORDER BY reported_on)[3] AS rater_email_address,
               min(reported_on) FILTER (reason IS NOT NULL) AS raised_on,
               min(reported_on) FILTER (state[1] IN ('Reviewed', 'Locked')) AS signed_off_on,
               count(DISTINCT reason) AS review_reasons,
               sum(len([i FOR i IN [1, 2, 3] IF state[i] IS DISTINCT FROM previous[i]]))::BIGINT
                   AS form_changes
        FROM (SELECT *, coalesce(lag(state) OVER (PARTITION BY form ORDER BY reported_on), state)
                            AS previous FROM history)
        GROUP BY form HAVING raised_on IS NOT NULL OR signed_off_on IS NOT NULL
    ), raters AS (
        SELECT protocol_number, site_number,
               first(rater_email_address ORDER BY forms DESC, rater_email_address)
                   AS busiest_rater
        FROM (SELECT protocol_number, site_number, rater_email_address, count(*) AS forms
              FROM reviews WHERE rater_email_address IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT reviews.*, busiest_rater
    FROM reviews LEFT JOIN raters USING (protocol_number, site_number)
"""


def _build_latest_records_sql(table: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY raw_fileloaddate DESC, raw_pk DESC) = 1
    )"""


REVIEW_SUMMARIES = f"""
    WITH reviews AS (
        SELECT *, coalesce(standardised_name, protocol_number) AS study_name
        FROM {_build_latest_records_sql("scale_reviews", "source_table = 'review'")}
        LEFT JOIN {MAPPING} ON listed_source_name = protocol_number
    ), raters AS (
        SELECT {FORM_KEY}, max(rater_email_address) AS rater_email_address
        FROM ({CURRENT_FORMS}) WHERE rater_email_address NOT IN ('', 'nan') GROUP BY ALL
    )
    SELECT r.id AS review_id, r.lead_id, r.study_name, r.site_number, r.screening_number,
           r.visit_name, r.form_name, internal_study_name, rater_email_address,
           upper(r.review_status[:1]) || lower(r.review_status[2:]) AS review_status, r.opened_at,
           count(DISTINCT i.id) AS review_items,
           count(DISTINCT i.id) FILTER (finding NOT IN ('', 'No issue')) AS issues,
           count(c.id) AS requested_changes,
           count(c.id) FILTER (request_status = 'Accepted') AS accepted_changes,
           sum(new_score - old_score) FILTER (request_status = 'Accepted') AS score_shift,
           nullif(nullif(l.lead_name, ''), 'nan') AS lead_name
    FROM reviews r
    LEFT JOIN raters USING ({FORM_KEY})
    LEFT JOIN {STUDIES} ON listed_protocol_number = r.study_name
    LEFT JOIN {_build_latest_records_sql("review_items")} i ON i.review_id = r.id
    LEFT JOIN {_build_latest_records_sql("score_changes")} c ON c.item_id = i.id
    LEFT JOIN {_build_latest_records_sql("scale_reviews", "source_table = 'lead'")} l ON l.id = r.lead_id
    GROUP BY ALL
"""
