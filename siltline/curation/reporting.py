"""The reporting layer: tables defined in SQL and rebuilt from the curated tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from siltline.curation.studies import StudyDirectory
from siltline.lake.lakehouse import Lakehouse, split_table_name
from siltline.operators.sql import run_sql
from siltline.session import run_concurrently

PRODUCT_SALES_SQL = """
    SELECT product_id,
           count(*) AS line_count,
           sum(order_qty) AS total_qty,
           sum(CAST(order_qty * unit_price AS DECIMAL(38, 4))) AS gross_amount
    FROM order_lines
    GROUP BY product_id
"""

# Study progress across the response and form feeds. A study may appear in only one feed.
STUDY_PROGRESS_SQL = """
    WITH answered AS (
        SELECT stdynm AS study_name,
               count(DISTINCT sitenum) AS sites,
               count(DISTINCT sitenum, scrnum) AS subjects,
               count(*) AS visits,
               sum(response_count) AS responses
        FROM visits
        GROUP BY stdynm
    ), reported AS (
        SELECT study_name,
               count(*) AS forms,
               count_if(form_status = 'In Progress') AS open_forms
        FROM forms
        GROUP BY study_name
    )
    SELECT study_name, internal_study_name, active_study,
           coalesce(sites, 0) AS sites,
           coalesce(subjects, 0) AS subjects,
           coalesce(visits, 0) AS visits,
           coalesce(responses, 0) AS responses,
           coalesce(forms, 0) AS forms,
           coalesce(open_forms, 0) AS open_forms
    FROM answered
    FULL JOIN reported USING (study_name)
    LEFT JOIN studies ON protocol_number = study_name
"""

# Response completeness per site, used for site monitoring.
SITE_COMPLETENESS_SQL = """
    SELECT stdynm AS study_name, sitenum AS site_number,
           count(*) AS questions,
           count(qsorres) AS answered,
           count(qsorres) / count(*) AS answered_share,
           max(qsdtc) AS last_asked_at
    FROM responses
    GROUP BY stdynm, sitenum
"""

# Rating scale usage per study and visit.
SCALE_USAGE_SQL = """
    SELECT study_name, visit_name, form_name,
           count(*) AS administrations,
           sum(response_count) AS responses
    FROM scale_base
    GROUP BY study_name, visit_name, form_name
"""

# Subject performance on computerised tests, excluding practice runs.
TEST_PERFORMANCE_SQL = """
    SELECT protocol_number AS study_name, healthcare_product_name, test_name,
           count(*) AS tests,
           count(DISTINCT subject_id) AS subjects,
           avg(accuracy) AS mean_accuracy,
           avg(reaction_time) AS mean_reaction_time
    FROM test_scores
    WHERE is_practice IS DISTINCT FROM 1
    GROUP BY protocol_number, healthcare_product_name, test_name
"""

STUDY_REPORTS = {
    "study_progress": STUDY_PROGRESS_SQL,
    "site_completeness": SITE_COMPLETENESS_SQL,
    "scale_usage": SCALE_USAGE_SQL,
    "test_performance": TEST_PERFORMANCE_SQL,
}
_REPORT_SOURCES = (
    "transformed.responses",
    "transformed.forms",
    "curated.visits",
    "curated.scale_base",
    "curated.test_scores",
)


def publish_report(
    lake: Lakehouse,
    name: str,
    query: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Write a query result to ``reporting.<name>``, overwriting any existing data and schema."""
    return lake.table(f"reporting.{name}").replace(run_sql(lake.spark, query, tables))


def publish_study_reports(
    lake: Lakehouse, directory: StudyDirectory
) -> dict[str, DataFrame]:
    """Rebuild all study reports from the stored transformed and curated tables."""
    tables = {
        split_table_name(name)[1]: lake.table(name).read() for name in _REPORT_SOURCES
    }
    tables["studies"] = directory.studies
    jobs = [
        partial(publish_report, lake, *report, tables)
        for report in STUDY_REPORTS.items()
    ]
    return dict(zip(STUDY_REPORTS, run_concurrently(lake.spark, jobs)))
