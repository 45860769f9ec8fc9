"""Curated tables for the review system, in which leads review rating forms.

The raw tables hold every ingested version of a record. The latest versions are mirrored first,
and the curated tables then link leads, reviews, findings and score changes. Orphan records are
kept, with nulls in the columns that come from the missing parent.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.curation.forms import FORM_KEY
from siltline.curation.studies import StudyDirectory
from siltline.functions.values import blank_to_null, is_present
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import FILE_DATE, ROW_ID
from siltline.operators.ranking import keep_latest
from siltline.session import run_concurrently
from siltline.transform.mirror import MirrorSpec, mirror_raw_table

RAW_REVIEW_TABLES = ("scale_reviews", "review_items", "score_changes")

NO_ISSUE = "No issue"
ACCEPTED = "Accepted"
CLOSED = "Closed"


def mirror_review_system(
    lake: Lakehouse, raw_tables: Mapping[str, DataFrame], run_time: datetime
) -> dict[str, DataFrame]:
    """Mirror the latest version of each record by file date, regardless of arrival order."""
    leads_and_reviews = raw_tables["scale_reviews"]
    source_table = F.col("source_table")
    combined_df = raw_tables["scale_reviews"]
    source_table = F.col("source_table")
    lead_columns = ["lead_name", "lead_email", "is_active"]
    versions = {
        "lead": combined_df.where(source_table == "lead").select(
            ROW_ID, "id", *lead_columns, FILE_DATE
        ),
        "review": combined_df.where(source_table == "review").drop(
            "source_table", *lead_columns
        ),
        "review_item": raw_tables["review_items"],
        "score_change": raw_tables["score_changes"],
    }

    def mirror_entity(name: str) -> DataFrame:
        latest = keep_latest(versions[name], ["id"], [FILE_DATE, ROW_ID])
        mirror_raw_table(lake, MirrorSpec(f"transformed.{name}"), latest, run_time)
        return lake.table(f"transformed.{name}").read()

    jobs = [partial(mirror_entity, name) for name in versions]
    return dict(zip(versions, run_concurrently(lake.spark, jobs)))


def write_review_tables(
    lake: Lakehouse,
    mirror_tables: Mapping[str, DataFrame],
    forms: DataFrame,
    directory: StudyDirectory,
) -> dict[str, DataFrame]:
    """Write the four curated tables, finest grain first, each aggregating the one just written."""
    changes = lake.table("curated.score_changes").replace(
        score_changes(mirror_tables["score_change"])
    )
    findings = review_items(mirror_tables["review_item"], changes)
    items = lake.table("curated.review_items").replace(findings)
    reviews = lake.table("curated.scale_reviews").replace(
        scale_reviews(mirror_tables["review"], items, forms, directory)
    )
    return {
        "score_changes": changes,
        "review_items": items,
        "scale_reviews": reviews,
        "leads": lake.table("curated.leads").replace(
            summarise_leads(mirror_tables["lead"], reviews)
        ),
    }


def score_changes(change_requests: DataFrame) -> DataFrame:
    """Return score change requests with ``score_shift``, the new score minus the old score."""
    return change_requests.select(
        F.col("id").alias("change_id"),
        *("item_id", "old_score", "new_score", "request_status"),
        (F.col("new_score") - F.col("old_score")).alias("score_shift"),
    )


def review_items(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Return review items with their change request counts and total accepted score shift."""
    is_accepted = F.col("request_status") == ACCEPTED
    change_totals = changes.groupBy("item_id").agg(
        F.count("*").alias("requested_changes"),
        F.count_if(is_accepted).alias("accepted_changes"),
        F.sum(F.when(is_accepted, F.col("score_shift"))).alias("score_shift"),
    )
    findings = items.select(
        F.col("id").alias("item_id"),
        *("review_id", "question_code"),
        *(
            blank_to_null(F.col(name)).alias(name)
            for name in ("finding", "item_comment")
        ),
    )
    return findings.join(change_totals, "item_id", "left").fillna(
        0, change_totals.columns[1:3]
    )


def scale_reviews(
    reviews: DataFrame, items: DataFrame, forms: DataFrame, directory: StudyDirectory
) -> DataFrame:
    """Enrich each review with its study, the reported form's rater and its item totals.

    If retakes of a form have different raters, the lexicographically greatest email is used.
    """
    count_exprs = {
        "review_items": F.count("*"),
        "issues": F.count_if(F.col("finding") != NO_ISSUE),
        "requested_changes": F.sum("requested_changes"),
        "accepted_changes": F.sum("accepted_changes"),
    }
    totals = items.groupBy("review_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum("score_shift").cast("decimal(18,1)").alias("score_shift"),
    )
    rater_email = blank_to_null(F.col("rater_email_address"))
    grouped_forms = forms.where(is_present(rater_email)).groupBy(*FORM_KEY)
    raters = grouped_forms.agg(F.max(rater_email).alias("rater_email_address"))
    with_studies = directory.describe(
        directory.standardise(reviews, F.col("protocol_number"))
    )
    with_raters = with_studies.join(raters, list(FORM_KEY), "left").select(
        F.col("id").alias("review_id"),
        *("lead_id", *FORM_KEY, "internal_study_name", "rater_email_address"),
        F.initcap("review_status").alias("review_status"),
        "opened_at",
    )
    return with_raters.join(totals, "review_id", "left").fillna(0, list(count_exprs))


def summarise_leads(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each lead with counts of their total and open (not closed) reviews."""
    review_counts = reviews.groupBy("lead_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(~F.col("review_status").eqNullSafe(CLOSED)).alias("open_reviews"),
    )
    lead_name = blank_to_null(F.col("lead_name"))
    cleaned_leads = leads.select(
        F.col("id").alias("lead_id"),
        F.when(is_present(lead_name), lead_name).alias("lead_name"),
        *("lead_email", "is_active"),
    )
    return cleaned_leads.join(review_counts, "lead_id", "left").fillna(
        0, review_counts.columns[1:]
    )
