"""Review tables derived only from form reports: reviewed forms, review reasons and field changes.

This is the site-reported counterpart to :mod:`siltline.curation.review_system`, built from
successive reports of the same form. Ids are hashes of natural keys, so they are stable.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.curation.forms import EDITED_ON, REPORTED_FORM_KEY
from siltline.functions.values import blank_to_null, all_not_null, is_present
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import FILE_DATE, INGESTED_AT, ROW_ID
from siltline.operators.ranking import keep_first, keep_latest
from siltline.session import run_concurrently

SIGNED_OFF_STATUSES = ("Reviewed", "Locked")

# These columns capture the ways a score is amended: editing, re-rating or reopening its form.
_TRACKED_COLUMNS = ("form_status", EDITED_ON, "rater_email_address")
_SITE_KEY = list(REPORTED_FORM_KEY[:2])


def write_reported_reviews(lake: Lakehouse, reports: DataFrame) -> dict[str, DataFrame]:
    """Write the form history and the four curated review tables derived from it."""
    history = lake.table("transformed.form_history").replace(
        build_form_history(reports)
    )
    reviews = lake.table("curated.reported_reviews").replace(reported_reviews(history))
    derived_tables = {
        "busiest_raters": busiest_raters(reviews),
        "review_reasons": review_reasons(history),
        "form_changes": form_changes(history.join(reviews, "review_id", "left_semi")),
    }
    jobs = [
        partial(lake.table(f"curated.{name}").replace, df)
        for name, df in derived_tables.items()
    ]
    return {
        "reported_reviews": reviews,
        **dict(zip(derived_tables, run_concurrently(lake.spark, jobs))),
    }


def build_form_history(reports: DataFrame) -> DataFrame:
    """Deduplicate to one row per form and report date, converting blanks and ``nan`` to null."""
    versions = keep_latest(
        reports.where(all_not_null(REPORTED_FORM_KEY)),
        [*REPORTED_FORM_KEY, FILE_DATE],
        [INGESTED_AT, "visit_form_id", ROW_ID],
    )
    return versions.select(
        _hash_columns(*REPORTED_FORM_KEY).alias("review_id"),
        *REPORTED_FORM_KEY,
        F.col(FILE_DATE).alias("reported_on"),
        *(
            _value(name).alias(name)
            for name in (*_TRACKED_COLUMNS, "reason_for_review")
        ),
    )


def reported_reviews(history: DataFrame) -> DataFrame:
    """Return one row per form that ever had a review reason or was signed off."""
    reported_on = F.col("reported_on")
    has_review_reason = F.col("reason_for_review").isNotNull()
    is_signed_off = F.col("form_status").isin(*SIGNED_OFF_STATUSES)
    forms = history.groupBy("review_id", *REPORTED_FORM_KEY).agg(
        F.max_by("form_status", reported_on).alias("form_status"),
        F.max_by("rater_email_address", reported_on).alias("rater_email_address"),
        F.min(F.when(has_review_reason, reported_on)).alias("raised_on"),
        F.min(F.when(is_signed_off, reported_on)).alias("signed_off_on"),
    )
    return forms.where(F.coalesce("raised_on", "signed_off_on").isNotNull())


def review_reasons(history: DataFrame) -> DataFrame:
    """Return one row per review and distinct reason, with its first and last report dates."""
    return (
        history.where(F.col("reason_for_review").isNotNull())
        .groupBy("review_id", "reason_for_review")
        .agg(
            F.min("reported_on").alias("first_seen"),
            F.max("reported_on").alias("last_seen"),
        )
        .withColumn("reason_id", _hash_columns("review_id", "reason_for_review"))
    )


def form_changes(history: DataFrame) -> DataFrame:
    """Return one row per tracked field that differs from the form's previous report.

    The history has one row per form and report date, so source duplicates cannot skew the window.
    """
    form_window = Window.partitionBy("review_id").orderBy("reported_on")
    previous = F.col("previous")
    change_structs = [
        F.struct(
            F.lit(name).alias("changed_field"),
            previous[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in _TRACKED_COLUMNS
    ]
    return (
        history.withColumn(
            "previous", F.lag(F.struct(*_TRACKED_COLUMNS)).over(form_window)
        )
        .where(previous.isNotNull())
        .select("review_id", "reported_on", F.inline(F.array(*change_structs)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def busiest_raters(reviews: DataFrame) -> DataFrame:
    """Return the rater with the most reviews at each site, breaking ties by email address."""
    rater_counts = (
        reviews.groupBy(*_SITE_KEY, F.col("rater_email_address").alias("busiest_rater"))
        .agg(F.count("*").alias("rater_reviews"))
        .dropna()
    )
    return keep_first(
        rater_counts, _SITE_KEY, [F.desc("rater_reviews"), F.asc("busiest_rater")]
    )


def _hash_columns(*columns: str) -> Column:
    return F.md5(F.to_json(F.array(*columns)))


def _value(column_name: str) -> Column:
    return F.when(is_present(F.col(column_name)), blank_to_null(F.col(column_name)))
