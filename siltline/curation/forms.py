"""The master form table: every form in each study's latest report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.curation.studies import STUDY_ATTRIBUTES, StudyDirectory, StudyNameMapping
from siltline.lineage import RAW_ROW_ID, ROW_ID
from siltline.operators.ranking import fill_surrogate_key
from siltline.operators.schema import with_text_columns

FORM_KEY = ("study_name", "site_number", "screening_number", "visit_name", "form_name")
REPORTED_FORM_KEY = ("protocol_number", *FORM_KEY[1:])
EDITED_ON = "first_completed_edited_date"

_DETAIL_COLUMNS = ("form_status", "rater_name", "rater_email_address", EDITED_ON)


def get_reported_forms(raw_df: DataFrame, name_mapping: StudyNameMapping) -> DataFrame:
    """Return each study's latest report rows with ``study_name``, leaving missing ids unfilled."""
    reports = with_text_columns(
        raw_df, ["visit_form_id", *REPORTED_FORM_KEY, *_DETAIL_COLUMNS]
    )
    return name_mapping.latest_deliveries(reports, F.col("protocol_number"))


def get_current_forms(
    raw_df: DataFrame,
    directory: StudyDirectory,
    tiebreak: Sequence[str] = (ROW_ID,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each study's latest report rows with study attributes and a form id.

    Missing ids get a surrogate key derived from the source form key and the row's position among
    retakes of that form, ordered by edit date and then ``tiebreak``. Ids therefore stay stable
    when the study name mapping is corrected. Columns absent from all reports are null; ``keep``
    lists additional columns to pass through.
    """
    required_columns = [
        ROW_ID,
        "visit_form_id",
        "protocol_number",
        *FORM_KEY,
        *_DETAIL_COLUMNS,
        *tiebreak,
        *keep,
    ]
    latest = get_reported_forms(raw_df, directory).select(
        *dict.fromkeys(required_columns)
    )
    forms = fill_surrogate_key(
        latest, "visit_form_id", REPORTED_FORM_KEY, [EDITED_ON, *tiebreak]
    )
    return directory.describe(forms).select(
        F.col(ROW_ID).alias(RAW_ROW_ID),
        "visit_form_id",
        *FORM_KEY,
        *_DETAIL_COLUMNS,
        *STUDY_ATTRIBUTES,
        *keep,
    )
