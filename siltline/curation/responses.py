"""The master response table: one answer per question of each administered form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.curation.studies import STUDY_ATTRIBUTES, StudyDirectory
from siltline.functions.times import parse_any_time
from siltline.functions.values import (
    blank_to_null,
    composite_key,
    all_not_null,
    row_uuid,
)
from siltline.lake.tables import Table
from siltline.lineage import RAW_ROW_ID, ROW_ID
from siltline.operators.changes import join_states
from siltline.operators.ranking import keep_max_answer
from siltline.operators.schema import with_text_columns

RESPONSE_ID = "qs_pk"
RESPONSE_KEY = ("stdynm", "sitenum", "scrnum", "visitnm", "formnm", "qstestcd")
KEY_WITHIN_STUDY = RESPONSE_KEY[1:]

_DETAIL_COLUMNS = ("country", "visitnum", "qslang", "form_version", "qsdtc", "qstest")
_ANSWER_COLUMNS = ("qsorres", "qsnd", "qsreasnd", "qsrater")


def get_source_study_name() -> Column:
    """Return the source study name from ``stdynm``, falling back to the legacy ``studynm``."""
    return F.coalesce("stdynm", "studynm")


def get_current_responses(raw_df: DataFrame, directory: StudyDirectory) -> DataFrame:
    """Return cleaned responses from each study's latest delivery, deduplicated by response key.

    Deduplication keeps the maximum answer, so a blank never overrides a score. Superseded
    deliveries are filtered out at read time. The remaining rows are shuffled once, on the full
    key, so a large study does not cause partition skew.
    """
    responses = with_text_columns(
        raw_df, ["studynm", *RESPONSE_KEY, *_DETAIL_COLUMNS, *_ANSWER_COLUMNS]
    )
    latest = directory.latest_deliveries(responses, get_source_study_name())
    valid_df = latest.where(all_not_null(KEY_WITHIN_STUDY))
    deduplicated_df = keep_max_answer(
        valid_df, ["study_name", *KEY_WITHIN_STUDY], "qsorres", ROW_ID
    )
    cleaned_df = deduplicated_df.withColumns(
        {
            "stdynm": F.col("study_name"),
            "qsdtc": parse_any_time(F.col("qsdtc")),
            **{
                name: blank_to_null(F.col(name))
                for name in ("qslang", *_ANSWER_COLUMNS)
            },
        }
    )
    return directory.describe(cleaned_df).select(
        *RESPONSE_KEY,
        *_DETAIL_COLUMNS,
        *_ANSWER_COLUMNS,
        F.col(ROW_ID).alias(RAW_ROW_ID),
        composite_key([F.col(name) for name in RESPONSE_KEY]).alias("ck"),
        *STUDY_ATTRIBUTES,
    )


def write_responses(table: Table, responses: DataFrame) -> DataFrame:
    """Overwrite the table with ``responses``, preserving the ids of existing response keys."""
    response_id = row_uuid()
    if table.exists():
        existing_ids = table.read().select(*RESPONSE_KEY, RESPONSE_ID)
        responses = responses.join(existing_ids, list(RESPONSE_KEY), "left")
        response_id = F.coalesce(RESPONSE_ID, response_id)
    return table.replace(responses.withColumn(RESPONSE_ID, response_id))


def diff_answers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the answers ``added``, ``withdrawn`` or ``corrected`` between two snapshots."""
    columns = [*RESPONSE_KEY, "qsorres"]
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(~old.qsorres.eqNullSafe(new.qsorres), "corrected")
    )
    return (
        join_states(before.select(columns), after.select(columns), RESPONSE_KEY, "full")
        .select(
            *RESPONSE_KEY,
            change_kind.alias("change_kind"),
            old.qsorres.alias("old_answer"),
            new.qsorres.alias("new_answer"),
        )
        .where(F.col("change_kind").isNotNull())
    )
