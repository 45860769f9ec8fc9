"""Streaming jobs for the study feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.curation.responses import get_source_study_name
from siltline.curation.studies import StudyNameMapping
from siltline.lake.lakehouse import Lakehouse
from siltline.lineage import FILE_DATE
from siltline.quality.audits import count_delivery_rows
from siltline.sources.documents import PathMapping
from siltline.streaming.loads import LandingStream, stream_documents
from siltline.streaming.sinks import run_available_now

MOVE_MAPPINGS = (
    PathMapping("$.EventTypeName", "event_type_name"),
    PathMapping("$.id", "id"),
    PathMapping("$.StreamName", "stream_name"),
    PathMapping("$.CreatedHumanTime", "created_human_time", "datetime"),
    PathMapping("$.Payload.Move", "move_no", "bigint"),
    PathMapping("$.Payload.Correct", "is_correct", "boolean"),
    PathMapping("$.Payload.ElapsedMs", "elapsed_ms", "bigint"),
    PathMapping("$.Payload.Target.X", "target_x", "bigint"),
    PathMapping("$.Payload.Target.Y", "target_y", "bigint"),
)


def stream_moves(
    lake: Lakehouse, landing: LandingStream, schema: StructType, text_column: str
) -> None:
    """Append completed-move events from the event hub, parsing the payload into typed columns."""
    is_completed_move = F.col("event_type_name") == "AssessmentMoveCompleted"
    stream_documents(
        lake, landing, schema, text_column, MOVE_MAPPINGS, is_completed_move
    )


def stream_delivery_sizes(
    lake: Lakehouse,
    landing: LandingStream,
    schema: StructType,
    name_mapping: StudyNameMapping,
) -> None:
    """Maintain a table of each study's latest delivery and its row count as responses arrive.

    The streaming state holds one count per study and file date, so it grows with the number of
    deliveries rather than rows. No watermark is set because rows can arrive arbitrarily late.
    """
    responses = name_mapping.standardise(
        landing.read(lake, "parquet", schema), get_source_study_name()
    )
    counts = (
        responses.where("study_name IS NOT NULL")
        .groupBy("study_name", FILE_DATE)
        .count()
    )

    def write_batch(all_counts: DataFrame, _: str) -> None:
        lake.table(landing.table_name).replace(count_delivery_rows(all_counts))

    run_available_now(
        lake, landing.table_name, counts, write_batch, output_mode="complete"
    )
