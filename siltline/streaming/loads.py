"""Streaming loads that read a landing folder and resume from a checkpoint.

A stream has a fixed schema and processes each path once. Use the batch load to handle schema drift
and redelivered files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline import storage
from siltline.functions.file_names import get_file_metadata
from siltline.functions.values import all_not_null
from siltline.lake.lakehouse import Lakehouse
from siltline.lake.merging import merge_into
from siltline.lineage import add_row_lineage, file_lineage
from siltline.operators.merge import MergeRules
from siltline.sources.documents import (
    PathMapping,
    flatten_documents,
    unreadable_documents,
)
from siltline.sources.json_lines import JsonLinesFormat
from siltline.streaming.sinks import append_idempotent, run_available_now


@dataclass(frozen=True)
class LandingStream:
    """A landing folder, its target table, and the maximum number of files per micro-batch."""

    folder: str
    table_name: str
    max_batch_files: int = 10_000

    @property
    def reject_table(self) -> str:
        """The name of the table for rejected rows."""
        return f"{self.table_name}_rejects"

    def read(
        self, lake: Lakehouse, extension: str, schema: StructType | str
    ) -> DataFrame:
        """Stream the files with this extension (case-insensitive). JSON is read as text lines."""
        extension_glob = "".join(
            f"[{letter.lower()}{letter.upper()}]" for letter in extension
        )
        storage.create_folder(lake.path(self.folder))
        return lake.spark.readStream.load(
            lake.path(self.folder),
            "text" if extension == "json" else extension,
            schema,
            pathGlobFilter=f"*.{extension_glob}",
            recursiveFileLookup=extension == "parquet",
            maxFilesPerTrigger=self.max_batch_files,
            # By default, Spark ignores late-arriving files over a week older than the newest file.
            maxFileAge="36500d",
        )


def stream_json_lines(
    lake: Lakehouse, landing: LandingStream, schema: str, load_time: datetime
) -> None:
    """Append each new JSON Lines file to a bronze table exactly once, with lineage."""
    reader = JsonLinesFormat(schema)
    lineage_columns = file_lineage(get_file_metadata("file_name"))
    lines = landing.read(lake, "json", "value string").withColumns(lineage_columns)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        append_idempotent(
            lake.table(landing.table_name), add_row_lineage(batch_df, load_time), label
        )

    run_available_now(
        lake,
        landing.table_name,
        reader.parse(lines, reader.declared_schema()),
        write_batch,
    )


def stream_row_versions(
    lake: Lakehouse,
    landing: LandingStream,
    schema: StructType,
    keys: Sequence[str],
    version: str,
) -> None:
    """Upsert the latest version of each key, regardless of the order Parquet files arrive in.

    The target table holds the state. Only a higher version overwrites a row, so late files and
    replays are safe. Rows with a null key or version go to the reject table.
    """
    is_valid = all_not_null([*keys, version])
    is_newer = F.col("batch")[version] > F.col("target")[version]
    rules = MergeRules(keys, latest_by=[version], update_if=lambda _: is_newer)
    table = lake.table(landing.table_name)
    table.evolve(schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        merge_into(table, batch_df.where(is_valid), rules)
        if not (rejected_df := batch_df.where(~is_valid)).isEmpty():
            append_idempotent(lake.table(landing.reject_table), rejected_df, label)

    run_available_now(
        lake, landing.table_name, landing.read(lake, "parquet", schema), write_batch
    )


def stream_documents(
    lake: Lakehouse,
    landing: LandingStream,
    schema: StructType,
    text_column: str,
    mappings: Sequence[PathMapping],
    predicate: Column,
) -> None:
    """Flatten, filter and append new documents. Malformed documents go to the reject table."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        flattened_df = flatten_documents(batch_df, text_column, mappings).where(
            predicate
        )
        malformed_df = unreadable_documents(batch_df, text_column)
        append_idempotent(lake.table(landing.table_name), flattened_df, label)
        append_idempotent(lake.table(landing.reject_table), malformed_df, label)

    run_available_now(
        lake, landing.table_name, landing.read(lake, "parquet", schema), write_batch
    )
