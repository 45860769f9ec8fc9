"""Header inspection and multi-file scans shared by all file formats.

Spark's readers need their paths and schema up front, so files are read in batches of bounded size.
Tasks first inspect the header of each file. Only those headers are collected to the driver; the
data rows never leave the executors.
"""

import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siltline import storage
from siltline.functions.names import clean_name_expr
from siltline.lineage import LINEAGE_COLUMNS, ROW_ORDER
from siltline.operators.schema import union_sources
from siltline.session import create_local_df, qualify_path, new_work_folder
from siltline.sources.per_file import map_files, repartition_files
from siltline.sources.transfer import write_stream

# A file's index within its batch. Rows store this number instead of a long path.
FILE_NO = "_file_no"
MAX_BATCH_FILES = 20_000

_BYTES_PER_TASK = 64 * 2**20
_PROBED_COLUMNS = (
    "header array<string>, layout string, checksum bigint, copy string, error string"
)
# Spark skips file names that start with an underscore or a dot, and cannot open names with a colon.
_UNREADABLE_NAME_PATTERN = r"[_.].*|.*:.*"


class InvalidFileError(ValueError):
    """A file is unreadable, its column names collide, or its values do not fit their columns."""


class FileBatch:
    """A bounded batch of inspected files, in load order."""

    def __init__(
        self, spark: SparkSession, files: list[dict], schema: pa.Schema
    ) -> None:
        self.spark = spark
        self.files = files
        self._schema = schema

    @classmethod
    def first_of(
        cls,
        listing: DataFrame,
        file_format: "FileFormat",
        order_by: Sequence[str],
        limit: int = MAX_BATCH_FILES,
        thoroughly: bool = False,
    ) -> Self:
        """Inspect the first ``limit`` files of a listing. Callers paginate through the rest."""
        page = listing.orderBy(*order_by).limit(limit)
        inspected = file_format.inspect(page, thoroughly).toArrow()
        ordered = inspected.sort_by([(name, "ascending") for name in order_by])
        numbered = ordered.append_column(
            FILE_NO, pa.array(range(len(ordered)), pa.int32())
        )
        return cls(listing.sparkSession, numbered.to_pylist(), numbered.schema)

    def only(self, files: Iterable[dict]) -> Self:
        """Return a batch of the given subset of files, preserving their file numbers."""
        return type(self)(self.spark, list(files), self._schema)

    def where(self, predicate: Callable[[dict], bool]) -> Self:
        """Return a batch of the files that satisfy ``predicate``."""
        return self.only(filter(predicate, self.files))

    def with_data(self) -> Self:
        """Return a batch of the files that have a header."""
        return self.where(lambda file: file["header"] is not None)

    def require_sound(self) -> None:
        """Raise :class:`InvalidFileError` for the first file that cannot be loaded."""
        for file in self.files:
            if file["error"]:
                raise InvalidFileError(f"{file['path']}: {file['error']}")

    @cached_property
    def frame(self) -> DataFrame:
        """File metadata as a DataFrame with one row per file."""
        return self.spark.createDataFrame(
            pa.Table.from_pylist(self.files, self._schema)
        )

    def counted(self, rows_per_file: Counter[int]) -> DataFrame:
        """Return one row per file with its ``row_count``, in a single partition."""
        files = [
            file | {"row_count": rows_per_file[file[FILE_NO]]} for file in self.files
        ]
        schema = self._schema.append(pa.field("row_count", pa.int64()))
        return FileBatch(self.spark, files, schema).frame.coalesce(1)

    def attach(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Join per-file columns onto ``df``. The batch size limit bounds the broadcast."""
        return df.join(F.broadcast(self.frame.select(FILE_NO, *columns)), FILE_NO)

    def scan(self, reader: DataFrameReader, *columns: Column | str) -> DataFrame:
        """Read columns from exactly these files, and tag each row with its file number.

        The batch must not mix regular files with folders of part files.
        """
        paths = [_escape_glob(_scanned_path(file)) for file in self.files]
        df = reader.option("recursiveFileLookup", True).load(paths)
        # By default, a task gets at most a few dozen small files, and each task writes a file.
        size_based_partitions = (
            sum(file["size_bytes"] for file in self.files) // _BYTES_PER_TASK
        )
        num_partitions = max(
            size_based_partitions, self.spark.sparkContext.defaultParallelism
        )
        if len(self.files) == 1:
            file_no = F.lit(self.files[0][FILE_NO])
            return df.select(*columns, file_no.alias(FILE_NO)).coalesce(num_partitions)
        uri, file_numbers = self._numbers_by_uri(df)
        # Coalesce before joining. Otherwise a task reinitializes the join, and reserves memory for
        # its hash table again, for every few dozen files.
        with_uri = df.select(*columns, uri.alias("_uri")).coalesce(num_partitions)
        return with_uri.join(F.broadcast(file_numbers), "_uri").drop("_uri")

    def scan_lines(self) -> DataFrame:
        """Read every line of these text files as ``value``, with its order within its file."""
        # The low bits hold the row index within a task, which is stable across scans of the files.
        row_index = F.monotonically_increasing_id() % 2**33
        order = F.struct(
            F.col("_metadata.file_block_start").alias("block"), row_index.alias("line")
        )
        return self.scan(
            self.spark.read.format("text"), "value", order.alias(ROW_ORDER)
        )

    def _numbers_by_uri(self, df: DataFrame) -> tuple[Column, DataFrame]:
        """Return an expression for a row's source URI, and a lookup from URI to file number.

        Spark percent-encodes URIs. Matching them to the files once avoids decoding them per row.
        """
        uri = F.col("_metadata.file_path")
        if self.files[0]["first_part"]:
            uri = F.left(uri, F.length(uri) - F.length("_metadata.file_name") - 1)
            parts = self.spark.read.text(
                [_escape_glob(file["first_part"]) for file in self.files]
            )
            encoded_uris = map(posixpath.dirname, parts.inputFiles())
        else:
            encoded_uris = df.inputFiles()
        uri_by_path = {
            storage.split_uri(unquote(file_uri))[2]: file_uri
            for file_uri in encoded_uris
        }
        file_numbers = set()
        for file in self.files:
            if not (
                file_uri := uri_by_path.get(storage.split_uri(_scanned_path(file))[2])
            ):
                raise FileNotFoundError(f"Spark does not find {file['path']}")
            # Spark renders an empty authority with either three slashes or one, so map both forms.
            file_numbers |= {
                (file_uri, file[FILE_NO]),
                (file_uri.replace(":///", ":/", 1), file[FILE_NO]),
            }
        return uri, create_local_df(
            self.spark, file_numbers, f"_uri string, {FILE_NO} int"
        )


@dataclass(frozen=True)
class Scan:
    """Files that are read together, and their rows tagged with file number and row order."""

    files: list[dict]
    rows: DataFrame

    @cached_property
    def schema(self) -> StructType:
        """The schema of the source data, excluding the file number and row order columns."""
        return self.rows.drop(FILE_NO, ROW_ORDER).schema

    def schema_of(self, file: dict) -> StructType:
        """Return the schema of a single file in the scan."""
        return self.schema

    def unread_values(self) -> DataFrame | None:
        """Return the file number and ``column`` of values that failed to parse as their type."""
        return None


class _TabularScan(Scan):
    def schema_of(self, file: dict) -> StructType:
        return StructType([StructField(name, StringType()) for name in file["columns"]])


class FileFormat(ABC):
    """Base class for inspecting and reading the files of one format."""

    read_by_spark = True

    @abstractmethod
    def probe(self, path: str) -> dict:
        """Read the start of one file, inside a task.

        Returns its ``header`` (the raw column names), plus a format-specific ``layout`` and
        ``checksum``. A file without a header has no data and does not affect any table.
        """

    @abstractmethod
    def read_alike(self, batch: FileBatch) -> list[Scan]:
        """Read files that have a header, returning one scan per distinct schema."""

    def read(self, batch: FileBatch) -> DataFrame:
        """Union all scans of the batch, widening columns to common types."""
        return union_sources(scan.rows for scan in self.read_alike(batch))

    def settled(self, batches: Iterable[FileBatch], stored_schema: StructType) -> Self:
        """Return the format with any state it must infer from all of a run's files up front."""
        return self

    def probe_thoroughly(self, path: str) -> dict:
        """Like :meth:`probe`, but also raise on corruption that only a full read would detect."""
        return self.probe(path)

    def interpret(self, probed: DataFrame) -> DataFrame:
        """Post-process the results of :meth:`probe` in Spark."""
        return probed

    def stored_name(self, name: Column) -> Column:
        """Normalize a header name to its stored column name."""
        return clean_name_expr(name)

    def inspect(self, files: DataFrame, thoroughly: bool = False) -> DataFrame:
        """Add each file's ``header``, normalized ``columns`` and any ``error`` that blocks loading.

        A file whose name Spark cannot read gets a ``copy`` with a safe name in shared storage.
        """
        probe_fn = self.probe_thoroughly if thoroughly else self.probe
        staging_folder = qualify_path(
            files.sparkSession, new_work_folder(files.sparkSession)
        )

        def probe_file(file: dict) -> Iterator[dict]:
            path = file["first_part"] or file["path"]
            try:
                metadata = probe_fn(path) if file["size_bytes"] else {}
            except Exception as error:
                metadata = {"error": f"unreadable file: {error}"}
            if self.read_by_spark and re.fullmatch(
                _UNREADABLE_NAME_PATTERN, posixpath.basename(path)
            ):
                metadata["copy"] = f"{staging_folder}/{uuid.uuid4().hex}"
                with storage.open_file(path) as source:
                    write_stream(source, metadata["copy"])
            yield metadata

        def to_column_name(name: Column, index: Column) -> Column:
            default_name = F.concat(F.lit("_c"), index.cast("string"))
            return self.stored_name(
                F.when(clean_name_expr(name) != "", name).otherwise(default_name)
            )

        probed = map_files(repartition_files(files), probe_file, _PROBED_COLUMNS)
        names = F.concat(F.transform("columns", F.lower), F.lit(list(LINEAGE_COLUMNS)))
        collision_error = F.when(
            F.array_size(F.array_distinct(names)) < F.array_size(names),
            F.concat(F.lit("column names collide: "), F.array_join("columns", ", ")),
        )
        return (
            self.interpret(probed)
            .withColumn("columns", F.transform("header", to_column_name))
            .withColumn("error", F.coalesce("error", collision_error))
        )


class TabularTextFormat(FileFormat):
    """A format with a header followed by rows of text cells. Column names are uppercased."""

    @abstractmethod
    def read_cells(self, batch: FileBatch) -> DataFrame:
        """Read each data row as a ``cells`` array, with its file number and row order."""

    def stored_name(self, name: Column) -> Column:
        return F.upper(clean_name_expr(name))

    def cell_value(self, cell: Column) -> Column:
        """Return the value to store for a cell."""
        return cell

    def read_alike(self, batch: FileBatch) -> list[Scan]:
        """Resolve column positions per file, so that a single scan handles differing headers."""
        names = list(
            dict.fromkeys(name for file in batch.files for name in file["columns"])
        )
        positions = F.transform(
            F.lit(names),
            lambda name: (F.array_position("columns", name) - 1).cast("int"),
        )
        values = [
            self.cell_value(F.get("cells", F.col("places")[i]))
            for i in range(len(names))
        ]
        cells_df = batch.attach(self.read_cells(batch), positions.alias("places"))
        aligned_df = cells_df.select(*values, FILE_NO, ROW_ORDER).toDF(
            *names, FILE_NO, ROW_ORDER
        )
        return [_TabularScan(batch.files, aligned_df)]


class DecodedTabularFormat(TabularTextFormat):
    """A tabular format with no native Spark reader. Its files are decoded in Python tasks."""

    read_by_spark = False

    @abstractmethod
    def decode(self, path: str) -> Iterator[list[str | None]]:
        """Yield a file's header followed by its rows, or nothing if it has no data."""

    def probe(self, path: str) -> dict:
        return {"header": next(self.decode(path), None)}

    def probe_thoroughly(self, path: str) -> dict:
        deque(self.decode(path), maxlen=0)
        return self.probe(path)

    def read_cells(self, batch: FileBatch) -> DataFrame:
        def decode_rows(file: dict) -> Iterator[dict]:
            try:
                for row_index, cells in enumerate(self.decode(file["path"])):
                    if row_index > 0:
                        yield {"path": None, ROW_ORDER: (0, row_index), "cells": cells}
            except Exception as error:
                raise ValueError(f"unreadable file {file['path']}: {error}") from error

        files = batch.frame.select(FILE_NO, "path")
        output_ddl = (
            f"{ROW_ORDER} struct<block: bigint, line: bigint>, cells array<string>"
        )
        return map_files(files, decode_rows, output_ddl).drop("path")


def iter_batches(
    listing: DataFrame,
    file_format: FileFormat,
    limit: int = MAX_BATCH_FILES,
    order_by: Sequence[str] = ("path",),
    thoroughly: bool = False,
    after: dict | None = None,
) -> Iterator[FileBatch]:
    """Yield batches of listed files, optionally starting ``after`` one. The last may be empty."""
    while True:
        remaining = listing
        if after:
            cursor = F.struct(*(F.lit(after[name]).alias(name) for name in order_by))
            remaining = listing.where(F.struct(*order_by) > cursor)
        batch = FileBatch.first_of(remaining, file_format, order_by, limit, thoroughly)
        yield batch
        if len(batch.files) < limit:
            return
        after = batch.files[-1]


def _scanned_path(file: dict) -> str:
    return file["copy"] or file["path"]


def _escape_glob(text: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)
