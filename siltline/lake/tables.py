"""External Parquet tables, updated by staging new data and then committing it to Spark's catalog.

Every write goes to a new folder, and the catalog is updated only after the write succeeds. A job
can therefore read the table it is overwriting, and an interruption loses no data. Data files are
never deleted here; :meth:`Table.superseded_folders` lists what a retention policy can remove.
"""

import hashlib
import json
import logging
import posixpath
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from siltline import storage
from siltline.functions.casts import merge_schemas, widen_type_losslessly, holds
from siltline.functions.names import lowercase_names
from siltline.functions.times import TIMESTAMP
from siltline.operators.schema import widen_to
from siltline.operators.sql import is_one_of, sql_string_literal

log = logging.getLogger(__name__)

# Partition column for incrementally loaded tables. A segment is a partition written by a bounded
# number of tasks in one load, and is the smallest unit that a later change has to rewrite.
SEGMENT = "load_segment"
TASKS_PER_SEGMENT = 64
# Prefix for owner segment IDs. All other IDs start with a hex digit, so they sort before it.
_OWNER_SEGMENT_PREFIX = "own-"

STAGED_SUFFIX = "__staged"
PREVIOUS_SUFFIX = "__previous"


class Table:
    """A catalog table and its data folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the table exists, first restoring it if a table swap was interrupted."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if not self.spark.catalog.tableExists(self.name + PREVIOUS_SUFFIX):
            return False
        self.spark.sql(
            f"ALTER TABLE {self.name}{PREVIOUS_SUFFIX} RENAME TO {self.name}"
        )
        return True

    def read(self) -> DataFrame:
        """Read the table without the segment column."""
        return self.read_with_segments().drop(SEGMENT)

    def read_with_segments(self) -> DataFrame:
        """Read the table, including the segment column if it has one."""
        return self.spark.table(self.name)

    def is_segmented(self) -> bool:
        """Return whether the table exists and is partitioned by segment."""
        return self.exists() and SEGMENT in self.read_with_segments().columns

    def create(self, schema: StructType, segmented: bool = False) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            location = self._fresh_folder()
            storage.create_folder(location)
            self._define(self.name, schema, location, {} if segmented else None)

    def attach(self, location: str) -> None:
        """Point the table at existing Parquet data without copying it."""
        self._publish(self.spark.read.parquet(location).schema, location, None)

    def replace(self, rows: DataFrame, max_file_rows: int = 0) -> DataFrame:
        """Create the table or overwrite its data and schema, and return the written rows.

        For an unsegmented table, the result is a snapshot that is unaffected by later overwrites.
        """
        location = self._fresh_folder()
        segment_paths = None
        if self.is_segmented():
            segment_paths = self._write_segments(
                rows.drop(SEGMENT), location, max_file_rows
            )
        else:
            rows.write.option("maxRecordsPerFile", max_file_rows).parquet(location)
        self._publish(rows.drop(SEGMENT).schema, location, segment_paths)
        return self.read()

    def replace_with_segments(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but partition the rows by their existing segment column."""
        location = self._fresh_folder()
        self._publish(
            rows.drop(SEGMENT).schema, location, self._write_segments(rows, location)
        )

    def evolve(self, schema: StructType) -> StructType:
        """Evolve the table's schema to accommodate ``schema``, and return the merged schema.

        A missing table is created as a segmented table. Adding columns is a metadata-only change.
        Widening a column's type rewrites the table, or raises an error if it would be lossy.
        """
        self.create(schema, segmented=True)
        current_schema = self.read().schema
        merged_schema = merge_schemas(current_schema, schema, widen_type_losslessly)
        for field in schema:
            if not holds(merged_schema, StructType([field])):
                raise TypeError(
                    f"{self.name} cannot hold {field.simpleString()} without loss"
                )
        if (
            merged_schema[: len(current_schema)].simpleString()
            != current_schema.simpleString()
        ):
            self._retype(merged_schema)
        elif new_fields := merged_schema[len(current_schema) :]:
            self._add_columns(new_fields)
        return merged_schema

    def add_column(
        self,
        name: str,
        data_type: str = "string",
        comment: str | None = None,
        after: str | None = None,
        first: bool = False,
    ) -> bool:
        """Add a null-filled column if it does not exist, and return whether it was added.

        The column is appended unless ``after`` or ``first`` is set. Parquet columns are resolved by
        name, so no data is rewritten.
        """
        schema = self.read().schema
        if name.lower() in lowercase_names(schema.names):
            log.info("%s already has the column %s", self.name, name)
            return False
        position = 0 if first else len(schema)
        if after is not None:
            position = [col_name.lower() for col_name in schema.names].index(
                after.lower()
            ) + 1
        metadata = {"comment": comment} if comment else None
        field = StructField(name, DataType.fromDDL(data_type), True, metadata)
        if position == len(schema):
            self._add_columns(StructType([field]))
        else:
            # Spark cannot add a column at a specific position in a Parquet table.
            self._redefine(StructType([*schema[:position], field, *schema[position:]]))
        log.info("%s gained the column %s", self.name, name)
        return True

    def segments(self) -> list[str]:
        """List segment IDs from the catalog. Empty if the table is missing or unsegmented."""
        if not self.is_segmented():
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [row.partition.removeprefix(f"{SEGMENT}=") for row in partitions]

    def append(
        self, rows: DataFrame, replacing: Collection[str] = (), label: str | None = None
    ) -> DataFrame:
        """Append rows as new segments, and overwrite the segments in ``replacing`` in the same job.

        Rows with a segment ID are written to that segment, and a replaced segment that receives no
        rows is dropped. Other rows go into new segments, prefixed with ``label`` if given. Segments
        are committed one at a time, so after an interruption each is either fully old or fully new
        and the job can be retried.

        Returns the rows that were written.
        """
        self.create(rows.drop(SEGMENT).schema, segmented=True)
        if not self.is_segmented():
            raise ValueError(f"{self.name} has no segments and can only be replaced")
        segment_paths = self._write_segments(rows, self._fresh_folder(), label=label)
        is_written = in_segments(segment_paths)
        for segment in replacing:
            if segment in segment_paths:
                self._point_segment(segment, segment_paths.pop(segment))
            else:
                self._require_external(self.name)
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP {_partition_clause(segment)}"
                )
        self._add_segments(self.name, segment_paths)
        return self.read_with_segments().where(is_written).drop(SEGMENT)

    def append_owned(self, owner: str, rows: DataFrame) -> None:
        """Append rows to the owner's dedicated segment, avoiding a new segment per log entry.

        Different owners can append concurrently.
        """
        segment = _get_owner_segment(owner)
        if self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(segment)}"
        ).collect():
            rows.write.parquet(
                self._details(_partition_clause(segment))["location"], mode="append"
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            location = f"{self._fresh_folder()}/{SEGMENT}={segment}"
            rows.write.parquet(location)
            self._add_segments(self.name, {segment: location})

    def read_owned(self, owner: str) -> DataFrame:
        """Read the owner's segment and all unowned segments, such as those from compaction."""
        segment = F.col(SEGMENT)
        segment_filter = (segment == _get_owner_segment(owner)) | (
            segment < _OWNER_SEGMENT_PREFIX
        )
        return self.read_with_segments().where(segment_filter).drop(SEGMENT)

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed writes that the table no longer references.

        Call this only when no job is writing, since uncommitted writes are also unreferenced.
        """
        active_paths = {storage.split_uri(path)[2] for path in self._data_folders()}
        active_paths |= {posixpath.dirname(path) for path in active_paths}
        active_paths.add(storage.split_uri(self._details()["location"])[2])
        folders = (path for path, _ in storage.list_folder(self.folder))
        return sorted(
            path for path in folders if storage.split_uri(path)[2] not in active_paths
        )

    def _fresh_folder(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def _details(self, partition_clause: str = "") -> dict:
        details_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_clause} AS JSON"
        )
        return json.loads(details_df.first()[0])

    def _retype(self, schema: StructType) -> None:
        df = self.read_with_segments()
        if self.is_segmented():
            segmented_schema = StructType([*schema, df.schema[SEGMENT]])
            self.replace_with_segments(widen_to(df, segmented_schema))
        else:
            self.replace(widen_to(df, schema))

    def _data_folders(self) -> set[str]:
        return {posixpath.dirname(unquote(path)) for path in self.read().inputFiles()}

    def _write_segments(
        self,
        rows: DataFrame,
        location: str,
        max_file_rows: int = 0,
        label: str | None = None,
    ) -> dict[str, str]:
        segment = _build_segment_id(label or posixpath.basename(location))
        if SEGMENT in rows.columns:
            segment = F.coalesce(SEGMENT, segment)
        writer = rows.withColumn(SEGMENT, segment).write.partitionBy(SEGMENT)
        writer.option("maxRecordsPerFile", max_file_rows).parquet(location)
        return _paths_by_segment([path for path, _ in storage.list_folder(location)])

    def _publish(
        self, schema: StructType, location: str, segment_paths: Mapping[str, str] | None
    ) -> None:
        """Point the table at new data, using a single ``SET LOCATION`` where possible."""
        if not self.exists():
            self._define(self.name, schema, location, segment_paths)
            return
        self._require_external(self.name)
        schema_matches = self.read().schema == schema.toNullable()
        if schema_matches and segment_paths is None and not self.is_segmented():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(location)}"
            )
        elif (
            schema_matches
            and segment_paths
            and len(segment_paths) == len(current_segments := self.segments()) == 1
        ):
            self._point_segment(*current_segments, *segment_paths.values())
        else:
            self._swap_in(schema, location, segment_paths)

    def _swap_in(
        self, schema: StructType, location: str, segment_paths: Mapping[str, str] | None
    ) -> None:
        """Create a staging table, then swap it with the current table by renaming both."""
        staged_name = self.name + STAGED_SUFFIX
        previous_name = self.name + PREVIOUS_SUFFIX
        for stale_table in filter(
            self.spark.catalog.tableExists, (staged_name, previous_name)
        ):
            self._require_external(stale_table)
            self.spark.sql(f"DROP TABLE {stale_table}")
        self._define(staged_name, schema, location, segment_paths)
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {previous_name}")
        self.spark.sql(f"ALTER TABLE {staged_name} RENAME TO {self.name}")
        self.spark.sql(f"DROP TABLE {previous_name}")

    def _require_external(self, name: str) -> None:
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not external; replacing it would delete its files"
            )

    def _define(
        self,
        name: str,
        schema: StructType,
        location: str,
        segment_paths: Mapping[str, str] | None,
    ) -> None:
        partitioning = (
            "" if segment_paths is None else f"PARTITIONED BY ({SEGMENT} STRING)"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partitioning} LOCATION {sql_string_literal(location)}"
        )
        self._add_segments(name, segment_paths or {})

    def _add_columns(self, columns: StructType) -> None:
        current_schema = self.read().schema
        # A Hive metastore stores tables with TIMESTAMP_NTZ columns in a Spark-specific format, and
        # cannot convert an existing table to that format.
        if (
            TIMESTAMP in columns.simpleString()
            and TIMESTAMP not in current_schema.simpleString()
        ):
            self._redefine(StructType([*current_schema, *columns]))
        else:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns.toDDL()})")

    def _redefine(self, schema: StructType) -> None:
        """Recreate the table definition over its existing data files."""
        segment_paths = (
            _paths_by_segment(self._data_folders()) if self.is_segmented() else None
        )
        self._publish(schema, self._details()["location"], segment_paths)

    def _point_segment(self, segment: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {_partition_clause(segment)} SET LOCATION {sql_string_literal(location)}"
        )

    def _add_segments(self, name: str, segment_paths: Mapping[str, str]) -> None:
        clauses = [
            f"{_partition_clause(segment)} LOCATION {sql_string_literal(path)}"
            for segment, path in segment_paths.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def collect_segments(rows: DataFrame) -> list[str]:
    """Collect the rows' distinct segment IDs, which are bounded by the table's segment count."""
    return [row[0] for row in rows.select(SEGMENT).distinct().collect()]


def in_segments(segments: Collection[str]) -> Column:
    """Build a partition filter that prunes a scan to the given segments."""
    return is_one_of(SEGMENT, segments)


def _build_segment_id(label: str) -> Column:
    return F.concat(
        F.lit(f"{label}-"), F.floor(F.spark_partition_id() / TASKS_PER_SEGMENT)
    )


def _get_owner_segment(owner: str) -> str:
    return _OWNER_SEGMENT_PREFIX + hashlib.sha256(owner.encode()).hexdigest()[:32]


def _paths_by_segment(paths: Collection[str]) -> dict[str, str]:
    paths_by_name = {posixpath.basename(path): path for path in paths}
    prefix = f"{SEGMENT}="
    return {
        name[len(prefix) :]: path
        for name, path in paths_by_name.items()
        if name.startswith(prefix)
    }


def _partition_clause(segment: str) -> str:
    return f"PARTITION ({SEGMENT} = {sql_string_literal(segment)})"
