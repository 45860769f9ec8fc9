"""Reader for JSON Lines files (one JSON object per line)."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from siltline.functions.casts import find_common_type, widen_type_losslessly
from siltline.functions.json_text import (
    is_json_object,
    parse_json_fields,
    parse_json_object,
)
from siltline.functions.names import clean_name, require_distinct
from siltline.lineage import LINEAGE_COLUMNS
from siltline.sources.batch import FILE_NO, FileBatch, FileFormat, Scan
from siltline.sources.delimited import read_first_line
from siltline.sources.json_schema import infer_schema, merge_types

CORRUPT_RECORD = "corrupt_record"


@dataclass(frozen=True)
class JsonLinesFormat(FileFormat):
    """JSON Lines format, with a declared schema or one inferred from all lines in a run.

    Every non-blank line produces a row. A line that is not a complete JSON object produces nulls;
    without a declared schema, its raw text is also kept in ``corrupt_record``. :meth:`settled`
    populates ``members`` (the resolved schema) and ``doubtful`` (fields whose values may not
    parse as the resolved type).
    """

    schema: str | None = None
    time_format: str = "yyyy-MM-dd'T'HH:mm:ss"
    members: StructType | None = None
    doubtful: tuple[StructField, ...] = ()

    def probe(self, path: str) -> dict:
        return {"header": None if read_first_line(path) is None else []}

    def settled(self, batches: Iterable[FileBatch], stored_schema: StructType) -> Self:
        """Resolve the schema once for all batches. Stored types are only widened losslessly."""
        if self.schema:
            return replace(self, members=self.declared_schema())
        data_batches = (batch.with_data() for batch in batches)
        schemas = (
            infer_schema(batch.scan_lines()) for batch in data_batches if batch.files
        )
        stored_types = {field.name.lower(): field.dataType for field in stored_schema}
        resolved_schema = StructType()
        conflicting_fields = []
        for inferred in reduce(merge_types, schemas, StructType()):
            stored_type = stored_types.get(
                clean_name(inferred.name).lower(), NullType()
            )
            resolved_type = _reconcile_types(
                stored_type, inferred.dataType, widen_type_losslessly
            )
            resolved_schema.add(inferred.name, _to_parquet_type(resolved_type))
            if resolved_type != _reconcile_types(
                stored_type, inferred.dataType, find_common_type
            ):
                conflicting_fields.append(resolved_schema[-1])
        return replace(
            self, members=resolved_schema, doubtful=tuple(conflicting_fields)
        )

    def read_alike(self, batch: FileBatch) -> list[Scan]:
        if self.members is None:
            return self.settled([batch], StructType()).read_alike(batch)
        lines = batch.scan_lines()
        return [
            _JsonScan(
                batch.files, self.parse(lines, self.members), lines, self.doubtful
            )
        ]

    def declared_schema(self) -> StructType:
        """Return the declared schema with timestamps as TIMESTAMP_NTZ, the lakehouse convention."""
        type_overrides = {TimestampType(): TimestampNTZType()}
        return StructType(
            [
                StructField(
                    field.name, type_overrides.get(field.dataType, field.dataType)
                )
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def parse(self, lines: DataFrame, schema: StructType) -> DataFrame:
        """Replace the JSON column ``value`` with one column per field, using cleaned names."""
        line = F.col("value")
        names = [clean_name(name) for name in schema.names]
        corrupt_columns = [] if self.schema else [CORRUPT_RECORD]
        require_distinct([*names, *corrupt_columns, *LINEAGE_COLUMNS])
        record = F.col("_record")
        columns: list[Column] = [
            record[raw].alias(name) for raw, name in zip(schema.names, names)
        ]
        columns += [
            F.when(record.isNull(), line).alias(name) for name in corrupt_columns
        ]
        return (
            lines.where(line.rlike(r"\S"))
            .withColumn(
                "_record",
                parse_json_object(line, schema, timestampNTZFormat=self.time_format),
            )
            .select(*columns, *lines.drop("value").columns)
        )


@dataclass(frozen=True)
class _JsonScan(Scan):
    lines: DataFrame
    doubtful: tuple[StructField, ...]

    def unread_values(self) -> DataFrame | None:
        def flag_parse_failure(field: StructField) -> Column:
            schema = StructType([field]).add(CORRUPT_RECORD, "string")
            parsed = parse_json_fields(
                F.col("value"), schema, columnNameOfCorruptRecord=CORRUPT_RECORD
            )
            return F.when(parsed[CORRUPT_RECORD].isNotNull(), clean_name(field.name))

        if not self.doubtful:
            return None
        objects = self.lines.where(is_json_object(F.col("value")))
        return objects.select(
            FILE_NO, F.coalesce(*map(flag_parse_failure, self.doubtful)).alias("column")
        )


def _reconcile_types(
    stored: DataType, inferred: DataType, resolve: Callable
) -> DataType:
    """Recursively reconcile inferred and stored types, keeping the inferred field names."""
    if isinstance(stored, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _reconcile_types(stored.elementType, inferred.elementType, resolve)
        )
    if isinstance(stored, StructType) and isinstance(inferred, StructType) and inferred:
        stored_types = {field.name.lower(): field.dataType for field in stored}
        schema = StructType()
        for field in inferred:
            stored_type = stored_types.get(field.name.lower(), NullType())
            schema.add(
                field.name, _reconcile_types(stored_type, field.dataType, resolve)
            )
        return schema
    return resolve(stored, inferred)


def _to_parquet_type(data_type: DataType) -> DataType:
    """Replace types that Parquet cannot store (null types and empty structs) with string."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if data_type in (NullType(), StructType()):
        return StringType()
    if isinstance(data_type, StructType):
        require_distinct(data_type.names)
        return StructType(
            [StructField(f.name, _to_parquet_type(f.dataType)) for f in data_type]
        )
    return data_type
