"""Schema inference for JSON Lines.

Spark infers a schema per line, and only the distinct schemas are merged. Spark's built-in aggregate
is not used because it merges fields that differ only in case and skips objects with duplicate keys.
"""

import json
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from siltline.functions.casts import find_common_type
from siltline.functions.json_text import is_json_object

# Sample JSON for each type in a Spark variant schema. Any other type is treated as a string.
_BRACKETS = {"OBJECT": "{}", "ARRAY": "[]"}
_SAMPLE_VALUES = {
    "BIGINT": "0",
    "DECIMAL": "0.5",
    "DOUBLE": "0.5",
    "BOOLEAN": "true",
    "VOID": "null",
}
_NAME_OR_TYPE = r"(?:`((?:[^`]|``)*)`|(\w+)): |(\w+)(?:<|\(\d+,\d+\))?|>"
_TYPES = {type(None): NullType(), bool: BooleanType(), str: StringType()}


def infer_schema(lines: DataFrame) -> StructType:
    """Infer the merged schema of the JSON objects in column ``value``, parsing each line once.

    Integers mixed with fractional numbers become double, and any other mix becomes string. A field
    that is always null gets ``NullType``.
    """
    line, pair = F.col("value"), F.col("pair")
    # A line is a single complete JSON value if it parses as the first of exactly two elements.
    parsed_pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",null]")))
    first, second, third = (
        F.try_variant_get(pair, f"$[{n}]", "variant") for n in range(3)
    )
    variant_schema = F.when(
        second.isNotNull() & third.isNull(), F.schema_of_variant(first)
    )
    fallback_line = F.when(
        pair.isNull() & is_json_object(line), F.make_valid_utf8(line)
    )
    objects = lines.where(line.rlike(r"\A\s*\{")).withColumn("pair", parsed_pair)
    schemas_df = objects.select(
        variant_schema.alias("shape"), fallback_line.alias("line")
    ).distinct()
    partition_schemas = schemas_df.mapInArrow(
        _merge_batch_schemas, "schema string"
    ).collect()
    schemas = (StructType.fromJson(json.loads(row.schema)) for row in partition_schemas)
    return reduce(merge_types, schemas, StructType())


def merge_types(left: DataType, right: DataType) -> DataType:
    """Merge two inferred types. Field names are case-sensitive, as in JSON."""
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType))
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = {}
        for field in [*left, *right]:
            fields[field.name] = merge_types(
                fields.get(field.name, NullType()), field.dataType
            )
        return StructType([StructField(name, fields[name]) for name in sorted(fields)])
    return find_common_type(left, right)


def _merge_batch_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    samples = (
        json.loads(row["line"] or _build_sample_json(row["shape"] or "OBJECT<>"))
        for row in rows
    )
    schema = reduce(merge_types, map(_infer_type, samples), StructType())
    yield pa.record_batch({"schema": [schema.json()]})


def _build_sample_json(variant_schema: str) -> str:
    """Build sample JSON from a variant schema: ``OBJECT<a: ARRAY<BIGINT>>`` gives ``{"a":[0]}``."""
    container_stack = []

    def replace_token(token: re.Match) -> str:
        quoted_name, plain_name, type_name = token.groups()
        if type_name in _BRACKETS:
            container_stack.append(type_name)
            return _BRACKETS[type_name][0]
        if type_name:
            return _SAMPLE_VALUES.get(type_name, '""')
        if token[0] == ">":
            return _BRACKETS[container_stack.pop()][1]
        return json.dumps(plain_name or quoted_name.replace("``", "`")) + ":"

    return re.sub(_NAME_OR_TYPE, replace_token, variant_schema)


def _infer_type(value: object) -> DataType:
    if isinstance(value, dict):
        return StructType(
            [StructField(name, _infer_type(value[name])) for name in sorted(value)]
        )
    if isinstance(value, list):
        return ArrayType(reduce(merge_types, map(_infer_type, value), NullType()))
    if type(value) is int and -(2**63) <= value < 2**63:
        return LongType()
    return _TYPES.get(type(value), DoubleType())
