"""Schema evolution and type validation for a batch of files, equivalent to a sequential load.

The first file containing a column determines its type. Later files may widen non-key columns if
the widening is lossless. Values of any other type are cast to the column's type, and a file is
invalid if any of its values cannot be cast losslessly. Invalid files never affect the schema.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from siltline.functions.casts import (
    merge_schemas,
    try_cast_lossless,
    widen_type_losslessly,
    holds,
)
from siltline.functions.names import quoted_col
from siltline.lineage import ROW_ORDER
from siltline.operators.schema import union_sources
from siltline.sources.batch import FILE_NO, Scan


@dataclass(frozen=True)
class SchemaPlan:
    """Files that can be loaded with one target schema. Invalid files have ``error`` set."""

    files: list[dict]
    schema: StructType
    scans: list[Scan]

    def rows(self, files: list[dict]) -> DataFrame:
        """Return the rows of the given valid, non-empty files, aligned to the target schema."""
        file_numbers = {file[FILE_NO] for file in files}
        return union_sources(
            df.select(
                *(_align_column(scan, field) for field in self.schema),
                FILE_NO,
                ROW_ORDER,
            )
            for scan in self.scans
            if (df := _filter_by_files(scan, scan.rows, file_numbers)) is not None
        )


def plan_batch_schema(
    files: list[dict],
    scans: list[Scan],
    table_schema: StructType,
    may_widen: Callable[[str], bool],
    skip_invalid: bool,
) -> SchemaPlan:
    """Plan a target schema for one or more files.

    The plan stops before any file that would widen a column for the files preceding it. Unless
    ``skip_invalid`` is set, it also ends with the first invalid file.
    """
    while True:
        invalid_indices = [index for index, file in enumerate(files) if file["error"]]
        if invalid_indices and not skip_invalid:
            files = files[: invalid_indices[0] + 1]
        plan, schema_changing_files = _build_schema_plan(
            files, scans, table_schema, may_widen
        )
        mismatches = _find_type_mismatches(plan)
        # If an invalid file changed the schema, later files were validated against the wrong one.
        cutoff_file_no = min(
            schema_changing_files & mismatches.keys(), default=math.inf
        )
        files = [
            (
                file
                | {
                    "error": f"a value does not fit the column {mismatches[file[FILE_NO]]}"
                }
                if file[FILE_NO] in mismatches and file[FILE_NO] <= cutoff_file_no
                else file
            )
            for file in files
        ]
        if not mismatches or (skip_invalid and cutoff_file_no == math.inf):
            return replace(plan, files=files[: len(plan.files)])


def _build_schema_plan(
    files: list[dict],
    scans: list[Scan],
    schema: StructType,
    may_widen: Callable[[str], bool],
) -> tuple[SchemaPlan, set[int]]:
    """Return a plan and the file numbers that changed its schema.

    Assumes that every file without a recorded error is valid.
    """
    scan_by_file = {file[FILE_NO]: scan for scan in scans for file in scan.files}
    schema_changing_files, seen_schemas = set(), set()
    for index, file in enumerate(files):
        scan = None if file["error"] else scan_by_file.get(file[FILE_NO])
        if scan and (file_schema := scan.schema_of(file)) not in seen_schemas:
            merged_schema = _merge_schema(schema, file_schema, may_widen)
            if seen_schemas and merged_schema[: len(schema)] != schema:
                return SchemaPlan(files[:index], schema, scans), schema_changing_files
            if merged_schema != schema:
                schema_changing_files.add(file[FILE_NO])
            schema = merged_schema
            seen_schemas.add(file_schema)
    return SchemaPlan(files, schema, scans), schema_changing_files


def _merge_schema(
    schema: StructType, file_schema: StructType, may_widen: Callable[[str], bool]
) -> StructType:
    widened = merge_schemas(schema, file_schema, widen_type_losslessly)
    existing_fields = [
        new if may_widen(old.name) else old for old, new in zip(schema, widened)
    ]
    return StructType([*existing_fields, *widened[len(schema) :]])


def _find_type_mismatches(plan: SchemaPlan) -> dict[int, str]:
    """Map file numbers to a column containing a value that cannot be cast losslessly.

    Only columns whose type differs from the target type are scanned.
    """
    file_numbers = {file[FILE_NO] for file in plan.files if not file["error"]}
    target_fields = {field.name.lower(): field for field in plan.schema}
    mismatch_dfs = []
    for scan in plan.scans:
        if (df := _filter_by_files(scan, scan.rows, file_numbers)) is None:
            continue
        if (unparsed_df := scan.unread_values()) is not None:
            mismatch_dfs.append(_filter_by_files(scan, unparsed_df, file_numbers))
        field_pairs = (
            (src, target_fields.get(src.name.lower(), src)) for src in scan.schema
        )
        if cast_checks := [
            F.when(
                quoted_col(src.name).isNotNull() & _cast_field(src, field).isNull(),
                field.name,
            )
            for src, field in field_pairs
            if not holds(field.dataType, src.dataType)
        ]:
            mismatch_dfs.append(
                df.select(FILE_NO, F.coalesce(*cast_checks).alias("column"))
            )
    if not mismatch_dfs:
        return {}
    return dict(
        union_sources(mismatch_dfs)
        .groupBy(FILE_NO)
        .agg(F.min("column"))
        .dropna()
        .collect()
    )


def _filter_by_files(
    scan: Scan, df: DataFrame, file_numbers: set[int]
) -> DataFrame | None:
    """Filter a scan's rows to the given files, or return None if it includes none of them."""
    excluded = [
        str(file[FILE_NO]) for file in scan.files if file[FILE_NO] not in file_numbers
    ]
    if len(excluded) == len(scan.files):
        return None
    return df.where(f"{FILE_NO} NOT IN ({', '.join(excluded)})") if excluded else df


def _align_column(scan: Scan, field: StructField) -> Column:
    src = next(
        (src for src in scan.schema if src.name.lower() == field.name.lower()), None
    )
    return (_cast_field(src, field) if src else F.lit(None).cast(field.dataType)).alias(
        field.name
    )


def _cast_field(src: StructField, target: StructField) -> Column:
    return try_cast_lossless(quoted_col(src.name), src.dataType, target.dataType)
