"""Parse YAML task settings into task definitions.

The task type is inferred from the keys present. Keys that no job uses, such as an orchestrator's
schedule, are ignored. ``${NAME}`` placeholders in connection settings are resolved from
environment variables, which keeps secrets out of task files.
"""

import os
from collections.abc import Mapping, Sequence
from string import Template
from typing import Any

from siltline.bronze.task import FULL, INCREMENTAL, BronzeTask
from siltline.extract.job import Collection, ExtractTask
from siltline.extract.library import ALL_FILES, NEW_FILES, ArchiveTask, LibraryTask
from siltline.lake.mark_log import DATETIME
from siltline.maintenance.job import MaintenanceTask, TableMaintenanceSpec
from siltline.plans.table_tasks import CheckTask, MirrorTask, ReportTask, TableQuery
from siltline.plans.transformation import TransformationTask
from siltline.sources.delimited import DEFAULT_DELIMITERS
from siltline.sources.documents import PathMapping
from siltline.sources.jdbc import JdbcSource
from siltline.streaming.job import StreamTask
from siltline.streaming.loads import LandingStream
from siltline.transform.mirror import MirrorSpec

type Settings = Mapping[str, Any]
type Task = (
    ArchiveTask
    | BronzeTask
    | CheckTask
    | ExtractTask
    | LibraryTask
    | MaintenanceTask
    | MirrorTask
    | ReportTask
    | StreamTask
    | TransformationTask
)


def parse_task(task_path: str, settings: Settings) -> Task:
    """Build a task from its settings. Raise ``ValueError`` if any are missing or invalid."""
    try:
        if "tables" in settings:
            return MaintenanceTask(
                task_path, [_table_maintenance(table) for table in settings["tables"]]
            )
        if "stages" in settings:
            raw_layer = settings.get("raw_layer", TransformationTask.raw_layer)
            return TransformationTask(task_path, settings["stages"], raw_layer)
        if "stream" in settings:
            return _stream_task(task_path, settings["stream"])
        if "mirror" in settings:
            return _mirror_task(task_path, settings["mirror"])
        if "reports" in settings:
            return ReportTask(
                task_path, [_table_query(entry) for entry in settings["reports"]]
            )
        if "checks" in settings:
            return CheckTask(
                task_path, [_table_query(entry) for entry in settings["checks"]]
            )
        source = settings["source"]
        target = settings["target"]
        if "file_format" in source:
            return _parse_bronze_task(task_path, source, target)
        if "naming" in source:
            folders = source["file_path"], target["file_path"]
            return ArchiveTask(
                task_path, *folders, source["naming"], source.get("file_type", "")
            )
        if (load_type := source["load_type"].lower()) in (NEW_FILES, ALL_FILES):
            return LibraryTask(
                task_path, source["file_path"], target["file_path"], load_type
            )
        return _parse_extract_task(task_path, source, target, load_type)
    except KeyError as missing_key:
        raise ValueError(f"{task_path} lacks the setting {missing_key}") from None


def _parse_bronze_task(
    task_path: str, source: Settings, target: Settings
) -> BronzeTask:
    return BronzeTask(
        task_path,
        folder=source["file_path"],
        extension=source["file_format"],
        table_name=target["table_name"],
        load_type=target["load_type"].lower(),
        prefix=source.get("file_name_search") or "",
        recursive=bool(source.get("recursive")),
        delimiters=tuple(source.get("delimiters") or DEFAULT_DELIMITERS),
        schema=source.get("schema"),
        stamp_names=bool(target.get("append_date_to_filename")),
        keep_row_order=bool(target.get("keep_row_order")),
        keys=_parse_names(target.get("key_column_list")),
        latest_by=_parse_names(target.get("latest_by")),
        uncompared=_parse_names(target.get("uncompared_columns")),
        reject_table=target.get("reject_table"),
        fixed_types=bool(target.get("fixed_types")),
        skip_faulty_files=bool(source.get("skip_faulty_files")),
    )


def _parse_extract_task(
    task_path: str, source: Settings, target: Settings, load_type: str
) -> ExtractTask:
    if load_type not in (FULL, INCREMENTAL):
        raise ValueError(f"unknown load type {load_type!r}")
    if target.get("file_type", "parquet").lower() != "parquet":
        raise ValueError("extracts can only be landed as parquet")
    collection = _parse_collection(source) if "collection_name" in source else None
    default_query = f"SELECT * FROM {'c' if collection else source['object_name']}"
    return ExtractTask(
        task_path,
        system_name=source["system_name"],
        object_name=source["object_name"],
        query=source.get("sql_query") or default_query,
        landing_folder=target["file_path"],
        incremental_column=(
            source["incremental_column"] if load_type == INCREMENTAL else None
        ),
        incremental_type=source.get("incremental_column_data_type", DATETIME).lower(),
        database=_database(source["connection"]) if "connection" in source else None,
        collection=collection,
    )


def _database(connection: Settings) -> JdbcSource:
    properties = connection.get("properties", {})
    return JdbcSource(
        _substitute_env_vars(connection["url"]),
        {name: _substitute_env_vars(value) for name, value in properties.items()},
        connection.get("partition_column"),
        connection.get("partitions", JdbcSource.partitions),
        connection.get("cut_points", ()),
    )


def _parse_collection(source: Settings) -> Collection:
    mappings = source["translator"]["mappings"]
    filter_settings = source.get("filter") or {"condition": None, "members": []}
    return Collection(
        source["collection_name"],
        [
            _parse_path_mapping(mapping["sink"] | {"path": mapping["source"]["path"]})
            for mapping in mappings
        ],
        source.get("document_column", Collection.text_column),
        _parse_names(source.get("kept_columns")),
        source.get("file_path"),
        filter_settings["condition"],
        [_parse_path_mapping(member) for member in filter_settings["members"]],
    )


def _parse_path_mapping(settings: Settings) -> PathMapping:
    return PathMapping(
        settings["path"], settings["name"], settings.get("type", "string")
    )


def _stream_task(task_path: str, settings: Settings) -> StreamTask:
    return StreamTask(
        task_path,
        LandingStream(settings["file_path"], settings["table_name"]),
        settings["schema"],
        keys=_parse_names(settings.get("key_column_list")),
        version=settings.get("version_column"),
    )


def _mirror_task(task_path: str, settings: Settings) -> MirrorTask:
    mirror_spec = MirrorSpec(
        settings["table_name"],
        schema=settings.get("schema"),
        keys=_parse_names(settings.get("key_column_list")) or MirrorSpec.keys,
        renames=settings.get("renames", {}),
        drop_temporal=settings.get("drop_temporal", True),
    )
    return MirrorTask(
        task_path,
        _parse_names(settings["source_tables"]),
        mirror_spec,
        by_product=bool(settings.get("by_product")),
        latest_only=bool(settings.get("latest_only")),
    )


def _table_query(settings: Settings) -> TableQuery:
    return TableQuery(
        settings["table_name"],
        settings["sql_query"],
        _parse_names(settings.get("inputs")),
    )


def _table_maintenance(settings: Settings) -> TableMaintenanceSpec:
    return TableMaintenanceSpec(
        settings["table_name"],
        statistics=bool(settings.get("compute_statistics_all_columns")),
        cluster_by=_parse_names(settings.get("z_order_by")),
        compact=bool(settings.get("compact")),
        cache=bool(settings.get("cache")),
    )


def _parse_names(value: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse a list or comma-separated string into trimmed, non-empty names."""
    names = value.split(",") if isinstance(value, str) else value or ()
    return tuple(name.strip() for name in names if name.strip())


def _substitute_env_vars(value: object) -> str:
    return Template(str(value)).substitute(os.environ)
