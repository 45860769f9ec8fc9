"""Folder listing and file selection by name."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import storage
from siltline.functions.file_names import extension, file_name, folder_path
from siltline.operators.ranking import top_per_group
from siltline.session import create_local_df, materialize
from siltline.sources.per_file import map_files, repartition_files

SELECTED = "selected"
OTHER_PREFIX = "other_prefix"
OTHER_EXTENSION = "other_extension"

SUCCESS_MARKER = "_SUCCESS"

_DATASET_SUFFIX = ".parquet"
_FILE_METADATA_SCHEMA = (
    "file_name string, size_bytes bigint, modified_ns bigint, first_part string"
)


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's immediate files and subfolders, or the file itself if the path is a file.

    Storage returns a folder's listing as a single stream, so the listing runs in one task that
    does no other work. Subfolders have a null ``size_bytes``.
    """
    return map_files(
        create_local_df(spark, [(folder,)], "path string"),
        _iter_entries,
        _FILE_METADATA_SCHEMA,
    )


def list_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """List the files whose ``file_name`` matches the ``wanted`` predicate, including empty files.

    A missing folder returns no rows. A subfolder ``<name>.parquet`` that a Spark job has finished
    writing counts as one file; ``first_part`` is one of its part files, and null for regular
    files. Recursive listing is distributed across the cluster, one level at a time.
    """
    is_plain_folder = F.col("size_bytes").isNull() & ~F.lower("path").endswith(
        _DATASET_SUFFIX
    )
    entries = level = list_entries(spark, folder)
    if recursive:
        entries = level = materialize(level)
        while not (subfolders := level.where(is_plain_folder).select("path")).isEmpty():
            level = materialize(
                map_files(
                    repartition_files(subfolders), _iter_entries, _FILE_METADATA_SCHEMA
                )
            )
            entries = entries.union(level)
    selected = entries.where(
        ~is_plain_folder if wanted is None else ~is_plain_folder & wanted
    )
    return map_files(
        repartition_files(selected.drop("first_part")),
        _resolve_complete_entry,
        "first_part string",
    )


def verdict(name: Column, prefix: str, file_extension: str) -> Column:
    """Return ``SELECTED`` or the reason to skip a file. Matches are literal and ignore case."""
    lower_name = F.lower(name)
    return (
        F.when(~lower_name.startswith(prefix.lower()), OTHER_PREFIX)
        .when(extension(lower_name) != file_extension.lower(), OTHER_EXTENSION)
        .otherwise(SELECTED)
    )


def is_selected(prefix: str, file_extension: str) -> Column:
    """Return a predicate that matches ``file_name`` against the prefix and extension."""
    return verdict(F.col("file_name"), prefix, file_extension) == SELECTED


def top_files_per_folder(
    inventory: DataFrame, folder_term: str, order_by: Column, limit: int = 1000
) -> DataFrame:
    """Return the top files per folder whose base name contains a term, ranked in ``list_no``.

    ``inventory`` has one ``file_path`` per stored file. Ties are broken by file name.
    """
    path = F.col("file_path")
    files = inventory.withColumns(
        {"folder_path": folder_path(path), "file_name": file_name(path)}
    )
    matched = files.where(
        path.contains(folder_term)
        & file_name(F.col("folder_path")).contains(folder_term)
    )
    return top_per_group(
        matched, ["folder_path"], [order_by, F.col("file_name")], limit, "list_no"
    )


def _iter_entries(entry: dict) -> Iterator[dict]:
    path = entry["path"]
    path_info = storage.get_file_info(path)
    is_file_or_dataset = path_info.is_file or (
        path.lower().endswith(_DATASET_SUFFIX)
        and storage.exists(f"{path}/{SUCCESS_MARKER}")
    )
    for path, info in (
        [(path, path_info)] if is_file_or_dataset else storage.list_folder(path)
    ):
        metadata = {"size_bytes": info.size, "modified_ns": info.mtime_ns or 0}
        yield {
            "path": path,
            "file_name": info.base_name,
            **(metadata if info.is_file else {}),
        }


def _resolve_complete_entry(entry: dict) -> Iterator[dict]:
    """Pass a regular file through, or yield a dataset folder's metadata if it is complete."""
    if entry["size_bytes"] is not None:
        yield {}
        return
    path = entry["path"]
    file_infos = {
        info.base_name: info for _, info in storage.list_folder(path) if info.is_file
    }
    parts = [part for part in file_infos if not part.startswith(("_", "."))]
    if parts and SUCCESS_MARKER in file_infos:
        yield {
            "size_bytes": sum(file_infos[part].size for part in parts),
            "modified_ns": file_infos[SUCCESS_MARKER].mtime_ns or 0,
            "first_part": f"{path}/{min(parts)}",
        }
