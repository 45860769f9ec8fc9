"""File system operations that Spark's readers and writers do not support.

Spark skips empty files and cannot control output file names, so listing, copying and archive
extraction use Arrow file systems. Paths follow Spark's format: ``scheme://authority/path``
without percent-encoding. These functions also run inside Spark tasks.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_URI_PREFIX = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*)|(?=/)))?"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Marks a file that is still being written or was left behind by a failed task.
_TEMP_SUFFIX = ".siltline-draft"

_CONCURRENT_MOVES = 64

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def split_uri(path: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path. Missing components are ``''``."""
    prefix = re.match(_URI_PREFIX, path)
    return prefix[1] or "", prefix[2] or "", path[prefix.end() :]


def join(folder: str, relative: str) -> str:
    """Join a relative path to a folder. Names are untrusted, so path traversal is rejected."""
    normalized = posixpath.normpath(relative)
    if normalized.startswith("/") or normalized.split("/")[0] == "..":
        raise ValueError(f"{relative!r} leads outside {folder}")
    return folder if normalized == "." else posixpath.join(folder, normalized)


def exists(path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return get_file_info(path).type != fs.FileType.NotFound


def get_file_info(path: str) -> fs.FileInfo:
    """Return a path's metadata. Its type is ``NotFound`` if the path does not exist."""
    file_system, fs_path = _resolve(path)
    return file_system.get_file_info(fs_path)


def list_folder(
    folder: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the path and metadata of each folder entry, or nothing if the folder is missing."""
    file_system, fs_path = _resolve(folder)
    selector = fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    for info in file_system.get_file_info(selector):
        if not info.base_name.endswith(_TEMP_SUFFIX):
            yield posixpath.join(folder, info.path[len(fs_path) :].lstrip("/")), info


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, fs_path = _resolve(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``path`` once it is complete.

    A task that fails mid-write never leaves a partial file at ``path``, and its retry simply
    writes the file again.
    """
    file_system, fs_path = _resolve(path)
    folder = posixpath.dirname(fs_path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}{_TEMP_SUFFIX}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def create_folder(path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, fs_path = _resolve(path)
    file_system.create_dir(fs_path)


def move_files(source: str, target: str) -> None:
    """Move all files under a folder to a new folder, file by file, as object stores require.

    Markers such as ``_SUCCESS`` are moved first, so a partially moved source never looks complete.
    """
    if exists(target):
        raise FileExistsError(target)

    def move_file(path: str) -> None:
        file_system, source_path = _resolve(path)
        _, target_path = _resolve(target + path.removeprefix(source))
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(source_path, target_path)

    files = {path for path, info in list_folder(source, recursive=True) if info.is_file}
    markers = {path for path in files if posixpath.basename(path).startswith("_")}
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        for group in (markers, files - markers):
            list(pool.map(move_file, group))


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = split_uri(path)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri_path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, base_path = _file_systems[root]
    return file_system, base_path.rstrip("/") + uri_path
