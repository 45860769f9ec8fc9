"""Distributed copying, writing and hashing of whole files."""

import hashlib
import shutil
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from siltline import storage
from siltline.sources.per_file import map_files, repartition_files

CHUNK_BYTES = 8 * 2**20


def copy_files(files: DataFrame, folder: str, name_column: str = "file_name") -> int:
    """Copy each ``path`` into ``folder``, named by ``name_column``, and return the file count.

    Tasks stream the bytes directly from source to destination; only paths and names are shuffled.
    """

    def copy_file(file: dict) -> Iterator[dict]:
        with storage.open_file(file["path"]) as source:
            write_stream(source, storage.join(folder, file[name_column]))
        yield {"copied": True}

    return map_files(
        repartition_files(files.select("path", name_column)),
        copy_file,
        "copied boolean",
    ).count()


def write_files(files: DataFrame, folder: str) -> int:
    """Write each ``file_bytes`` to its ``file_path`` under ``folder`` and return the file count."""

    def write_file(file: dict) -> Iterator[dict]:
        with storage.create_file(storage.join(folder, file["file_path"])) as target:
            target.write(file["file_bytes"])
        yield {"file_bytes": None, "written": True}

    return map_files(
        files.select("file_path", "file_bytes"), write_file, "written boolean"
    ).count()


def with_content_hash(files: DataFrame) -> DataFrame:
    """Add a ``content_sha256`` column with the hash of each file's contents."""

    def hash_file(file: dict) -> Iterator[dict]:
        with storage.open_file(file["path"]) as source:
            yield {"content_sha256": sha256_of(source)}

    return map_files(repartition_files(files), hash_file, "content_sha256 string")


def write_stream(source: BinaryIO, path: str) -> None:
    """Write a stream's remaining bytes to a file."""
    with storage.create_file(path) as target:
        shutil.copyfileobj(source, target, CHUNK_BYTES)


def sha256_of(source: BinaryIO) -> str:
    """Return the SHA-256 digest of a stream's remaining bytes as lowercase hex."""
    digest = hashlib.sha256()
    while chunk := source.read(CHUNK_BYTES):
        digest.update(chunk)
    return digest.hexdigest()
