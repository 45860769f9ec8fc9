"""Extraction of ZIP archive deliveries.

Members are listed in tasks, filtered and assigned paths in Spark, then streamed to files by a
second set of tasks, several for a large archive. Their content is never shuffled or fully buffered.
"""

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline import storage
from siltline.functions.file_names import extension, file_name, stem
from siltline.operators.ranking import keep_latest
from siltline.session import materialize
from siltline.sources.per_file import map_files, repartition_files
from siltline.sources.transfer import sha256_of, write_stream

AS_IS = "as_is"
RENAME = "rename"
APPEND = "append"

MAX_PATH_LENGTH = 256

# Target total member size per task. A small member counts as about a thousandth of a chunk.
_CHUNK_BYTES = 2**28
_MIN_MEMBER_BYTES = 2**18

# Errors caused by corruption, encryption or unsupported compression. Storage errors are excluded
# so that they fail the task, which Spark then retries.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    NotImplementedError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ArchiveContents:
    """The top-level members of valid archives, and the archives that could not be read."""

    members: DataFrame
    unreadable: DataFrame


def read_archives(archives: DataFrame) -> ArchiveContents:
    """Validate archives by fully reading their top-level members, and return member metadata."""
    listing = repartition_files(
        archives.select("path", F.col("file_name").alias("archive_name"))
    )
    chunks = map_files(
        listing,
        _capture_archive_errors(_chunk_members),
        "lot int, names array<string>, error string",
    )
    member_ddl = "member_name string, size_bytes bigint, content_sha256 string"
    metadata = map_files(
        repartition_files(chunks, "path", "lot"),
        _capture_archive_errors(_describe_members),
        member_ddl,
    )
    results = materialize(metadata.drop("names"))
    unreadable = keep_latest(
        results.where(F.col("error").isNotNull()), ["path"], ["error"]
    )
    return ArchiveContents(
        results.join(unreadable, "path", "left_anti").drop("error"),
        unreadable.select("path", "archive_name", "error"),
    )


def assign_output_paths(
    members: DataFrame, naming: str, member_extension: str = ""
) -> DataFrame:
    """Filter members by extension (``''`` keeps all) and assign each an ``output_path``.

    The path is ``<stem>/<name>``, where the stem is the archive's name before its first dot. The
    name is unchanged (``as_is``), ``<stem>.<extension>`` (``rename``) or ``<stem>_<member>``
    (``append``). If paths collide within an archive, the member whose name sorts last is kept.
    """
    member = F.col("member_name")
    folder = stem(F.col("archive_name"))
    output_names = {
        AS_IS: member,
        RENAME: F.concat_ws(".", folder, extension(member)),
        APPEND: F.concat_ws("_", folder, member),
    }
    if naming not in output_names:
        raise ValueError(
            f"naming must be one of {', '.join(output_names)}, not {naming!r}"
        )
    if member_extension:
        members = members.where(F.lower(extension(member)) == member_extension.lower())
    path = _truncate_path(
        F.concat_ws("/", folder, output_names[naming]), extension(member)
    )
    with_paths = members.withColumn("output_path", path)
    return keep_latest(with_paths, ["archive_name", "output_path"], ["member_name"])


def disambiguate_output_paths(members: DataFrame) -> DataFrame:
    """Use the full archive name as the output folder, unless that name is ``<stem>.zip``.

    This avoids collisions when archives share a stem, like ``scores.v1.zip`` and ``scores.v2.zip``.
    """
    archive = F.col("archive_name")
    path = F.col("output_path")
    disambiguated_path = F.concat_ws("/", archive, file_name(path))
    has_simple_name = archive.rlike(r"\A[^.]+\.zip\z")
    return members.withColumn(
        "output_path", F.when(has_simple_name, path).otherwise(disambiguated_path)
    )


def unpack_members(members: DataFrame, folder: str) -> int:
    """Extract members to their output paths under ``folder``; return the number of files written.

    If paths collide across archives, the archive whose name sorts last is used. Existing files
    with identical content are skipped, so that a load does not mistake them for redeliveries.
    """

    def extract_chunk(lot: dict) -> Iterator[dict]:
        with _opened(lot["path"]) as archive:
            for member in lot["members"]:
                target = storage.join(folder, member["output_path"])
                if not _matches_digest(target, member["content_sha256"]):
                    with archive.open(member["member_name"]) as content:
                        write_stream(content, target)
                    yield {"members": None, "written": True}

    member = F.struct("member_name", "output_path", "content_sha256")
    deduplicated = repartition_files(
        keep_latest(members, ["output_path"], ["archive_name"]), "path", "lot"
    )
    chunks = deduplicated.groupBy("path", "lot").agg(
        F.collect_list(member).alias("members")
    )
    return map_files(chunks, extract_chunk, "written boolean").count()


@contextmanager
def _opened(path: str) -> Iterator[ZipFile]:
    with storage.open_file(path) as source, ZipFile(source) as archive:
        yield archive


def _capture_archive_errors(
    read_fn: Callable[[ZipFile, dict], Iterator[dict]],
) -> Callable:
    """Wrap ``read_fn`` to open each row's archive and yield an ``error`` row if it is corrupt."""

    def wrapper(row: dict) -> Iterator[dict]:
        try:
            with _opened(row["path"]) as archive:
                yield from read_fn(archive, row)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"error": str(error)}

    return wrapper


def _chunk_members(archive: ZipFile, _: dict) -> Iterator[dict]:
    """Split the top-level members into task-sized chunks, limited by member count and size."""
    names = sorted(
        name for name in set(archive.namelist()) - {"", ".", ".."} if "/" not in name
    )
    sizes = (max(archive.getinfo(name).file_size, _MIN_MEMBER_BYTES) for name in names)
    assignments = zip(
        (offset // _CHUNK_BYTES for offset in accumulate(sizes, initial=0)), names
    )
    for chunk_id, members in groupby(assignments, itemgetter(0)):
        yield {"lot": chunk_id, "names": [name for _, name in members]}


def _describe_members(archive: ZipFile, lot: dict) -> Iterator[dict]:
    for name in lot["names"]:
        with archive.open(name) as content:
            digest, size = sha256_of(content), archive.getinfo(name).file_size
        yield {
            "names": None,
            "member_name": name,
            "size_bytes": size,
            "content_sha256": digest,
        }


def _matches_digest(path: str, digest: str) -> bool:
    if not storage.exists(path):
        return False
    with storage.open_file(path) as existing_file:
        return sha256_of(existing_file) == digest


def _truncate_path(path: Column, suffix: Column) -> Column:
    """Truncate a path to the storage length limit, preserving its extension."""
    truncated = F.left(path, MAX_PATH_LENGTH - 1 - F.length(suffix))
    return F.when(F.length(path) < MAX_PATH_LENGTH, path).otherwise(
        F.concat_ws(".", truncated, suffix)
    )
