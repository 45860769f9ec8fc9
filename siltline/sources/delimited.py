"""Reader for delimited text files, each with its own delimiter and header."""

import io
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline import storage
from siltline.functions.values import blank_to_null
from siltline.lineage import ROW_ORDER
from siltline.sources.batch import FILE_NO, FileBatch, TabularTextFormat

DELIMITER_NAMES = {",": "comma", ";": "semicolon", "|": "bar", "\t": "tab"}
DEFAULT_DELIMITERS = tuple(DELIMITER_NAMES)

_QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def read_first_line(path: str) -> bytes | None:
    """Return the first non-empty line of a UTF-8 file, without a byte-order mark."""
    with io.TextIOWrapper(
        storage.open_file(path), "utf-8-sig", "surrogateescape"
    ) as lines:
        line = next((line.rstrip("\n") for line in lines if line != "\n"), None)
    return line and line.encode(errors="surrogateescape")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into untrimmed fields.

    Double-quoted fields may contain delimiters and are unquoted; inside them, ``""`` is an escaped
    quote. Most lines have no quotes and use a plain split.
    """
    separator = re.escape(delimiter)
    field_pattern = F.lit(f"(?s)({_QUOTED_FIELD}|.*?){separator}")
    fields = F.regexp_extract_all(F.concat(line, F.lit(delimiter)), field_pattern, 1)
    has_quotes = line.contains('"')
    return F.when(has_quotes, F.transform(fields, _unquote)).otherwise(
        F.split(line, separator)
    )


def detect_delimiter(header: Column, delimiters: Sequence[str]) -> Column:
    """Return the first of ``delimiters`` found unquoted in the header, defaulting to the last."""
    unquoted = F.regexp_replace(header, '"[^"]*"', "")
    matches = [
        F.when(unquoted.contains(delimiter), delimiter) for delimiter in delimiters[:-1]
    ]
    return F.when(header.isNotNull(), F.coalesce(*matches, F.lit(delimiters[-1])))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


@dataclass(frozen=True)
class DelimitedFormat(TabularTextFormat):
    """UTF-8 text whose first line is the header. Empty lines are ignored, empty fields are null.

    Spark's CSV reader binds the columns of all files by position and takes one delimiter, so it
    would silently misalign columns across files. Lines are therefore read as text and split here.
    """

    delimiters: Sequence[str] = DEFAULT_DELIMITERS

    def probe(self, path: str) -> dict:
        if line := read_first_line(path):
            return {
                "layout": line.decode(errors="replace"),
                "checksum": zlib.crc32(line),
            }
        return {}

    def interpret(self, probed: DataFrame) -> DataFrame:
        line = F.col("layout")
        with_delimiter = probed.withColumn(
            "delimiter", detect_delimiter(line, self.delimiters)
        )
        return with_delimiter.withColumn("header", self._split(line))

    def read_lines(self, batch: FileBatch) -> DataFrame:
        """Read every non-empty line as ``value``, including headers."""
        return batch.scan_lines().where(F.col("value") != "")

    def read_cells(self, batch: FileBatch) -> DataFrame:
        """Split data lines into cells, shuffling only the lines that match their file's header.

        A scan provides no line numbers, so those few lines are ranked to drop only the first.
        """
        lines = batch.attach(self.read_lines(batch), "delimiter", "checksum")
        matches_header = (F.col(ROW_ORDER)["block"] == 0) & (
            F.crc32("value") == F.col("checksum")
        )
        row_number = F.row_number().over(Window.partitionBy(FILE_NO).orderBy(ROW_ORDER))
        repeated_headers = (
            lines.where(matches_header)
            .withColumn("turn", row_number)
            .where("turn > 1")
            .drop("turn")
        )
        data_lines = lines.where(~matches_header).union(repeated_headers)
        return data_lines.select(
            FILE_NO, ROW_ORDER, self._split(F.col("value")).alias("cells")
        )

    def cell_value(self, cell: Column) -> Column:
        return blank_to_null(cell)

    def _split(self, line: Column) -> Column:
        """Split on each row's ``delimiter``. Each candidate's pattern is compiled only once."""
        delimiter = F.col("delimiter")
        return F.coalesce(
            *(
                F.when(delimiter == sep, split_fields(line, sep))
                for sep in self.delimiters
            )
        )
