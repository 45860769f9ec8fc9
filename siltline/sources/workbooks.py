"""Reader for the first sheet of XLSX workbooks (ECMA-376). All values are read as strings."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile

from siltline import storage
from siltline.sources.batch import DecodedTabularFormat

# IDs of the built-in ECMA-376 date and time number formats.
_BUILT_IN_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_ESCAPE = re.compile("_x(00[0-9A-Fa-f]{2})_")
_SECONDS_PER_DAY = 86_400


class WorkbookFormat(DecodedTabularFormat):
    """XLSX format. The first non-empty row is the header; missing cells are padded with nulls."""

    def decode(self, path: str) -> Iterator[list[str | None]]:
        with storage.open_file(path) as source, ZipFile(source) as package:
            yield from _FirstSheet(package).rows()


class _FirstSheet:
    """The first sheet in tab order, with the shared strings and styles its cells reference."""

    def __init__(self, package: ZipFile) -> None:
        self.package = package
        workbook = self._part("workbook.xml")
        rels = list(self._part("_rels/workbook.xml.rels"))
        targets_by_id = {rel.get("Id"): rel.get("Target") for rel in rels}
        targets_by_type = {
            posixpath.basename(rel.get("Type")): rel.get("Target") for rel in rels
        }

        # Qualified tags are much faster to look up than wildcards, and lookups run for every cell.
        self.namespace = workbook.tag.removesuffix("workbook")
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.sheet = targets_by_id[
            next(value for key, value in sheet.items() if key.endswith("}id"))
        ]
        self.strings = [
            self._text(item)
            for item in self._part(targets_by_type.get("sharedStrings"))
        ]
        self.date_styles = _date_styles(self._part(targets_by_type.get("styles")))
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def rows(self) -> Iterator[list[str | None]]:
        """Stream the sheet's non-empty rows."""
        row_tag = f"{self.namespace}row"
        with self.package.open(_member_name(self.sheet)) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == row_tag:
                    cells = self._cells(element)
                    element.clear()
                    if cells:
                        yield [cells.get(index) for index in range(max(cells) + 1)]

    def _cells(self, row: ElementTree.Element) -> dict[int, str]:
        cells, index = {}, -1
        for cell in row.findall(f"{self.namespace}c"):
            index = _column_index(cell.get("r")) if cell.get("r") else index + 1
            if (value := self._value(cell)) is not None:
                cells[index] = value
        return cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.namespace}v")
        if cell_type == "inlineStr":
            return next(map(self._text, cell.findall(f"{self.namespace}is")), None)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}"
        if cell_type == "str":
            return raw_value
        if int(cell.get("s", 0)) in self.date_styles:
            return str(
                self.epoch
                + timedelta(seconds=round(float(raw_value) * _SECONDS_PER_DAY))
            )
        if raw_value.lstrip("-").isdigit():
            return str(int(raw_value))
        return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")

    def _text(self, item: ElementTree.Element) -> str:
        """Return a plain or rich text string, decoding escapes such as ``_x000D_``."""
        runs = [item, *item.findall(f"{self.namespace}r")]
        escaped = "".join(run.findtext(f"{self.namespace}t", "") for run in runs)
        return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), escaped)

    def _part(self, target: str | None) -> ElementTree.Element:
        if target is None:
            return ElementTree.Element("absent")
        return ElementTree.fromstring(self.package.read(_member_name(target)))


def _member_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as ``AB12``."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indices of the cell styles that format a number as a date or time."""
    custom_ids = {
        int(item.get("numFmtId"))
        for item in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]", re.sub(_FORMAT_LITERALS, "", item.get("formatCode")).lower()
        )
    }
    fmt_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        i
        for i, fmt_id in enumerate(fmt_ids)
        if fmt_id in _BUILT_IN_DATE_FORMAT_IDS | custom_ids
    }
