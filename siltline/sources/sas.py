"""Reader for SAS7BDAT datasets. All values are read as strings."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
from pandas.io.sas.sas7bdat import SAS7BDATReader

from siltline import storage
from siltline.sources.batch import DecodedTabularFormat

_ROWS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class SasFormat(DecodedTabularFormat):
    """SAS format. Missing numbers and blank strings are null; an empty dataset has no header."""

    encoding: str = "utf-8"

    def probe(self, path: str) -> dict:
        with storage.open_file(path) as source, self._reader(source) as reader:
            return {"header": list(reader.column_names) if reader.row_count else None}

    def decode(self, path: str) -> Iterator[list[str | None]]:
        with storage.open_file(path) as source, self._reader(source) as reader:
            if reader.row_count:
                yield list(reader.column_names)
                for chunk in reader:
                    for values in chunk.itertuples(index=False, name=None):
                        yield [_text(value) for value in values]

    def _reader(self, source: BinaryIO) -> SAS7BDATReader:
        return pd.read_sas(
            io.BufferedReader(source),
            format="sas7bdat",
            encoding=self.encoding,
            chunksize=_ROWS_PER_CHUNK,
        )


def _text(value: object) -> str | None:
    if isinstance(value, str):
        return value or None
    if pd.isna(value):
        return None
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return str(value)
