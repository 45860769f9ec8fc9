"""Plain Python reference implementations of the file jobs, one file and one row at a time."""

import csv
import hashlib
import html
import io
import json
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pandas as pd
import pyarrow.parquet as pq

_PLAIN_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_files(
    data_dir: str,
    folder: str,
    prefix: str = "",
    ending: str = "",
    table_name: str = "lake_files",
) -> dict[str, bytes]:
    """Return the matching files in a folder (non-recursive), in load order."""
    matching_files = {}
    for file in table(data_dir, table_name):
        parent, _, name = file["file_path"].rpartition("/")
        if (
            parent == folder
            and name.lower().startswith(prefix)
            and name.lower().endswith(ending)
        ):
            matching_files[name] = file["file_bytes"]
    return dict(
        sorted(matching_files.items(), key=lambda item: (file_date(item[0]), item[0]))
    )


def file_date(name: str) -> str:
    tokens = re.split("[-._]", name.replace(" ", ""))
    dates = [token for token in tokens if len(token) >= 7 and token.startswith("20")]
    return dates[0] if dates and len(tokens) > 1 else ""


def clean_name(name: str) -> str:
    return re.sub("[/ ]", "_", re.sub(r"[\n\t\[\]{}(),;=+'.?-]", "", name))


def to_snake_case(name: str) -> str:
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", name).lower()


def make_record(names, values) -> dict:
    return {clean_name(name).lower(): value for name, value in zip(names, values)}


def load_with_lineage(files: dict[str, bytes], parse_rows) -> list[dict]:
    """Return the rows of all files, with lineage columns set as for an initial load."""
    return [
        row
        | {
            "raw_filename": name,
            "raw_fileloaddate": file_date(name),
            "raw_changestatus": "I",
        }
        for name, content in files.items()
        for row in parse_rows(content)
    ]


def parse_delimited(content: bytes) -> tuple[str | None, list[list[str]]]:
    """Return a file's detected delimiter and the parsed fields of each line."""
    lines = [line for line in re.split("\r?\n", content.decode("utf-8-sig")) if line]
    if not lines:
        return None, []
    candidates = [d for d in ",;|" if d in "".join(lines[0].split('"')[::2])]
    delimiter = [*candidates, "\t"][0]
    return delimiter, list(csv.reader(lines, delimiter=delimiter))


def read_header(content: bytes) -> list[str]:
    return next(iter(parse_delimited(content)[1]), [])


def delimited_rows(content: bytes) -> list[dict]:
    lines = parse_delimited(content)[1]
    return [
        make_record(lines[0], [field or None for field in line]) for line in lines[1:]
    ]


def parquet_rows(content: bytes) -> list[dict]:
    return [
        make_record(row, row.values())
        for row in pq.read_table(io.BytesIO(content)).to_pylist()
    ]


def typed_stock_rows(rows: list[dict]) -> list[dict]:
    """Cast a file's rows to the stock table's types, returning no rows if any cast fails."""

    def to_decimal(value, limit: int, scale: int = 0) -> Decimal:
        if (
            type(value) is bool
            or type(value) is str
            and not re.fullmatch(_PLAIN_NUMBER, value)
        ):
            raise ValueError(value)
        scaled = Fraction(value) * 10**scale
        if scaled.denominator != 1 or not -limit <= scaled < limit:
            raise ValueError(value)
        return Decimal(scaled.numerator).scaleb(-scale)

    def to_string(value) -> str:
        return value + "" if type(value) is not int else str(value)

    def to_date(value) -> date:
        if type(value) is not date and date.fromisoformat(value).isoformat() != value:
            raise ValueError(value)
        return date.fromisoformat(str(value))

    converters = {
        "itemid": lambda value: to_decimal(value, 2**63),
        "bin_code": to_string,
        "quantity": lambda value: to_decimal(value, 2**31),
        "unit_cost": lambda value: to_decimal(value, 10**10, 2),
        "countedon": to_date,
        "remark": to_string,
    }
    try:
        return [
            {k: converters[k](v) for k, v in row.items() if v is not None}
            for row in rows
        ]
    except (ValueError, TypeError, OverflowError):
        return []


def merge_sequentially(files: dict[str, list[dict]], key: str) -> list[dict]:
    """Upsert the rows one file at a time and return the resulting table."""

    def get_data_fields(row):
        return {
            k: v for k, v in row.items() if v is not None and not k.startswith("raw_")
        }

    rows_by_key, null_key_rows = {}, []
    for name, content in files.items():
        rows = load_with_lineage({name: content}, list)
        null_key_rows += [row for row in rows if row.get(key) is None]
        last_per_key = {row[key]: row for row in rows if row.get(key) is not None}
        for key_value, row in last_per_key.items():
            if get_data_fields(
                rows_by_key.setdefault(key_value, row)
            ) != get_data_fields(row):
                rows_by_key[key_value] = row | {"raw_changestatus": "U"}
    return [*rows_by_key.values(), *null_key_rows]


def json_rows(content: bytes) -> list[dict]:
    rows = []
    for line in filter(str.strip, re.split("\r?\n", content.decode())):
        try:
            record = json.loads(line)
            rows.append(make_record(record, record.values()))
        except (ValueError, AttributeError):
            rows.append({"corrupt_record": line})
    return rows


def declared_device_rows(content: bytes) -> list[dict]:
    allowed_types = {
        "session_id": (int,),
        "device_model": (str,),
        "battery": (int, float),
        "retries": (int,),
        "locale": (str,),
    }
    rows = []
    for record in json_rows(content):
        rows.append(
            {k: v for k, v in record.items() if type(v) in allowed_types.get(k, ())}
        )
        if re.fullmatch(r"[\d-]{10}T[\d:]{8}", str(record.get("startedat"))):
            rows[-1]["startedat"] = datetime.fromisoformat(record["startedat"])
    return rows


def sas_rows(content: bytes) -> list[dict]:
    pandas_df = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="utf-8")
    return [
        make_record(
            pandas_df.columns,
            [None if pd.isna(value) else str(value) for value in values],
        )
        for values in pandas_df.values.tolist()
    ]


def workbook_rows(content: bytes) -> list[dict]:
    """Parse the dataset's simple workbooks with regular expressions instead of an XML parser."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): package.read(name).decode()
        for name in package.namelist()
    }
    relationship_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.S
    )

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<.*?>", "", markup))

    def parse_cell(attributes: str, body: str) -> str:
        if 't="s"' in attributes:
            return extract_text(shared_strings[int(extract_text(body))])
        if 's="1"' in attributes:
            seconds = round(float(extract_text(body)) * 86400)
            return str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
        return (
            extract_text(body)
            if "t=" in attributes
            else extract_text(body).removesuffix(".0")
        )

    cell_pattern = re.compile(r'<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', re.S)
    header, *rows = (
        {column: parse_cell(*rest) for column, *rest in cell_pattern.findall(row)}
        for row in re.findall("<row.*?</row>", parts[sheet_path], re.S)
    )
    return [make_record(header.values(), map(row.get, header)) for row in rows if row]


def archive_members(data_dir: str, naming: str) -> list[dict]:
    extracted = {}
    for name, content in read_files(
        data_dir, "library/archives", ending=".zip"
    ).items():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        stem = name.split(".")[0]
        for member in sorted(archive.namelist()):
            extension = member.split(".")[-1]
            if "/" in member or (naming != "as_is" and extension.lower() != "csv"):
                continue
            output_names = {
                "as_is": member,
                "rename": f"{stem}.{extension}",
                "append": f"{stem}_{member}",
            }
            path = f"{stem}/{output_names[naming]}"
            if len(path) >= 256:
                path = f"{path[: 255 - len(extension)]}.{extension}"
            data = archive.read(member)
            extracted[name, path] = {
                "naming": naming,
                "archive_name": name,
                "output_path": path,
                "member_name": member,
                "size_bytes": len(data),
                "content_sha256": hashlib.sha256(data).hexdigest(),
                "content": data,
            }
    return list(extracted.values())


def current_lookup(
    data_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    rows = sorted(table(data_dir, table_name), key=lambda row: row["raw_pk"])
    latest_date = max(row["raw_fileloaddate"] for row in rows)
    return {
        row[key_column]: row[value_column]
        for row in rows
        if row["raw_fileloaddate"] == latest_date
    }


def latest_deliveries(
    data_dir: str, rows: list[dict], *name_columns: str
) -> list[dict]:
    name_mapping = current_lookup(
        data_dir, "study_mapping", "source_name", "standardised_name"
    )
    internal_names = current_lookup(
        data_dir, "study_list", "protocol_number", "internal_study_name"
    )
    enriched_rows, latest_dates = [], {}
    for row in rows:
        for name in [
            row[column] for column in name_columns if row.get(column) is not None
        ][:1]:
            study = name if name_mapping.get(name) is None else name_mapping[name]
            enriched_rows.append(
                row
                | {
                    "study_name": study,
                    "internal_study_name": internal_names.get(study),
                }
            )
            latest_dates[study] = max(
                latest_dates.get(study, ""), row["raw_fileloaddate"]
            )
    return [
        row
        for row in enriched_rows
        if row["raw_fileloaddate"] == latest_dates[row["study_name"]]
    ]
