"""Column expressions for parsing source file paths and names."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches a token of seven or more characters starting with "20", in a name that has a separator.
_FILE_DATE_PATTERN = "(?:^(?=[^-._]*[-._])|[-._])(20[^-._]{5,})"


def get_file_metadata(field_name: str) -> Column:
    """Return the percent-decoded ``file_path`` or ``file_name`` of a row's source file."""
    return F.url_decode(
        F.replace(F.col(f"_metadata.{field_name}"), F.lit("+"), F.lit("%2B"))
    )


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_path(path: Column) -> Column:
    """Return the part of the path before the last slash, or ``''`` if there is no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def stem(name: Column) -> Column:
    """Return the part of the file name before the first dot."""
    return F.substring_index(name, ".", 1)


def extension(name: Column) -> Column:
    """Return the part of the file name after the last dot, or the whole name if there is no dot."""
    return F.substring_index(name, ".", -1)


def extract_file_date(name: Column) -> Column:
    """Extract the date token used to order source files, or ``''`` if the name has none.

    Spaces are removed and the name is split on hyphens, dots and underscores. The first token of
    at least seven characters that starts with ``20`` is returned as is, without validation.
    """
    name_without_spaces = F.replace(name, F.lit(" "))
    return F.coalesce(
        F.regexp_extract(name_without_spaces, _FILE_DATE_PATTERN, 1), F.lit("")
    )


def add_date_suffix(name: Column, file_date: date) -> Column:
    """Add a date suffix to a file name: ``sheet.v2.txt`` becomes ``sheet_20250115.txt``."""
    return F.concat(stem(name), F.lit(f"_{file_date:%Y%m%d}."), extension(name))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``filename_load_date(name)`` as the SQL equivalent of :func:`extract_file_date`."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION filename_load_date(name STRING) RETURNS STRING "
        f"RETURN coalesce(regexp_extract(replace(name, ' '), '{_FILE_DATE_PATTERN}', 1), '')"
    )
