"""Column expressions for cleaning, combining and validating values."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltline.functions.names import quoted_col

# Placeholder that spreadsheet exports write for empty cells.
MISSING_TEXT = "nan"

_UUID_V4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree to avoid a stack overflow in Spark's analyser on wide tables."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-null."""
    return all_of(quoted_col(name).isNotNull() for name in columns)


def is_present(text: Column) -> Column:
    """Return true unless the string is null or exactly ``nan``."""
    return text.isNotNull() & (text != MISSING_TEXT)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the string contains any of the substrings (literal, case-sensitive match)."""
    return any_of(text.contains(substring) for substring in substrings)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def format_yes_no(flag: Column) -> Column:
    """Map 1 to ``Yes``, 0 to ``No`` and anything else to null."""
    return F.when(flag == 1, "Yes").when(flag == 0, "No")


def row_sum(exprs: Iterable[Column]) -> Column:
    """Sum values row-wise, returning null if any value is null."""
    return reduce(operator.add, exprs)


def row_sum_ignoring_nulls(exprs: Iterable[Column]) -> Column:
    """Sum values row-wise, treating null as 0."""
    return row_sum(F.coalesce(expr, F.lit(0)) for expr in exprs)


def replace_values(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values using a small mapping, leaving unmapped values unchanged."""
    if not replacements:
        return value
    lookup = F.create_map(*map(F.lit, chain.from_iterable(replacements.items())))
    return F.coalesce(F.try_element_at(lookup, value), value)


def split_camel_words(text: Column) -> Column:
    """Insert a space before each non-leading capital, unless the string already has a separator."""
    return F.when(text.rlike("[ _-]"), text).otherwise(
        F.regexp_replace(text, r"(?!\A)([A-Z])", " $1")
    )


def composite_key(parts: Sequence[Column], separator: str = "") -> Column:
    """Concatenate key parts into one string, returning null if any part is null.

    Without a separator, distinct keys can collide: ``(1, 23)`` and ``(12, 3)`` both give ``123``.
    """
    exprs = [expr for part in parts for expr in (F.lit(separator), part.cast("string"))]
    return F.concat(*exprs[1:])


def row_uuid() -> Column:
    """Generate a random version-4 UUID for each row.

    Apply this after the plan's last shuffle. Spark generates the values by row position, so a task
    retry upstream of a shuffle could produce duplicate UUIDs.
    """
    return F.uuid()


def is_uuid(text: Column) -> Column:
    """Return true if the string is a version-4 UUID in canonical lowercase form."""
    return text.rlike(_UUID_V4_PATTERN)
