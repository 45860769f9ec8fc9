"""Column naming helpers, for names in schemas (``str``) and names stored as data (``Column``)."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters not allowed in stored column names: the first set is removed, the second becomes "_".
DROPPED_CHARACTERS = "\n\t[]{}(),;=+'.-?"
SEPARATING_CHARACTERS = "/ "

_UNDERSCORES = "_" * len(SEPARATING_CHARACTERS)
_NAME_TRANSLATION_TABLE = str.maketrans(
    SEPARATING_CHARACTERS, _UNDERSCORES, DROPPED_CHARACTERS
)
_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])"


class NameCollisionError(ValueError):
    """Raised when two columns would have the same name."""


def clean_name(name: str) -> str:
    """Make a header usable as a column name: ``Score (Total)`` gives ``Score_Total``."""
    return name.translate(_NAME_TRANSLATION_TABLE)


def snake_case(name: str) -> str:
    """Convert a name to snake case: ``Week12Dose`` becomes ``week12_dose``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def clean_name_expr(name: Column) -> Column:
    """Apply the :func:`clean_name` rules to a column's values."""
    return F.translate(name, SEPARATING_CHARACTERS + DROPPED_CHARACTERS, _UNDERSCORES)


def snake_case_expr(name: Column) -> Column:
    """Apply the :func:`snake_case` rules to a column's values."""
    return F.lower(F.regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"))


def require_distinct(names: Iterable[str]) -> list[str]:
    """Return the names as a list, or raise if there are case-insensitive duplicates."""
    names = list(names)
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise NameCollisionError(f"column names collide: {', '.join(duplicates)}")
    return names


def make_unique_name(name: str, used_names: Iterable[str]) -> str:
    """Return the first unused name among ``name``, ``name_2``, ``name_3`` and so on."""
    used_names = lowercase_names(used_names)
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def lowercase_names(names: Iterable[str]) -> set[str]:
    """Lowercase the names to match Spark's case-insensitive comparison."""
    return {name.lower() for name in names}


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))
