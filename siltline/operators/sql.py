"""Escape SQL literals and run SQL queries from task configuration."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.names import quote_identifier

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string_literal(value: str) -> str:
    """Quote a value as a Spark SQL string literal, preventing ``${variable}`` substitution."""
    return f"'{value.translate(_ESCAPES)}'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate like ``isin``, passing even large lists to Spark in one call."""
    in_list = ", ".join(map(sql_string_literal, values))
    return F.expr(f"{quote_identifier(column)} IN ({in_list})" if in_list else "false")


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run a query that can reference ``tables`` by name, in addition to catalog tables.

    The names are CTEs scoped to this query, so concurrent jobs cannot see each other's inputs.
    """
    if not tables:
        return spark.sql(query)
    inputs = {f"input{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, inputs)
    )
    escaped_query = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **inputs)
