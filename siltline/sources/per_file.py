"""Helpers for applying a Python function to each listed file inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import siltline

# Pickle functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(siltline)

_ROWS_PER_BATCH = 4096


def map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], added_columns: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``files``.

    Output rows have the input columns plus ``added_columns``, a DDL string; added columns that
    ``func`` omits are null. Output is streamed, so a file does not have to fit in memory.
    """
    schema = StructType(
        [*files.schema, *StructType.fromDDL(added_columns)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (file for batch in batches for file in batch.to_pylist())
        outputs = (file | row for file in inputs for row in func(file))
        for rows in batched(outputs, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_partition, schema)


def repartition_files(files: DataFrame, *cols: str) -> DataFrame:
    """Repartition files across all cores (by path by default), as each row is costly to process."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, *(cols or ["path"])
    )
