"""Reader for Parquet files and the multi-part Parquet folders written by extracts."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from siltline import storage
from siltline.functions.names import clean_name
from siltline.lineage import ROW_ORDER
from siltline.operators.schema import rename_columns
from siltline.session import run_concurrently
from siltline.sources.batch import FileBatch, FileFormat, Scan


@dataclass(frozen=True)
class ParquetFormat(FileFormat):
    """Parquet format. Columns keep their type and case, and match across files by cleaned name.

    If ``schema`` is declared, exactly those columns are read; any missing from a file are null.
    """

    schema: str | None = None

    def probe(self, path: str) -> dict:
        with storage.open_file(path) as source:
            schema = pq.read_schema(source)
        fields = sorted(f"{field.name}: {field.type}" for field in schema)
        return {"header": schema.names or None, "layout": "\n".join(fields)}

    def read_alike(self, batch: FileBatch) -> list[Scan]:
        """Return one scan per distinct schema, grouping single files and folders separately."""
        file_groups = defaultdict(list)
        for file in batch.files:
            file_groups[file["layout"], bool(file["first_part"])].append(file)
        jobs = [
            partial(self._scan, batch.only(files)) for files in file_groups.values()
        ]
        return run_concurrently(batch.spark, jobs)

    def _scan(self, batch: FileBatch) -> Scan:
        """Scan a batch. Only folders need schema merging; single files are known to share one."""
        has_parts = bool(batch.files[0]["first_part"])
        part = F.col("_metadata.file_name") if has_parts else F.lit("")
        row_order = F.struct(part.alias("part"), "_metadata.row_index")
        reader = batch.spark.read.format("parquet").option("mergeSchema", has_parts)
        if self.schema:
            reader = reader.schema(self.schema)
        df = batch.scan(reader, "*", row_order.alias(ROW_ORDER))
        return Scan(batch.files, rename_columns(df, clean_name))
