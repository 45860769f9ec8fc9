"""Lakehouse layout: a root folder, one catalog database per layer, and the control logs."""

import re
import threading
import uuid
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

from siltline import storage
from siltline.lake.ledger import FileLedger
from siltline.lake.mark_log import WatermarkLog
from siltline.lake.run_log import RunLog
from siltline.lake.tables import PREVIOUS_SUFFIX, STAGED_SUFFIX, Table
from siltline.operators.sql import sql_string_literal
from siltline.session import qualify_path, get_shared_folder

LAYERS = ("bronze", "transformed", "curated", "reporting")

_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


def split_table_name(name: str) -> tuple[str, str]:
    """Split ``layer.table`` into its lowercase parts. Raise ``ValueError`` for any other format."""
    parts = name.lower().split(".")
    if len(parts) != 2 or not all(map(_NAME.fullmatch, parts)):
        raise ValueError(f"a table name has the form layer.table, not {name!r}")
    return parts[0], parts[1]


class Lakehouse:
    """Entry point for the data that jobs read and write. All state is persisted in storage.

    Args:
        root: Base folder for relative paths in task settings.
        namespace: Prefix for each layer's database name, so that several lakehouses, such as test
            and production, can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "") -> None:
        if namespace and not _NAME.fullmatch(namespace):
            raise ValueError(f"{namespace!r} cannot start a database name")
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.namespace = namespace
        self.run_log = RunLog(spark, self.path("control/task_runs"))
        self._layers: set[str] = set()
        self._creating = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated lakehouse in the cluster's shared folder."""
        name = f"siltline_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_shared_folder(spark)}/{name}", f"{name}_")

    @cached_property
    def marks(self) -> WatermarkLog:
        """The watermark log, created on first use."""
        with self._creating:
            return WatermarkLog(self.table("control.load_marks"))

    @cached_property
    def ledger(self) -> FileLedger:
        """The ledger of processed files, created on first use."""
        with self._creating:
            return FileLedger(self.table("control.processed_files"))

    def prepare(self) -> list[Table]:
        """Eagerly create the standard layers and control tables, and return the control tables."""
        for layer in LAYERS:
            self._database(layer)
        return [self.marks.table, self.ledger.table]

    def path(self, location: str) -> str:
        """Resolve a location from task settings. Anything but a URI is relative to the root."""
        if storage.split_uri(location)[0]:
            return qualify_path(self.spark, location)
        return storage.join(self.root, location)

    def table(self, name: str) -> Table:
        """Return a handle to the table ``layer.table``, which need not exist yet."""
        layer, table_name = split_table_name(name)
        folder = self.path(f"tables/{layer}/{table_name}")
        return Table(self.spark, f"{self._database(layer)}.{table_name}", folder)

    def table_names(self, layer: str) -> list[str]:
        """List the unqualified names of a layer's tables."""
        tables = self.spark.sql(f"SHOW TABLES IN {self._database(layer)}").collect()
        names = (row.tableName for row in tables if not row.isTemporary)
        return sorted(
            n for n in names if not n.endswith((STAGED_SUFFIX, PREVIOUS_SUFFIX))
        )

    def _database(self, layer: str) -> str:
        """Return a layer's database name, creating the database on first use."""
        if not _NAME.fullmatch(layer):
            raise ValueError(f"{layer!r} cannot name a layer")
        database = self.namespace + layer
        with self._creating:
            if layer not in self._layers:
                location = sql_string_literal(self.path(f"tables/{layer}"))
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )
                self._layers.add(layer)
        return database
