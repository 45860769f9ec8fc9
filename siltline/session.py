"""Spark session helpers that leave the session's configuration unchanged."""

import os
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siltline import storage

MAX_CONCURRENT_JOBS = 8

# Settings for a dedicated session. Only the time zone affects results: zone-aware timestamps become
# naive in the session time zone. The others reduce the overhead of a pipeline's many small jobs.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that tasks use the same file system as Spark would."""
    scheme, authority, fs_path = storage.split_uri(path)
    if not scheme:
        scheme, authority, _ = storage.split_uri(
            spark.sql("SET fs.defaultFS").first().value
        )
    fs_path = (
        os.path.abspath(fs_path)
        if scheme == "file"
        else posixpath.normpath(f"/{fs_path.lstrip('/')}")
    )
    return f"{scheme}://{authority}{fs_path}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder for intermediate data that executors share and that survives their loss."""
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured_folder or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        f"file://{tempfile.mkdtemp(prefix='siltline-')}"
    )
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the folder from :func:`get_shared_folder`."""
    return f"{get_shared_folder(spark)}/siltline_work/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    # Assign new expression IDs; otherwise Spark can fail to join the result back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable size statistics and column pruning."""
    folder = new_work_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with known size statistics from a few rows of settings or results."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle.

    Every job runs to completion; the first error, if any, is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
