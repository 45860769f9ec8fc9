"""Streaming loads of a study dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline import dataset
from siltline.bronze.queries import (
    DEVICE_COLUMNS,
    DEVICE_JSON_SCHEMA,
    DEVICES,
    NEXT_DAY,
)
from siltline.dataset import JULY, LOAD_DAY
from siltline.functions.times import time_literal
from siltline.lake.lakehouse import Lakehouse
from siltline.streaming.loads import LandingStream, stream_json_lines


def stream_landing_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device logs in three runs: files before July, the rest, then no new files."""
    lake = Lakehouse.scratch(spark)
    landing = LandingStream(DEVICES.folder, DEVICES.table_name)
    is_before_july = F.col("modified_at") < time_literal(JULY)
    for file_filter, load_time in ((is_before_july, JULY), (~is_before_july, LOAD_DAY)):
        dataset.restore_folders(lake, data_dir, landing.folder, only=file_filter)
        stream_json_lines(lake, landing, DEVICE_JSON_SCHEMA, load_time)
    stream_json_lines(lake, landing, DEVICE_JSON_SCHEMA, NEXT_DAY)
    schema = f"{DEVICE_COLUMNS}, raw_changestatus string"
    return dataset.read_with_schema(lake.table(landing.table_name), schema)
