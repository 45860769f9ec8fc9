"""Tests for streaming behavior across restarts and micro-batch replays."""

import os
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from siltline.lake.tables import Table
from siltline.streaming.job import StreamTask, run_stream
from siltline.streaming.loads import LandingStream
from tests.support import assert_rows

LANDING = LandingStream("raw/in", "bronze.rows")
NOON = datetime(2025, 1, 15, 12)


def stop_after(method_name: str):
    """Patch a Table method to fail after writing a batch, before Spark commits the checkpoint."""
    original_method = getattr(Table, method_name)

    def write_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("power cut")

    return patch.object(Table, method_name, write_then_fail)


def test_appends_each_file_exactly_once_on_replay(lake, put):
    task = StreamTask("lines", LANDING, "n int")
    put("raw/in/a+b 20240101_20240202.JSON", '{"n": 1}\n{"n": 1}')
    put("raw/in/other.txt", '{"n": 9}')
    with stop_after("append"), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        run_stream(lake, task, NOON)
    os.utime(put("raw/in/ancient.json", '{"n": 2}'), (86_400, 86_400))
    for _ in range(2):
        run_stream(lake, task, NOON)
    actual_df = (
        lake.table("bronze.rows").read().select("n", "raw_filename", "raw_fileloaddate")
    )
    assert_rows(
        actual_df,
        [*[(1, "a+b 20240101_20240202.JSON", "20240202")] * 2, (2, "ancient.json", "")],
    )
