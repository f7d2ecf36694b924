"""Reused folders, late files and ended writers: nothing is lost, repeated or blocked."""

from __future__ import annotations

import os
import socket
import subprocess
import sys
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tidelog.sources.catalog import TableSpec
from tidelog.streaming.buffer import EXACT_TIMES
from tidelog.streaming.sink import set_aside
from tidelog.table.append import AppendError, append

SPEC = TableSpec(name="t", partition_count=2, key_column="k", columns=("amount",), column_types=("double",))


def rows(spark, keys):
    return spark.createDataFrame([(k, 1.0) for k in keys], "log_key string, amount double")


def test_rejected_rows_are_kept_per_stream_or_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-aside-")
    for run in ("one", "two", "two"):
        set_aside(rows(spark, ["x"]), folder, run, 0)
    assert spark.read.option("recursiveFileLookup", "true").parquet(folder).count() == 2
    with pytest.raises(AppendError):
        set_aside(rows(spark, ["x"]), None, "one", 0)
    set_aside(rows(spark, ["x"]).limit(0), None, "one", 0)


def test_buffered_text_keeps_microseconds(spark):
    exact = datetime(2026, 3, 2, 1, 2, 3, 123456)
    df = spark.createDataFrame([(exact, exact, ["a"])], "a timestamp_ntz, b timestamp, c array<string>")
    text = df.select(F.to_json(F.struct("*"), EXACT_TIMES).alias("j"))
    assert text.select(F.from_json("j", df.schema, EXACT_TIMES).alias("r")).select("r.*").collect() == df.collect()
