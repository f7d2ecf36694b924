"""Edge cases on small tables built by the tests: starts, empty partitions, flush rules,
replays, bad input and keys that differ only in case, blanks or Unicode form."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidelog.operators.batching import (
    batches_by_count,
    batches_by_count_or_time,
    batches_by_time,
)
from tidelog.operators.summary import key_locator, partition_summary
from tidelog.sources.catalog import TableSpec
from tidelog.table.append import append

SPEC = TableSpec(
    name="small", partition_count=4, key_column="k", columns=("kind", "amount"),
    column_types=("string", "double"),
)


def offsets(df, partition=0):
    return sorted(r.log_offset for r in df.where(F.col("log_partition") == partition).collect())


def _arrivals(spark, seconds):
    t0 = datetime(2026, 3, 2, 0, 0, 0)
    return spark.createDataFrame(
        [(0, i, t0 + timedelta(seconds=s)) for i, s in enumerate(seconds)],
        "log_partition int, log_offset long, write_ts timestamp_ntz",
    )


@pytest.mark.parametrize("n,sizes", [(2, [2]), (3, [3]), (4, [3, 1])])
def test_count_boundary(spark, n, sizes):
    got = batches_by_count(_arrivals(spark, range(n)), count=3)
    assert [r.n_rows for r in got.orderBy("batch_no").collect()] == sizes


def test_count_flush_does_not_reset_the_timer(spark):
    got = batches_by_count_or_time(_arrivals(spark, [1, 2, 3, 9, 11]), count=3, interval_ms=10_000)
    rows = got.orderBy("tick", "chunk").collect()
    assert [(r.n_rows, r.reason) for r in rows] == [(3, "count"), (1, "time"), (1, "time")]
    assert [(r.first_offset, r.last_offset) for r in rows] == [(0, 2), (3, 3), (4, 4)]


def test_empty_tick_writes_nothing(spark):
    got = batches_by_time(_arrivals(spark, [1, 25]), interval_ms=10_000)
    assert sorted(r.n_rows for r in got.collect()) == [1, 1]


def test_record_on_a_tick_boundary_goes_to_the_later_tick(spark):
    got = batches_by_time(_arrivals(spark, [0, 9.999999, 10]), interval_ms=10_000)
    assert sorted((r.tick - min(x.tick for x in got.collect()), r.n_rows) for r in got.collect()) == [(0, 2), (1, 1)]


def _rows(spark, keys):
    return spark.createDataFrame(
        [(k, "paid", float(i), i) for i, k in enumerate(keys)],
        "log_key string, kind string, amount double, seq long",
    )


def _feed_rows(spark, folder, keys, start=0):
    rows = [(start + i, "w", datetime(2026, 3, 2) + timedelta(seconds=start + i), start + i, k, None,
             None, "paid", float(i), None, None, None) for i, k in enumerate(keys)]
    from tidelog.sources.store import FEED_SCHEMA

    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_positions_after_a_read(spark):
    from tidelog.operators.positions import positions_after

    delivered = spark.createDataFrame([(0, 4), (0, 7), (2, 1)], "log_partition int, log_offset long")
    got = {r.log_partition: r.last_offset for r in positions_after(delivered, {1: 5, 9: 3}, 3).collect()}
    assert got == {0: 7, 1: 5, 2: 1}
