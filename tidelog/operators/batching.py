"""Cutting a stream of records into write batches, by row count, by timer, or both.

A writer keeps one buffer per shard (here the log partition) and writes it when it holds
``count`` rows, or when a repeating timer fires, whichever comes first. A count flush does
not restart the timer, but empties the buffer, so the next count starts afresh. Ticks are
aligned to the Unix epoch, and a timer firing on an empty buffer writes nothing.

Given the arrival times of the records, the batches these rules produce can be computed for
a whole table at once: the timer splits each shard's records into ticks, and within a tick
the count rule cuts after every ``count``-th record in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import OFFSET, PARTITION, tick
from tidelog.operators.numbering import number_within

DEFAULT_FLUSH_COUNT = 50_000
DEFAULT_FLUSH_INTERVAL_MS = 30_000


def check_flush_settings(count: int | None = None, interval_ms: int | None = None) -> None:
    if count is not None and count < 1:
        raise ValueError(f"flush count must be at least 1, got {count}")
    if interval_ms is not None and interval_ms < 1:
        raise ValueError(f"flush interval must be at least 1 ms, got {interval_ms}")


def _batch_rows(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(OFFSET).alias("first_offset"),
        F.max(OFFSET).alias("last_offset"),
    )


def batches_by_count(
    records: DataFrame,
    count: int = DEFAULT_FLUSH_COUNT,
    shard_col: str = PARTITION,
    order_cols: list[str | Column] | None = None,
    max_shards: int | None = None,
) -> DataFrame:
    """One row per write batch: every ``count`` records of a shard, the last one partial.

    Records are counted, not offsets, so gaps in offsets do not shrink batches.
    """
    check_flush_settings(count=count)
    order = order_cols or [OFFSET]
    numbered = number_within(records, [shard_col], order, "_rank", max_groups=max_shards)
    cut = numbered.withColumn("batch_no", F.floor((F.col("_rank") - 1) / F.lit(count)).cast("long"))
    return _batch_rows(cut, [shard_col, "batch_no"])


def batches_by_time(
    records: DataFrame,
    interval_ms: int = DEFAULT_FLUSH_INTERVAL_MS,
    arrival_col: str = "write_ts",
    shard_col: str = PARTITION,
) -> DataFrame:
    """One row per non-empty write batch of a repeating, epoch-aligned timer."""
    check_flush_settings(interval_ms=interval_ms)
    ticked = records.withColumn("tick", tick(arrival_col, interval_ms))
    return _batch_rows(ticked, [shard_col, "tick"])


def batches_by_count_or_time(
    records: DataFrame,
    count: int = DEFAULT_FLUSH_COUNT,
    interval_ms: int = DEFAULT_FLUSH_INTERVAL_MS,
    arrival_col: str = "write_ts",
    shard_col: str = PARTITION,
    order_cols: list[str | Column] | None = None,
) -> DataFrame:
    """One row per batch under both rules, with the rule that wrote it.

    ``reason`` is 'count' for a full batch and 'time' for the rest of a tick. Records of a
    shard arrive in (arrival, offset) order unless ``order_cols`` says otherwise.
    """
    check_flush_settings(count=count, interval_ms=interval_ms)
    order = order_cols or [arrival_col, OFFSET]
    ticked = records.withColumn("tick", tick(arrival_col, interval_ms))
    numbered = number_within(ticked, [shard_col, "tick"], order, "_rank")
    cut = numbered.withColumn("chunk", F.floor((F.col("_rank") - 1) / F.lit(count)).cast("long"))
    return _batch_rows(cut, [shard_col, "tick", "chunk"]).withColumn(
        "reason", F.when(F.col("n_rows") == F.lit(count), F.lit("count")).otherwise(F.lit("time"))
    )
