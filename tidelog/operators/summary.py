"""Summaries of what a store holds: partitions, key placement and consumer backlog.

All are aggregations over the records with map-side partial aggregation, so a hot key or
partition adds no more work to one task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION, TABLE_NAME
from tidelog.operators.joins import join_small
from tidelog.operators.positions import CONSUMER


def all_partitions(catalog: DataFrame) -> DataFrame:
    """(table_name, log_partition) for every partition 0..n-1 of every catalogued table."""
    return catalog.select(
        TABLE_NAME,
        F.explode(F.sequence(F.lit(0), F.col("partition_count") - 1)).alias(PARTITION),
    )


def partition_stats(records: DataFrame, group_cols: list[str]) -> DataFrame:
    """Record count and smallest and largest offset per group."""
    return records.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(OFFSET).alias("first_offset"),
        F.max(OFFSET).alias("last_offset"),
    )


def partition_summary(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Every partition of every table with its record count and offset range.

    Empty partitions are kept with n_rows 0 and null offsets. Records of tables missing from
    the catalog, or in partitions outside 0..n-1, are not counted.
    """
    stats = partition_stats(records, [TABLE_NAME, PARTITION])
    return (
        all_partitions(catalog)
        .join(stats, on=[TABLE_NAME, PARTITION], how="left")
        .select(
            TABLE_NAME,
            PARTITION,
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.col("first_offset").cast("long"),
            F.col("last_offset").cast("long"),
        )
    )


def table_summary(spark, table) -> DataFrame:
    """``partition_summary`` of one table handle: every partition 0..n-1 with its count and
    offset range, so a user can choose start positions."""
    catalog = spark.createDataFrame(
        [(table.name, table.partition_count)], "table_name string, partition_count int"
    )
    return partition_summary(catalog, table.read(spark, columns=[]))


def key_locator(records: DataFrame) -> DataFrame:
    """Where each key lives: per (table, key, partition) its count and offset range.

    Keys are compared exactly, byte for byte.
    """
    return partition_stats(records, [TABLE_NAME, KEY, PARTITION]).select(
        TABLE_NAME, KEY, PARTITION, "n_rows", "first_offset", "last_offset"
    )


def consumer_backlog(starts: DataFrame, records: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Records remaining after each consumer's start, per partition of its table.

    ``starts`` has (consumer_id, table_name, log_partition, start_offset). The result adds
    last_offset (largest stored offset, null when the partition is empty) and backlog (the
    number of stored records after the start, a count rather than an offset difference).
    """
    narrow = records.select(TABLE_NAME, PARTITION, OFFSET)
    matched = join_small(
        narrow,
        starts.select(CONSUMER, TABLE_NAME, PARTITION, "start_offset"),
        on=[TABLE_NAME, PARTITION],
        known_rows=known_rows,
    )
    counted = matched.groupBy(CONSUMER, PARTITION).agg(
        F.max(OFFSET).alias("last_offset"),
        F.count(F.when(F.col(OFFSET) > F.col("start_offset"), 1)).alias("backlog"),
    )
    return (
        starts.join(counted, on=[CONSUMER, PARTITION], how="left")
        .select(
            CONSUMER,
            PARTITION,
            F.col("start_offset").cast("long"),
            F.col("last_offset").cast("long"),
            F.coalesce("backlog", F.lit(0)).cast("long").alias("backlog"),
        )
    )


def replayed_records(records: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Records stored more than once in one partition: same key and same payload.

    A writer that replays a batch stores its records again at later offsets. One row per
    (table, partition, key, payload) stored more than once, with the first and last offset
    and the number of copies. Nulls compare equal. This is an aggregation, so a large group
    of copies is combined map-side like any other.
    """
    keys = [TABLE_NAME, PARTITION, KEY, *payload_cols]
    return (
        records.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(OFFSET).alias("first_offset"),
            F.max(OFFSET).alias("last_offset"),
        )
        .where(F.col("copies") > 1)
        .select(TABLE_NAME, PARTITION, KEY, "first_offset", "last_offset", "copies")
    )
