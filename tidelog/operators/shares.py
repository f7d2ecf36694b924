"""Cutting tables into equal shares, given as offset ranges, for workers that read independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import NOTHING_READ, OFFSET, PARTITION, TABLE_NAME
from tidelog.operators.joins import join_small
from tidelog.operators.stretches import OFFSETS_PER_STRETCH, PLACE, STRETCH, count_stretches, stretch_of


def equal_shares(records: DataFrame, workers: int, width: int = OFFSETS_PER_STRETCH) -> DataFrame:
    """One row per table, worker and partition in which the worker has records.

    A table's records, by partition and offset, are dealt out in ``workers`` runs whose lengths differ by
    at most 1. A worker reads ``start_offset < log_offset <= end_offset``: ``n_records`` records.

    Most stretches of offsets belong to one worker as a whole. Only those in which a share ends, fewer
    than ``workers`` per table, are read record by record.
    """

    def worker(number: Column) -> Column:
        return F.floor(F.lit(workers) * number / F.col("total")).cast("int")

    counts = count_stretches(records.select(*PLACE, OFFSET), [TABLE_NAME], width)
    counts = counts.withColumn("total", F.sum("n_rows").over(Window.partitionBy(TABLE_NAME)))
    counts = counts.withColumn("worker", worker(F.col("n_before")))
    shared = F.col("worker") != worker(F.col("n_before") + F.col("n_rows") - 1)
    whole = counts.where(~shared).select(*PLACE, "worker", "n_rows", "last_offset")
    cut = counts.where(shared).select(*PLACE, STRETCH, "n_before", "total")
    inside = join_small(records.select(*PLACE, OFFSET, stretch_of(width).alias(STRETCH)), cut, [*PLACE, STRETCH])
    order = Window.partitionBy(*PLACE, STRETCH).orderBy(OFFSET)
    single = inside.withColumn("number", F.col("n_before") + F.row_number().over(order) - 1).select(
        *PLACE, worker(F.col("number")).alias("worker"), F.lit(1).cast("long").alias("n_rows"),
        F.col(OFFSET).alias("last_offset"),
    )
    ranges = whole.unionByName(single).groupBy(*PLACE, "worker").agg(
        F.max("last_offset").alias("end_offset"), F.sum("n_rows").alias("n_records")
    )
    previous = F.lag("end_offset", 1, NOTHING_READ).over(Window.partitionBy(*PLACE).orderBy("worker"))
    return ranges.select(
        TABLE_NAME, "worker", PARTITION, previous.cast("long").alias("start_offset"), "end_offset", "n_records"
    )


def read_share(records: DataFrame, shares: DataFrame, table_name: str, worker: int) -> DataFrame:
    """One worker's records of a table, read from its offset ranges alone."""
    mine = shares.where((F.col(TABLE_NAME) == table_name) & (F.col("worker") == worker))
    # At most one range per partition.
    ranges = mine.select(PARTITION, "start_offset", "end_offset").collect()
    wanted = F.lit(False)
    for partition, start, end in ranges:
        wanted |= (F.col(PARTITION) == partition) & (F.col(OFFSET) > start) & (F.col(OFFSET) <= end)
    return records.where(F.col(TABLE_NAME) == table_name).where(wanted)
