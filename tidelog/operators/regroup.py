"""Regrouping records by key, so that every record of a key is processed by one task.

This is key affinity, not aggregation: records pass through unchanged, none added, dropped
or merged. Within each task the records are ordered by (key, partition, offset), so a
per-key consumer sees each source partition's records in offset order.

Key affinity is the point of the operator, so a hot key stays in one task by definition;
callers that only need per-key results should aggregate instead, which Spark pre-combines
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION


def repartition_by_key(records: DataFrame, num_tasks: int | None = None, key_col: str = KEY) -> DataFrame:
    """Hash-partition records on the exact key and order them within each task."""
    n = num_tasks or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(n, F.col(key_col)).sortWithinPartitions(key_col, PARTITION, OFFSET)


def key_task_counts(regrouped: DataFrame, key_col: str = KEY) -> DataFrame:
    """Per key: its record count and how many distinct tasks hold its records.

    The aggregation reuses the key partitioning of ``regrouped``, so it adds no shuffle.
    """
    tagged = regrouped.withColumn("_task", F.spark_partition_id())
    return tagged.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_task").alias("n_tasks"),
    )
