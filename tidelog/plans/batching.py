"""Jobs about write batching: writer settings and the batches the flush rules produce.

Each job takes (spark, store folder) and returns a DataFrame. The SQL constants state the
same results over the store's tables and are used by the tests to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import OFFSET, PARTITION, WRITE_TS
from tidelog.operators import batching, validation
from tidelog.sources.store import Store

WRITER_CHECK_SQL = """
WITH w AS (
  SELECT s.*, CAST(coalesce(s.flush_count, 50000) AS INTEGER) AS eff_count,
         CAST(coalesce(s.flush_interval_ms, 30000) AS BIGINT) AS eff_interval_ms, t.columns AS cols
  FROM sink_jobs s LEFT JOIN lake_tables t ON t.table_name = s.target_table
)
SELECT writer_id, eff_count, eff_interval_ms, problem IS NULL AS valid, problem
FROM (
  SELECT writer_id, eff_count, eff_interval_ms,
    CASE WHEN cols IS NULL THEN 'unknown_table'
         WHEN len(insert_columns) = 0
           OR len(list_distinct(insert_columns)) <> len(insert_columns)
           OR NOT list_has_all(cols, insert_columns) THEN 'bad_columns'
         WHEN eff_count < 1 THEN 'bad_count'
         WHEN eff_interval_ms < 1 THEN 'bad_interval' END AS problem
  FROM w
)
"""


def validate_sink_config(spark: SparkSession, folder: str) -> DataFrame:
    """Every writer with its effective count and interval, and the first problem, if any."""
    store = Store(folder)
    return validation.check_writers(store.read(spark, "sink_jobs"), store.catalog(spark))


ORDER_BATCHES_BY_COUNT_SQL = """
SELECT log_partition, (rn - 1) // 100 AS batch_no, count(*) AS n_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (SELECT *, row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS rn
      FROM lake_log WHERE table_name = 'order_updates')
GROUP BY ALL
"""


def flush_by_count(
    spark: SparkSession, folder: str, table_name: str = "order_updates", count: int = 100
) -> DataFrame:
    """Write batches of exactly ``count`` records per partition in offset order."""
    table = Store(folder).table(spark, table_name)
    records = table.read(spark, columns=[]).select(PARTITION, OFFSET)
    return batching.batches_by_count(records, count, max_shards=table.partition_count).select(
        PARTITION, "batch_no", "n_rows", "first_offset", "last_offset"
    )


ORDER_BATCHES_BY_HOUR_SQL = """
SELECT log_partition, epoch_us(write_ts) // 3600000000 AS tick, count(*) AS n_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM lake_log WHERE table_name = 'order_updates'
GROUP BY ALL
"""


def flush_by_time(
    spark: SparkSession, folder: str, table_name: str = "order_updates", interval_ms: int = 3_600_000
) -> DataFrame:
    """Write batches of an epoch-aligned timer over write times; empty ticks write nothing."""
    table = Store(folder).table(spark, table_name)
    records = table.read(spark, columns=[]).select(PARTITION, OFFSET, WRITE_TS)
    return batching.batches_by_time(records, interval_ms).select(
        PARTITION, "tick", "n_rows", "first_offset", "last_offset"
    )


METER_BATCHES_BY_COUNT_OR_TIME_SQL = """
SELECT log_partition, tick, (rn - 1) // 10 AS chunk, count(*) AS n_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       CASE WHEN count(*) = 10 THEN 'count' ELSE 'time' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY log_partition, tick ORDER BY write_ts, log_offset) AS rn
      FROM (SELECT *, epoch_us(write_ts) // 28800000000 AS tick
            FROM lake_log WHERE table_name = 'meter_readings'))
GROUP BY ALL
"""


def flush_count_or_time(
    spark: SparkSession,
    folder: str,
    table_name: str = "meter_readings",
    count: int = 10,
    interval_ms: int = 8 * 3_600_000,
) -> DataFrame:
    """Write batches when either ``count`` rows are buffered or the timer fires."""
    table = Store(folder).table(spark, table_name)
    records = table.read(spark, columns=[]).select(PARTITION, OFFSET, WRITE_TS)
    return batching.batches_by_count_or_time(records, count, interval_ms).select(
        PARTITION,
        "tick",
        "chunk",
        "n_rows",
        "first_offset",
        "last_offset",
        F.col("reason"),
    )
