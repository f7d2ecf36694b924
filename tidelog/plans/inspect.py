"""Jobs that describe what a store holds, for operators choosing where to read from.

Each job takes (spark, store folder) and returns a DataFrame. The SQL constants state the
same results over the store's tables and are used by the tests to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION, TABLE_NAME, WRITE_TS
from tidelog.operators import regroup, summary
from tidelog.sources.store import Store

PARTITION_SUMMARY_SQL = """
WITH parts AS (
  SELECT table_name, CAST(unnest(range(partition_count)) AS INTEGER) AS log_partition
  FROM lake_tables
)
SELECT p.table_name, p.log_partition, count(l.log_offset) AS n_rows,
       min(l.log_offset) AS first_offset, max(l.log_offset) AS last_offset
FROM parts p LEFT JOIN lake_log l
  ON l.table_name = p.table_name AND l.log_partition = p.log_partition
GROUP BY p.table_name, p.log_partition
"""


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every partition of every catalogued table with its record count and offset range."""
    store = Store(folder)
    records = store.records(spark).select(TABLE_NAME, PARTITION, OFFSET)
    return summary.partition_summary(store.catalog(spark), records)


KEY_PLACEMENT_SQL = """
SELECT table_name, log_key, log_partition, count(*) AS n_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM lake_log GROUP BY table_name, log_key, log_partition
"""


def key_locator(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and exact key, the partitions holding its records, with counts and ranges."""
    records = Store(folder).records(spark).select(TABLE_NAME, KEY, PARTITION, OFFSET)
    return summary.key_locator(records)


AUDIT_METADATA_SQL = """
SELECT table_name, log_partition, log_offset, log_key, write_ts
FROM lake_log WHERE table_name = 'access_audit'
"""


def record_metadata(spark: SparkSession, folder: str, table_name: str = "access_audit") -> DataFrame:
    """Each record's table, address and key exactly as stored, with its write time."""
    table = Store(folder).table(spark, table_name)
    return table.read(spark, columns=[]).select(TABLE_NAME, PARTITION, OFFSET, KEY, WRITE_TS)


METER_KEY_GROUPS_SQL = """
SELECT log_key, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_tasks
FROM lake_log WHERE table_name = 'meter_readings' GROUP BY log_key
"""


def repartition_by_key(spark: SparkSession, folder: str, table_name: str = "meter_readings") -> DataFrame:
    """Regroup a table's records by exact key and report, per key, records and tasks used."""
    table = Store(folder).table(spark, table_name)
    records = table.read(spark, columns=[])
    regrouped = regroup.repartition_by_key(records)
    return regroup.key_task_counts(regrouped).select(
        KEY, F.col("n_rows").cast("long"), F.col("n_tasks").cast("long")
    )


REPLAYED_RECORDS_SQL = """
SELECT table_name, log_partition, log_key, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, count(*) AS copies
FROM lake_log
GROUP BY table_name, log_partition, log_key, event_time, source, kind, amount, attrs, tags, origin
HAVING count(*) > 1
"""


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and partition, keys whose record (key and payload) is stored more than once.

    Replayed writes store a record again at a later offset; this report finds them across
    the whole log without collecting any group.
    """
    store = Store(folder)
    payload = ["event_time", "source", "kind", "amount", "attrs", "tags", "origin"]
    return summary.replayed_records(store.records(spark), payload)
