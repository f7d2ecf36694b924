"""Jobs over the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION
from tidelog.operators.asof import latest_before
from tidelog.sources.store import Store

ALERT_ACCESS_SQL = """
WITH accesses AS (
  SELECT origin.host AS host, log_key, kind, event_time, log_offset, log_partition
  FROM lake_log WHERE table_name = 'access_audit' AND event_time IS NOT NULL AND origin.host IS NOT NULL
), alerts AS (
  SELECT log_partition, log_offset, log_key, event_time, origin.host AS host
  FROM lake_log WHERE table_name = 'sensor_alerts' AND kind IN ('alert', 'escalate')
), matched AS (
  SELECT a.*, s.log_key AS account, s.kind AS access_kind, s.event_time AS access_time,
    row_number() OVER (PARTITION BY a.log_partition, a.log_offset
      ORDER BY s.event_time DESC NULLS LAST, s.log_offset DESC, s.log_partition DESC) AS nth
  FROM alerts a LEFT JOIN accesses s ON s.host = a.host AND s.event_time <= a.event_time
)
SELECT * EXCLUDE (nth) FROM matched WHERE nth = 1
"""


def alert_access_trace(spark: SparkSession, folder: str) -> DataFrame:
    """For every sensor alert, the account that last accessed the same host before it.

    Alerts without an earlier access, without a host or without a time have no account.
    """
    store = Store(folder)

    def records(table: str) -> DataFrame:
        return store.table(spark, table).read(spark, ["event_time", "kind", "origin"])

    alerts = records("sensor_alerts").where(F.col("kind").isin("alert", "escalate")).select(
        PARTITION, OFFSET, KEY, "event_time", F.col("origin.host").alias("host")
    )
    accesses = records("access_audit").select(
        PARTITION, OFFSET, KEY, "event_time", "kind", F.col("origin.host").alias("host")
    )
    traced = latest_before(alerts, accesses, by="host", at="event_time", ties=[OFFSET, PARTITION])
    return traced.select(
        *alerts.columns,
        F.col(f"match.{KEY}").alias("account"),
        F.col("match.kind").alias("access_kind"),
        F.col("match.event_time").alias("access_time"),
    )
